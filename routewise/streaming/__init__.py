"""Structured Streaming versions of the incremental jobs.

Deliveries land as Parquet files in a folder; each stream reads them with a
file source and applies every micro-batch through ``foreachBatch`` to an
idempotent store (see :mod:`routewise.sources.store`).  The stream's own
checkpoint records which files were read, and the store skips steps that
are already committed, so a restart neither loses nor doubles rows.
"""
