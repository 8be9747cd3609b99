"""Complete jobs over a data folder.

Each job is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads the stored tables of ``data_dir`` and returns its result lazily.
Jobs with side effects (exports, stores, logs) write below the session's
shared checkpoint folder unless the caller names another location.

Where a job's result can be stated in plain SQL, the module keeps that SQL
beside the job as a constant named after what it computes.  The SQL reads
the stored tables as views of the same names and serves as an independent
check of the Spark plan.
"""
