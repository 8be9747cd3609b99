"""Readers and writers: stored tables, sheet exports, history and snapshots."""
