"""Structured Streaming jobs: ingest, de-duplication and per-driver state.

Sources are folders of Parquet files that arrive over time.  File names sort
in upload order and end in a sequence number, so ``upload_seq`` (file
number, then row position) orders rows across files as in the batch jobs.

Results go to the tables of :mod:`drivescore.streaming.tables`: every
micro-batch writes what it adds or changes under its batch id, with overwrite,
so a replayed batch after a restart rewrites the same files and nothing is
lost or doubled.
"""
