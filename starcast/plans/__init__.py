"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write output also take ``out_dir`` and publish a new version there; if it is omitted, they
write to the session's scratch directory. Each module has a matching ``*_sql`` module with equivalent
DuckDB queries, which the tests use as a reference.
"""
