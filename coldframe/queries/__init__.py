"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is read-only. Queries that write tables run on a scratch branch of the store. Each ``*_sql`` module
holds the DuckDB reference SQL for the matching query module, which the tests use to verify its results.
"""
