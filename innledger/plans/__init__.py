"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the raw tables as ``<name>.parquet``. A plan that writes tables uses its
own lake in the shared scratch directory. Each ``*_sql`` module reimplements the queries of the
corresponding PySpark module in DuckDB SQL, and the tests compare the results.
"""
