"""Complete queries and jobs. Each query takes ``(spark, input_dir)`` and returns a DataFrame.

``input_dir`` holds the raw tables as ``<name>.parquet`` folders or files. SQL constants beside
the queries state the same results in DuckDB SQL over those tables (views named after them); the
test suite compares the two.
"""
