"""Predefined queries: each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that write data use a new workspace in the session's shared directory. Each module has a companion
`*_sql` module with independently written DuckDB SQL, which the tests use as a reference implementation.
"""
