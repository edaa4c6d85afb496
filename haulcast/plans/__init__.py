"""Spark jobs. Each takes `(spark, source_dir, store_dir=None, ...)`, reads full tables and returns a DataFrame.

Each `<name>_sql` module contains DuckDB reference queries for the jobs in `<name>`. Tests compare job output with them.
"""
