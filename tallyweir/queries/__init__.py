"""Predefined queries that run the jobs and operators on a directory of Parquet tables.

Each query takes `(spark, data_dir)`, returns a DataFrame and writes only to scratch space.
Where the result can be expressed in plain SQL, a constant next to the function holds the equivalent DuckDB
query. This reference SQL documents the semantics, and the tests compare the Spark output against it.
"""
