"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the tables in ``tillroll.schemas.TABLE_SCHEMAS`` as ``<name>.parquet``.
Queries that run a full job write its tables to a new scratch directory. Where a result can be
expressed in SQL, the equivalent DuckDB statement is in ``sql/`` under the query's name.
"""
