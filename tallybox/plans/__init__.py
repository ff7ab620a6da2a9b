"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and never modify their
input. To choose the output location, or to build on an earlier run, use ``tallybox.jobs`` and
``tallybox.streaming``. The ``*_sql`` modules contain equivalent DuckDB reference queries for the tests.
"""
