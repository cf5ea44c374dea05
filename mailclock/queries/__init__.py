"""Predefined queries that run each operator and job against a Parquet export.

Each query takes ``(spark, folder)`` and returns a DataFrame, using parameters from
:mod:`~mailclock.queries.presets`. Queries that publish tables write them to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, a matching ``*_SQL`` constant
provides an independent DuckDB reference query, and the tests compare the two results.
"""
