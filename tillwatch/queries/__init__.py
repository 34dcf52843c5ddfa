"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the tables listed in :mod:`tillwatch.queries.inputs`. Jobs that write output use
a new directory under ``spark.checkpoint.dir``; call :mod:`tillwatch.plans` or :mod:`tillwatch.streaming`
directly to choose a permanent location. Each ``*_sql`` module holds DuckDB reference SQL for the query
module of the same name, and the tests compare the results of the two.
"""
