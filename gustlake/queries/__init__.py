"""Predefined queries over a directory containing the five input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job build their
lake in a new directory under ``spark.checkpoint.dir`` and return the job's stored output. The
``*_sql`` modules define equivalent queries in DuckDB SQL; the tests compare the two.
"""
