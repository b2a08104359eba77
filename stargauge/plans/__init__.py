"""Predefined queries over a directory of review tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; the underlying jobs accept any output path.
The ``*_sql`` modules provide equivalent DuckDB SQL as an independent cross-check.
"""
