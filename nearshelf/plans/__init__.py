"""Predefined queries over a directory of tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a new output
directory under ``spark.checkpoint.dir`` and return its output. The ``*_sql`` modules contain the
equivalent DuckDB SQL, which the tests use as a reference.
"""
