"""Predefined queries over a directory of shop tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job or
a stream give it a new directory under ``spark.checkpoint.dir`` and return its output. The
``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""
