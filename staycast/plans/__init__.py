"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that also write files take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The matching ``_sql`` modules hold DuckDB reference queries, which the tests compare against the job output.
"""
