"""Batch jobs, grouped by domain.

Each job takes a SparkSession and the directory of input tables and returns its result as a DataFrame. Jobs
that also write output take an ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
