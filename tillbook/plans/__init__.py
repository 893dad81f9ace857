"""Named queries. Each takes a SparkSession and a source data directory, and returns a DataFrame.

Queries that run a job also take a ``target`` directory for its output tables, which defaults to a
new directory under ``spark.checkpoint.dir``. Dates and thresholds are keyword arguments.
"""
