"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in
plain SQL have a reference definition stored alongside them; see ``definitions``.
"""
