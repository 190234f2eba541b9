"""Predefined queries, grouped by subject. Each takes a SparkSession and the directory of the input tables.

Queries that persist tables write them under ``spark.checkpoint.dir`` and do not modify their inputs.
To write tables to durable storage, use the jobs directly.
"""
