"""Batch jobs. Each takes a SparkSession and the directory of its input tables."""
