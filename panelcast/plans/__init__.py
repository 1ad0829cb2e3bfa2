"""Batch jobs. Each takes a SparkSession and an input table directory, and returns a DataFrame."""
