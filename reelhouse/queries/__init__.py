"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist tables write to a new directory under ``spark.checkpoint.dir`` and return the data read back.
"""
