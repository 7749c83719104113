"""Batch jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that persist tables also take an ``output_dir``, which defaults to a new directory under the cluster's shared
checkpoint directory. The ``sql`` directory contains equivalent DuckDB queries for independent validation.
"""
