"""Predefined jobs for the study datasets.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write additional tables take an ``out_dir``, and jobs that use randomness take a ``seed``.
"""
