"""Batch jobs.

Every job takes a SparkSession and the directory of its input tables, and returns a DataFrame.
Jobs that write tables also take ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``sql`` directory holds a DuckDB SQL reference
implementation of each job with an exact result, and the tests compare the two.
"""
