"""Predefined jobs that run against a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. `peneira.sources.tables` lists the input
tables. Jobs that persist output write to a new directory under ``spark.checkpoint.dir`` and return
the data read back from it; the data directory is never modified.
"""
