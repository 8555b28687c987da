"""Predefined jobs over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs only wire sources, operators and sinks together. Jobs that write take an ``output`` directory,
which defaults to a new one under ``spark.checkpoint.dir``; they never write to the data directory
unless told to. The files in ``sql`` compute the same results in plain DuckDB SQL, as a cross-check.
"""
