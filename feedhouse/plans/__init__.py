"""Predefined jobs for a catalog data directory. Each takes ``(spark, data_dir)``.

The directory contains the tables described in :mod:`feedhouse.sources.tables`. Jobs that write
tables also take a ``warehouse``, which defaults to a new one in the shared checkpoint directory.

``sql/`` contains DuckDB reference queries used to verify the results of many of the jobs.
"""
