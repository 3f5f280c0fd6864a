"""Batch and streaming jobs for the tables declared in ``siftyard.sources.tables``.

This package contains three kinds of functions:

* ``run_*`` runs a batch job using the given input and output directories;
* ``start_*`` starts a streaming job and returns its ``StreamingQuery``;
* a function taking ``(spark, data_dir)`` runs one query against a directory of tables. Any
  intermediate output is written to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides DuckDB reference queries used to test the corresponding job module.
"""
