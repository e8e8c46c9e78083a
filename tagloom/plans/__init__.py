"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
``out``, the output directory, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory contains plain SQL equivalents of the deterministic queries.
"""
