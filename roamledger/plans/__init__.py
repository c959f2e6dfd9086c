"""Batch jobs: each reads its input tables, applies operators, writes any outputs and returns its result.

Every job has the signature ``(spark, data_dir, out_dir=None)``; see ``Store`` for the two directories.
The ``*_sql`` modules hold equivalent DuckDB reference queries that the tests use to cross-check results.
"""
