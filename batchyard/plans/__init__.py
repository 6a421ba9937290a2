"""End-to-end batch jobs, with one package per domain.

Each package has three layers. Plain functions transform DataFrames. ``run_*`` functions are the
CLI entry points and read and write directories. ``queries`` runs the jobs on a directory of
Parquet tables, and ``sql`` defines the equivalent DuckDB queries that tests use as a reference.
"""
