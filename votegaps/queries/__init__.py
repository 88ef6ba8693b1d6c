"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or reports
use a scratch directory; call the jobs in ``votegaps.plans`` and ``votegaps.streaming`` to choose
the output location. A ``*_SQL`` constant next to a query is a reference implementation in plain
DuckDB SQL. It is not designed to scale, and the tests verify that both return the same result.
"""
