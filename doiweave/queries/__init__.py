"""Predefined queries. Each takes a SparkSession and a data directory (see ``sources.tables``) and returns a DataFrame.

Queries that run a job write its outputs to a scratch directory, then read back and return the main table. A
``..._SQL`` constant next to a query is the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
