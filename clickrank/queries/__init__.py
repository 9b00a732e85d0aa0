"""Predefined queries over a directory of Parquet tables; each is a function of (spark, data_dir).

Queries that write output read it back and return it. They use a temporary directory unless given
a `store`: a persistent directory that later runs overwrite or resume from.

Each `*_sql` module provides DuckDB SQL reference implementations for its sibling module. These
favor readability over scalability, and the tests compare the query results against them.
"""
