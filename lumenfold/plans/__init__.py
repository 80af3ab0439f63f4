"""Predefined queries. Each takes a SparkSession and the directory containing the collection's Parquet tables.

Queries that write output use a new subdirectory of the shared directory; call the functions in ``jobs`` and
``streaming`` directly to choose the output path. Where a query can be expressed in plain SQL, a reference statement
(in the DuckDB dialect) is defined next to it as a constant, and the tests compare the two results.
"""
