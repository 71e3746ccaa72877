"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables use a new location in the cluster's shared scratch directory, so the data
directory is never modified. The ``sql`` directory contains equivalent SQL queries for testing.
"""
