"""Predefined jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Where a job's result can be expressed in SQL, a DuckDB reference query is defined next to it as its
specification. The library never runs these queries; the tests compare job output against them.
"""
