"""Predefined queries that each take a SparkSession and a log folder and return a DataFrame.

Each module has a companion ``*_sql`` module with equivalent reference queries in DuckDB SQL. The
tests compare their results.
"""
