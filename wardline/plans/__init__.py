"""Predefined queries over a directory of encounter tables.

Each query is a function that takes ``(spark, data_dir)``. Queries expressible in plain SQL have a
reference statement (DuckDB dialect) defined as a constant, and the tests compare the two results.
"""
