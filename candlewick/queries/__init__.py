"""Predefined queries over a directory of raw market data tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Where a query can be expressed in
SQL, the matching ``*_sql`` module has a DuckDB equivalent, and the tests compare the two.
"""
