"""Queries that run the operators with production settings on a directory of Parquet tables.

A ``.sql`` file with the same name next to a query defines its expected result in DuckDB SQL.
"""
