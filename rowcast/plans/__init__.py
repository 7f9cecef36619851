"""Jobs and analyses, with one package per domain.

A *job* is a class that takes a DataFrame, fits models and exposes several reports. An *analysis* is
a function of ``(spark, data_dir)`` that reads the Parquet tables in ``data_dir`` and returns one
DataFrame. A ``.sql`` file next to an analysis contains the equivalent DuckDB query, and the tests
verify that both return the same result.
"""
