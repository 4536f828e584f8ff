"""Predefined queries. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a landing folder with one ``<table>.parquet`` for each table in
``sources.schemas.LANDING_SCHEMAS``. Queries that run a job write its tables to a scratch folder
that is deleted when the application exits; use ``jobs`` or the CLI for permanent output.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in an adjacent
``.sql`` file. The tests compare the two results.
"""
