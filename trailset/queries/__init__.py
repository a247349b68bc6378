"""Preconfigured queries that run each job, report, model and stream against a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; additional parameters have defaults from
``queries.common``. Any output is written to a new folder in shared scratch space.

Queries with an exactly specifiable result have a DuckDB SQL reference implementation alongside them. The SQL is
written for clarity rather than scale, and the tests verify that the query's result matches it.
"""
