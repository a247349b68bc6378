"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from trailset.sources.schemas import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{files}', hive_types_autocast = false)"
        )
    return conn


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, including duplicates. Doubles allow for rounding error."""
    with connect(data_dir) as conn:
        conn.register(
            "actual", result if isinstance(result, pa.Table) else result.toArrow()
        )
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual = conn.table("actual")
        expected = conn.table("expected")
        columns = list(zip(expected.columns, map(str, expected.types)))
        assert list(zip(actual.columns, map(str, actual.types))) == columns

        exact_columns = ", ".join(
            f'"{name}"::VARCHAR' for name, dtype in columns if dtype != "DOUBLE"
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            difference = conn.sql(
                f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right}"
            )
            extra_rows = difference.limit(3).fetchall()
            assert (
                not extra_rows
            ), f"rows only in {left}: {[str(row)[:300] for row in extra_rows]}"
        for name in (name for name, dtype in columns if dtype == "DOUBLE"):
            actual_values, expected_values = (
                np.array(
                    conn.sql(
                        f"SELECT {name} FROM {table} ORDER BY {exact_columns}, {name}"
                    ).fetchall(),
                    float,
                )
                for table in ("actual", "expected")
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-12, err_msg=name
            )


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as conn:
        return conn.sql(sql).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)
