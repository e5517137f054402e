"""Helpers for comparing Spark results with DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugefold.sources.tables import INPUT_SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect(config={"memory_limit": "3GB", "temp_directory": ""})
    for name in INPUT_SCHEMAS:
        path = Path(table_path(data_dir, name))
        conn.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return conn


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with timezone-naive UTC timestamps, matching the reference queries."""
    table = df.toArrow()
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` and ``query`` have the same schema and rows, in any order. Only doubles use a tolerance."""
    with connect_duckdb(data_dir) as conn:
        conn.register("actual", to_arrow(df))
        conn.register("expected", conn.sql(query).to_arrow_table())
        actual = conn.table("actual")
        expected = conn.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )

        double_columns = [
            f'"{name}"'
            for name, dtype in zip(actual.columns, actual.types)
            if dtype == "DOUBLE"
        ]
        exact_columns = ", ".join(
            f'"{name}"' for name in actual.columns if f'"{name}"' not in double_columns
        )
        extra_rows, missing_rows = (
            conn.sql(
                f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right} ORDER BY ALL"
            ).fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
        assert (
            not extra_rows and not missing_rows
        ), f"surplus: {extra_rows[:3]}, lacking: {missing_rows[:3]}"

        for name in double_columns:
            actual_values, expected_values = (
                conn.sql(
                    f"SELECT {name} AS value FROM {table_name} ORDER BY {exact_columns}, value"
                ).fetchnumpy()["value"]
                for table_name in ("actual", "expected")
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
            )
