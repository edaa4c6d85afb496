"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query).arrow())


def _kind(field: pa.Field) -> str:
    return (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_keys = [
        field.name
        for field in table.schema
        if not _kind(field).startswith(("double", "list"))
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. The non-double scalar columns must form a unique key."""
    assert [(field.name, _kind(field)) for field in actual.schema] == [
        (field.name, _kind(field)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), name


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, source_dir))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls last and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_pandas_by_row_id(df: DataFrame) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().set_index("row_id", verify_integrity=True).sort_index()
    )


def relative_mae(scored_df: pd.DataFrame, column: str = "predicted") -> float:
    """Return the test MAE relative to a baseline that predicts the training mean."""
    test_df = scored_df[scored_df.split == "test"]
    train_mean = scored_df[scored_df.split == "train"].actual.mean()
    assert np.isfinite(scored_df[column]).all()
    return (test_df[column] - test_df.actual).abs().mean() / (
        train_mean - test_df.actual
    ).abs().mean()
