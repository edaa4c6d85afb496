"""Helpers for building small test tables."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from haulcast.schema import FEATURES, FLAGS, MEASURES, TABLE_SCHEMAS, TARGET

STATIC_TABLES = ("sensor_columns", "model_ledger", "model_store")
_NON_NULL_COLUMNS = {"file_path", "origin", "model_name", "fit_no", "epoch_no"}


def timestamp_at_hour(hour: float) -> datetime:
    """Return the UTC timestamp `hour` hours after a fixed mid-season date."""
    return datetime(2020, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def _default_measures() -> dict:
    return dict.fromkeys(MEASURES, 1.0) | {
        "elapsed": 10.0,
        "progress": 8.0,
        "payload": 1000.0,
    }


def make_cycle(entity: int | None, start: float, end: float, **values) -> dict:
    """Build a complete cycle record from hour `start` to hour `end`, with realistic defaults."""
    base_fields = {
        "entity": entity,
        "start_ts": timestamp_at_hour(start),
        "end_ts": timestamp_at_hour(end),
    }
    return (
        base_fields
        | _default_measures()
        | {TARGET: 1000.0, "prev_quantity": 900.0}
        | dict.fromkeys(FLAGS, "True")
        | values
    )


def make_snapshot(
    entity: int | None, hour: float, progress: float | None, **values
) -> dict:
    base_fields = {
        "entity": entity,
        "snap_ts": timestamp_at_hour(hour),
        "ref_ts": timestamp_at_hour(0),
    }
    return (
        base_fields
        | _default_measures()
        | {TARGET: 900.0, "is_normal": "False", "progress": progress}
        | values
    )


def write_table(path: Path, table_name: str, rows: list[dict] | pd.DataFrame) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = rows.to_dict("records") if isinstance(rows, pd.DataFrame) else rows
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_source(
    base_dir: Path,
    static_source_dir: str | None = None,
    **tables: list[dict] | pd.DataFrame,
) -> str:
    """Write `tables` to a source directory, copying the static tables from `static_source_dir` if given."""
    source_dir = base_dir / "source"
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in STATIC_TABLES if static_source_dir else ():
        pq.write_table(
            pq.read_table(f"{static_source_dir}/{name}.parquet"),
            source_dir / f"{name}.parquet",
        )
    for name, rows in tables.items():
        write_table(source_dir / f"{name}.parquet", name, rows)
    return str(source_dir)


def generate_feature_rows(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate feature rows where fuel use scales with cycle length, including duplicate and incomplete rows."""
    rng = np.random.default_rng(seed)
    cycle_lengths = rng.uniform(1, 20, n_rows)
    df = pd.DataFrame({name: rng.normal(50, 5, n_rows) for name in FEATURES})
    for i, name in enumerate(FEATURES[1::2]):
        df[name] = cycle_lengths * (i + 1) * rng.normal(1, 0.1, n_rows)
    df[list(FLAGS)] = rng.random((n_rows, 2)) < 0.9
    df[TARGET] = 150 * cycle_lengths + rng.normal(0, 40, n_rows)
    df = df.astype(float)
    df.iloc[10:14] = df.iloc[9]
    df.loc[0, "rpm"], df.loc[1, "payload"], df.loc[2, TARGET] = np.nan, np.inf, np.nan
    indices = np.arange(n_rows)
    return df.assign(
        row_id=3 * indices,
        cycle_id=indices // 2,
        origin=np.where(indices % 2, "snapshot", "cycle"),
    )


def read_complete_feature_rows(
    source_dir: str, columns: tuple[str, ...] = (TARGET, *FEATURES)
) -> pd.DataFrame:
    """Read the feature rows with finite values in all `columns`, indexed and sorted by `row_id`."""
    df = pd.read_parquet(f"{source_dir}/feature_rows.parquet")
    return (
        df[np.isfinite(df[list(columns)]).all(axis=1)].set_index("row_id").sort_index()
    )


def _inject_nulls_and_duplicates(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    key_columns = table.column_names[:2] if table_name.endswith("_history") else ()
    for i, field in enumerate(table.schema):
        if not (
            field.name in key_columns
            or field.name in _NON_NULL_COLUMNS
            or field.name.endswith("_id")
        ):
            invalid_value = (
                rng.choice([None, np.nan, np.inf, -np.inf])
                if pa.types.is_floating(field.type)
                else None
            )
            mask = pa.array(rng.random(table.num_rows) < 0.2 / table.num_columns)
            table = table.set_column(
                i,
                field,
                pc.if_else(mask, pa.scalar(invalid_value, field.type), table[i]),
            )
    if key_columns:
        return table
    duplicates = table.take(rng.choice(table.num_rows, table.num_rows // 10))
    new_ids = pa.array(pc.max(table[0]).as_py() + 1 + np.arange(duplicates.num_rows))
    return pa.concat_tables([duplicates.set_column(0, table.field(0), new_ids), table])


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Copy a source directory, injecting missing values and duplicate rows. Keys stay unique."""
    rng = np.random.default_rng(0)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        copy_as_is = name in (*STATIC_TABLES, "fit_epochs")
        pq.write_table(
            table if copy_as_is else _inject_nulls_and_duplicates(name, table, rng),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
