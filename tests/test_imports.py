from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from haulcast.plans import collection, imports
from haulcast.plans.imports_sql import LEGACY_CYCLES
from haulcast.sources.spellings import COLUMN_ALIASES
from haulcast.sources.tables import MissingColumnsError
from haulcast.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, to_pandas_by_row_id, rows_of
from tests.sample_data import (
    make_cycle,
    generate_feature_rows,
    make_snapshot,
    write_source,
    write_table,
)


def test_legacy_import_tolerates_and_reports_malformed_records(spark, tmp_path, store):
    # These exports, including the malformed records, are synthetic.
    bodies = [
        "Cantidad,turno,Date,cantidad,equipo,carga_normal\r\n"
        "5.5,día,06-04-2019 23:30:00,9,7,True\r\n"
        "\r\n"
        "1d,,2019-09-08,9,7.0,true\r\n"
        " 1,,31-04-2019 00:00:00,9,99999999999999999999,False\r\n"
        "1e999,,NaT,9,-3,\n"
        "cut,off",
        "equipo,cantidad\n1,2\n",
        "",
        None,
        "equipo,date\n",
    ]
    source = write_source(
        tmp_path,
        legacy_exports=[
            {"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)
        ],
    )
    imported_df = imports.import_legacy_exports(spark, source, store)
    assert rows_of(
        imported_df, "line_no", "entity", "end_ts", "quantity", "is_normal", "payload"
    ) == [
        (2, 7, datetime(2019, 4, 7, 3, 30, tzinfo=UTC), 5.5, True, None),
        (4, None, datetime(2019, 9, 8, 4, tzinfo=UTC), None, None, None),
        (5, None, None, None, False, None),
        (6, -3, None, None, None, None),
    ]
    assert_matches_sql(imported_df, LEGACY_CYCLES, source)
    problems_df = Workspace(spark, source, store).report_table("legacy_problems").read()
    assert rows_of(problems_df, "file_id", "line_no") == [
        (0, 3),
        (0, 7),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


@pytest.fixture
def frames(tmp_path) -> str:
    folder = tmp_path / "old frames"
    (folder / "2020/3").mkdir(parents=True)
    columns = {
        "line_id": [1, 2],
        "Equipo": pd.array([2**60 + 1, None], "Int64"),
        "end_ts": pd.to_datetime(["2020-03-01 00:00:00.000001", None]).tz_localize(
            "America/Santiago"
        ),
        "quantity": [np.inf, 2.0],
        "is_normal": [True, None],
        "prev_normal": ["nan", np.nan],
        "unknown": [[1], [2]],
    }
    pd.DataFrame(columns).to_pickle(folder / "2020/3/cycles 1%2+ñ.pkl")
    pd.DataFrame().to_pickle(folder / "empty.pkl")
    # The corrupt file is synthetic.
    (folder / "broken.pkl").write_bytes(b"not a pickle")
    return str(folder)


def test_untrusted_pickles_are_rejected(spark, frames):
    with pytest.raises(PermissionError):
        imports.import_serialized_frames(spark, frames)


def test_corrupt_pickle_fails_import_without_writing(spark, frames, store):
    with pytest.raises(PythonException, match="broken.pkl"):
        imports.import_serialized_frames(spark, frames, store, trusted=True)
    assert not Workspace(spark, frames, store).table("imported_cycles").exists()


def test_pickle_import_aligns_columns_by_name_and_preserves_precision(
    spark, frames, store
):
    imported_df = imports.import_serialized_frames(
        spark, frames, store, trusted=True, skip_corrupt=True
    )
    assert rows_of(
        imported_df,
        "file_path",
        "entity",
        "end_ts",
        "start_ts",
        "quantity",
        "is_normal",
        "prev_normal",
    ) == [
        (
            "2020/3/cycles 1%2+ñ",
            2**60 + 1,
            datetime(2020, 3, 1, 3, 0, 0, 1, tzinfo=UTC),
            None,
            None,
            "True",
            "nan",
        ),
        ("2020/3/cycles 1%2+ñ", None, None, None, 2.0, None, None),
    ]
    assert rows_of(
        Workspace(spark, frames, store).report_table("corrupt_frames").read(),
        "file_path",
    ) == [("broken",)]


def test_pickle_and_parquet_feeds_produce_same_history(spark, tmp_path, store):
    tables = {
        "cycle_history": [
            make_cycle(2**60 + 1, 0, 10),
            make_cycle(None, 0, 10),
            make_cycle(3, 0, 10, quantity=np.inf),
        ],
        "snapshot_history": [
            make_snapshot(1, 0, 1.0),
            make_snapshot(2, 0, 1.0, is_normal=None),
        ],
    }
    files = {
        "cycle_files/2020/3/cycles_1-3-2020": [
            make_cycle(None, 0, 10, quantity=1.0),
            make_cycle(4, 0, 10),
        ],
        "cycle_files/2020/3/cycles_2-3-2020": [
            make_cycle(None, 0, 10, quantity=2.0),
            make_cycle(None, 0, 10, quantity=3.0),
        ],
        "snapshot_files/2020/3/1/1_3_2020_0_30": [make_snapshot(1, 0, 5.0)],
        "snapshot_files/2020/3/1/1_3_2020_1_0": [
            make_snapshot(1, 0, 6.0),
            make_snapshot(1, 1, 6.0),
        ],
    }
    parquet_dir = write_source(tmp_path, **tables)
    pickle_dir = tmp_path / "pickles"
    for name, rows in files.items():
        write_table(Path(parquet_dir, name), name.split("/")[0], rows)
    histories = {
        "cycle_history": tables["cycle_history"],
        "snapshot_history/only part": tables["snapshot_history"],
    }
    for i, (name, rows) in enumerate((files | histories).items()):
        (pickle_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pdf = pd.DataFrame(rows).assign(
            entity=pd.array([row["entity"] for row in rows], "Int64")
        )
        pdf.columns = [
            (column, *COLUMN_ALIASES.get(column, [column]) * 2)[i % 3] for column in pdf
        ]
        pdf.to_pickle(pickle_dir / f"{name}.pkl")
    # The corrupt files are synthetic. Only the first has a valid file name within the run's lookback window.
    for name in (
        "2020/3/cycles_9-3-2020",
        "2020/3/cycles_8-3-2020_copy",
        "2020/2/cycles_6-2-2020",
    ):
        (pickle_dir / "cycle_files" / name).parent.mkdir(exist_ok=True)
        (pickle_dir / f"cycle_files/{name}.pkl").write_bytes(b"not a pickle")

    workspace = Workspace(spark, str(pickle_dir), store)
    with pytest.raises(PermissionError):
        imports.collect_pickled_feeds(spark, str(pickle_dir), store)
    with pytest.raises(PythonException, match="cycles_9-3-2020.pkl"):
        imports.collect_pickled_feeds(spark, str(pickle_dir), store, trusted=True)
    assert not Path(store).exists()
    for _ in range(2):
        feeds_df = imports.collect_pickled_feeds(
            spark, str(pickle_dir), store, trusted=True, skip_corrupt=True
        )
    assert rows_of(workspace.report_table("corrupt_frames").read(), "file_path") == [
        ("2020/3/cycles_9-3-2020",)
    ]
    for feed, job in {
        "cycles": collection.collect_cycles,
        "snapshots": collection.collect_snapshots,
    }.items():
        expected_df = job(spark, parquet_dir)
        assert rows_of(
            feeds_df.where(feeds_df.feed == feed),
            "entity",
            "row_ts",
            *expected_df.columns[2:],
        ) == rows_of(expected_df)


def test_legacy_table_union_handles_column_aliases_and_order(spark, tmp_path, store):
    features_pdf = generate_feature_rows(30)
    source = str(tmp_path)
    for origin, alias_index in {"cycle": -1, "snapshot": 0}.items():
        origin_pdf = (
            features_pdf[features_pdf.origin == origin]
            .drop(columns="origin")
            .iloc[:, :: alias_index or 1]
        )
        origin_pdf = origin_pdf.rename(
            columns={
                name: aliases[alias_index] for name, aliases in COLUMN_ALIASES.items()
            }
        )
        origin_pdf.to_parquet(tmp_path / f"prepared_{origin}s.parquet")
    origin_pdf.drop(columns="diff_hrs").to_parquet(tmp_path / "incomplete")
    with pytest.raises(MissingColumnsError, match="elapsed"):
        imports.unite_legacy_training_tables(
            spark, source, store, snapshots="incomplete"
        )
    assert not Path(store).exists()

    imports.unite_legacy_training_tables(spark, source, store)
    workspace = Workspace(spark, source, store)
    stored_pdf = to_pandas_by_row_id(workspace.read("feature_rows"))
    assert stored_pdf.equals(
        features_pdf.set_index("row_id").replace(np.inf, np.nan)[stored_pdf.columns]
    )
    counts_df = workspace.report_table("feature_rows").read()
    assert rows_of(counts_df, "origin", "n_rows") == [("cycle", 15), ("snapshot", 15)]
