from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulcast.session import create_local_df, new_scratch_path, get_checkpoint_dir
from haulcast.sources.folders import Folder
from haulcast.sources.store import CommitLog, PartitionSpec, StoredTable
from haulcast.sources.tables import MissingColumnsError, read_table
from haulcast.sources.workspace import Workspace
from tests.comparison import rows_of
from tests.sample_data import timestamp_at_hour


def create_timestamped_df(spark, *rows):
    return create_local_df(
        spark,
        [
            (row_no, None if hour is None else timestamp_at_hour(hour))
            for row_no, hour in rows
        ],
        "no int, time timestamp",
    )


def test_table_can_be_overwritten_by_plan_that_reads_it(spark, store):
    table = StoredTable(Folder(spark, store))
    before_df = table.replace(spark.range(3), run="first")
    after_df = table.replace(
        before_df.select((F.col("id") * 10).alias("id")), run="second"
    )
    assert rows_of(before_df) == [(0,), (1,), (2,)]
    assert rows_of(after_df) == [(0,), (10,), (20,)]
    assert table.written_by("second") and not table.written_by("first")


def test_failed_write_preserves_previous_table_version(spark, store):
    table = StoredTable(Folder(spark, store))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()))
    assert rows_of(table.read()) == [(0,), (1,)]
    table.append(spark.range(1))
    assert rows_of(table.read()) == [(0,), (0,), (1,)]


def test_partition_overwrite_preserves_other_partitions(spark, store):
    table = StoredTable(Folder(spark, store), PartitionSpec("time", ("no",), "day"))
    table.replace(create_timestamped_df(spark, (1, 0), (2, 24), (3, 48), (4, None)))
    untouched = {
        folder
        for folder in table.data_folders()
        if folder.endswith(("2020-03-01", "unknown"))
    }
    assert table.parts_of(create_timestamped_df(spark, (0, 25), (0, None))) == {
        "2020-03-02",
        "unknown",
    }

    table.replace(
        create_timestamped_df(spark, (5, 30)), parts={"2020-03-02", "2020-03-03"}
    )
    assert rows_of(table.read(), "no") == [(1,), (4,), (5,)]
    assert rows_of(table.read({"unknown"}), "no") == [(4,)]
    assert len(untouched) == 2 and untouched < set(table.data_folders())


def test_compaction_bounds_folder_count_across_appends(spark, store):
    table = StoredTable(Folder(spark, store), PartitionSpec("time", ("no",)))
    for row_no in range(50):
        table.append(create_timestamped_df(spark, (row_no, 20 * row_no)))
        table.compact(8)
        assert len(table.data_folders()) <= 8 * 2
    assert rows_of(table.read(), "no") == list(zip(range(50)))
    assert rows_of(table.read().where(table.layout.within({"2020-04"}))) == rows_of(
        table.read({"2020-04"})
    )


def test_empty_table_preserves_columns(spark, store):
    stored_df = StoredTable(
        Folder(spark, store), PartitionSpec("time", ("no",))
    ).replace(create_timestamped_df(spark))
    assert stored_df.columns == ["no", "time"] and stored_df.count() == 0


def test_conflicting_commit_is_rejected(spark, store):
    commit_log = CommitLog(Folder(spark, store))
    commit_log.commit(None, writer="first")
    with pytest.raises(FileExistsError):
        commit_log.commit(None, writer="second")
    assert commit_log.latest()["writer"] == "first"


def test_latest_commit_is_found_as_log_grows(spark, store):
    commit_log = CommitLog(Folder(spark, store))
    for commit_no in range(1, 11):
        commit_log.commit(commit_log.latest())
        assert commit_log.latest() == {"number": commit_no}


def test_report_is_written_as_single_ordered_csv_with_header(spark, store):
    workspace = Workspace(spark, store, store)
    workspace.report_values(
        "ranking", [("b, c", 2.5), ("a", None)], "feature string, importance double"
    )
    (csv_path,) = Path(workspace.report_table("ranking").data_folders()[0]).glob(
        "*.csv"
    )
    assert csv_path.read_text().splitlines() == [
        "feature,importance",
        '"b, c",2.5',
        "a,",
    ]


def test_read_table_resolves_aliases_and_reports_missing_columns(spark, tmp_path):
    path = str(tmp_path / "old.parquet")
    pd.DataFrame(
        {"Cantidad": [5.0, float("inf")], "diff hrs": [1.0, 2.0], "turno": ["a", "b"]}
    ).to_parquet(path)
    schema = StructType.fromDDL("quantity double, elapsed double, payload double")
    aliases = {
        "quantity": ("cantidad", "Cantidad"),
        "elapsed": ("diff_hrs", "diff hrs"),
    }
    assert rows_of(read_table(spark, path, schema, aliases, pad=True)) == [
        (5.0, 1.0, None),
        (None, 2.0, None),
    ]
    with pytest.raises(MissingColumnsError, match="lacks the columns payload$"):
        read_table(spark, path, schema, aliases)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(get_checkpoint_dir(spark) + "/")
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
