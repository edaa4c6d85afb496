import re
from pathlib import Path

import pandas as pd
import pytest

from haulcast.clock import RunClock
from haulcast.plans import cleaning, collection, labelling
from haulcast.plans.cleaning_sql import TRAINING_SET
from haulcast.plans.common import with_measure_list
from haulcast.sources import reach
from haulcast.sources.tables import MissingColumnsError
from haulcast.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of, run_sql
from tests.plan_shapes import explain_plan
from tests.sample_data import make_cycle, timestamp_at_hour, make_snapshot, write_source

# Truck 1 has two cycles that share a snapshot; the second has two rejected snapshots. Truck 2 has three rejected
# snapshots, truck 3 has no snapshots, and truck 4's progress counter stays at zero.
CYCLES = [
    make_cycle(1, 0, 10),
    make_cycle(1, 10, 22, quantity=2000.0, elapsed=12.0, progress=10.0),
    make_cycle(2, 0, 10, progress=3.0),
    make_cycle(3, 0, 10),
    make_cycle(4, 0, 10, progress=0.0),
]
SNAPSHOTS = [
    *(
        make_snapshot(1, hour, progress)
        for hour, progress in [
            (2, 2),
            (5, 4),
            (10, 8),
            (15, 5),
            (20, 11),
            (21, None),
            (23, 1),
        ]
    ),
    *(
        make_snapshot(2, hour, progress)
        for hour, progress in [(1, 1), (5, 4), (6, 5), (7, float("nan"))]
    ),
    make_snapshot(4, 1, 0.0),
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_source(tmp_path, cycle_history=CYCLES, snapshot_history=SNAPSHOTS)


def test_fuel_quantity_is_prorated_by_running_time(spark, source, store):
    labels_df = labelling.label_snapshots(spark, source, store)
    assert rows_of(labels_df, "entity", "snap_ts", "end_ts", "quantity") == [
        (1, timestamp_at_hour(2), timestamp_at_hour(10), 250),
        (1, timestamp_at_hour(5), timestamp_at_hour(10), 500),
        (1, timestamp_at_hour(10), timestamp_at_hour(10), 1000),
        (1, timestamp_at_hour(10), timestamp_at_hour(22), 1600),
        (1, timestamp_at_hour(15), timestamp_at_hour(22), 1000),
        (4, timestamp_at_hour(1), timestamp_at_hour(10), None),
    ]
    assert set(rows_of(labels_df, "prev_quantity", "is_normal", "prev_normal")) == {
        (900, "True", "False")
    }
    assert rows_of(
        Workspace(spark, source, store).report_table("usable_cycle_share").read()
    ) == [(5, 1, 3, 1, 0.6)]


def test_shared_snapshot_keeps_label_from_earlier_cycle(spark, source, store):
    cleaned_df = cleaning.clean_snapshots(spark, source, store)
    assert rows_of(cleaned_df, "snap_ts", "quantity", "is_normal", "prev_normal") == [
        (timestamp_at_hour(hour), litres, 1, 0)
        for hour, litres in [(2, 250), (5, 500), (10, 1000), (15, 1000)]
    ]
    report = (
        Workspace(spark, source, store).report_table("clean_snapshots").read().first()
    )
    assert report.n_rows == 4 and "rpm" in report.columns.split()


def test_plausibility_audit_boundary_values(spark, tmp_path):
    expected_verdicts = {
        (1500, 10, 3999): "plausible",
        (1501, 11, 7999): "plausible",
        (1200, 5, 301): "plausible",
        (1201, 5, 1000): "rate",
        (1000, 0, 1000): "rate",
        (1500, 11, 1000): "duration",
        (1501, 10, 1000): "duration",
        (1000, 10, 4000): "small_fill_payload",
        (50, 5, 1000): "quantity",
        (2000, 20, None): "payload",
        (2000, 60, 1000): "elapsed",
    }
    cycles = [
        make_cycle(entity, 0, 10, quantity=litres, elapsed=hours, payload=tonnes)
        for entity, (litres, hours, tonnes) in enumerate(expected_verdicts)
    ]
    audit_df = labelling.cycle_plausibility_audit(
        spark, write_source(tmp_path, cycle_history=cycles)
    )
    assert rows_of(audit_df, "entity", "verdict") == list(
        enumerate(expected_verdicts.values())
    )


def test_cleaning_fails_before_writing_if_column_is_missing(spark, source, store):
    path = f"{source}/cycle_history.parquet"
    pd.read_parquet(path).drop(columns="vel025").to_parquet(path)
    with pytest.raises(MissingColumnsError, match="vel025"):
        cleaning.clean_cycles(spark, source, store)
    assert not Path(store).exists()


def test_relabelling_applies_inserts_updates_and_deletes_idempotently(
    spark, tmp_path, store
):
    december_fields = {"ref_ts": timestamp_at_hour(-2000)}
    late_file_fields = {"line_id": 0, "file_path": "2020/4/1/1_4_2020_0_0"}
    source = write_source(
        tmp_path,
        cycle_history=[
            *CYCLES,
            make_cycle(5, -2000, -1990),
            make_cycle(6, -1000, -990),
        ],
        snapshot_history=[
            *SNAPSHOTS,
            make_snapshot(5, -1995, 4.0, **december_fields),
            make_snapshot(6, -995, 4.0),
        ],
        cycle_files=[
            make_cycle(
                1, 0, 10, quantity=800.0, line_id=0, file_path="2020/4/cycles_1-4-2020"
            )
        ],
        snapshot_files=[
            make_snapshot(2, 7, 3.0, **late_file_fields),
            make_snapshot(6, -995, 9.0, **late_file_fields | {"line_id": 1}),
        ],
    )
    changes_df = labelling.relabel_after_merge(spark, source, store)
    assert rows_of(
        changes_df, "entity", "change_kind", "old_quantity", "new_quantity"
    ) == [
        (1, "changed", 250, 200),
        (1, "changed", 500, 400),
        (1, "changed", 1000, 800),
        (2, "added", None, pytest.approx(1000 / 3)),
        (2, "added", None, 1000),
        (6, "removed", 500, None),
    ]
    table = Workspace(spark, source, store).table("labelled_snapshots")
    december_partition = table.data_folders()[0]
    updated_labels = with_measure_list(table.read()).toArrow()
    assert labelling.relabel_after_merge(spark, source, store).count() == 0
    assert (
        december_partition.endswith("2019-12")
        and december_partition in table.data_folders()
    )
    assert_same_rows(
        updated_labels, labelling.label_snapshots(spark, source, store).toArrow()
    )


def test_incremental_relabelling_adds_newly_finalized_cycles(spark, tmp_path, store):
    cycles = [
        make_cycle(1, -2000, -1990),
        make_cycle(2, -1000, -990),
        make_cycle(3, 0, 10),
    ]
    # Truck 2's snapshot incorrectly references a future refuelling.
    snapshots = [
        make_snapshot(1, -1995, 4.0, ref_ts=timestamp_at_hour(-2000)),
        make_snapshot(2, -995, 4.0),
        make_snapshot(3, 5, 4.0),
    ]
    source = write_source(tmp_path, cycle_history=cycles, snapshot_history=snapshots)
    table = Workspace(spark, source, store).table("labelled_snapshots")
    assert (
        labelling.relabel_after_merge(
            spark, source, store, RunClock(timestamp_at_hour(0))
        ).count()
        == 0
    )
    (december_partition,) = table.data_folders()

    changes_df = labelling.relabel_after_merge(
        spark, source, store, RunClock(timestamp_at_hour(100))
    )
    assert rows_of(changes_df, "entity", "change_kind") == [(2, "added"), (3, "added")]
    assert december_partition in table.data_folders() and table.read().count() == 3


def test_relabelling_prunes_month_partitions_outside_cycle_range(
    spark, tmp_path, store, written
):
    cycles = [make_cycle(1, -2000, -1990), make_cycle(3, 0, 10)]
    snapshots = [
        make_snapshot(1, -1995, 4.0, ref_ts=timestamp_at_hour(-2000)),
        make_snapshot(3, 5, 4.0),
    ]
    source = write_source(tmp_path, cycle_history=cycles, snapshot_history=snapshots)
    for run_hour in (0, 100):
        labelling.relabel_after_merge(
            spark, source, store, RunClock(timestamp_at_hour(run_hour))
        )
    (scanned_file,) = [
        path for path in written[-1].inputFiles() if "/snapshot_history/" in path
    ]
    assert "month=2020-03" in scanned_file and re.search(
        r"PushedFilters: .*LessThan\(snap_ts", explain_plan(written[-1])
    )


def test_snapshot_scan_covers_long_cycles_when_truck_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reach, "_MAX_LISTED_TRUCKS", 1)
    monkeypatch.setattr(reach, "_MAX_RANGES", 2)
    cycles = [
        make_cycle(1, -400_000, 10),
        make_cycle(2, -5000, 10),
        make_cycle(3, 0, 10),
        make_cycle(3, 50, 60),
        make_cycle(3, 500, 510),
    ]
    snapshots = [
        make_snapshot(entity, hour, hour)
        for entity in (1, 2, 3)
        for hour in (-995.0, 5.0, 30.0, 55.0, 200.0, 505.0)
    ]
    workspace = Workspace(
        spark, write_source(tmp_path, cycle_history=cycles, snapshot_history=snapshots)
    )
    actual = rows_of(
        reach.read_snapshots_for_cycles(workspace, workspace.read("cycle_history")),
        "entity",
        "progress",
    )
    all_rows = [(row["entity"], row["progress"]) for row in snapshots]
    assert actual == [row for row in all_rows if row not in [(3, -995), (3, 200)]]


def test_clean_snapshots_does_not_use_stale_labels(spark, tiny, store):
    initial_count = cleaning.clean_snapshots(spark, tiny, store).count()
    collection.collect_cycles(spark, tiny, store)
    collection.collect_snapshots(spark, tiny, store)
    expected_count = run_sql(
        f"SELECT * FROM ({TRAINING_SET}) WHERE origin = 'snapshot'", tiny
    ).num_rows
    assert (
        initial_count
        < cleaning.clean_snapshots(spark, tiny, store).count()
        == expected_count
    )


def test_interrupted_refresh_resumes_after_completed_stages(
    spark, tiny, store, monkeypatch
):
    def raise_interrupted(labels_df):
        raise InterruptedError

    # Labels written before the merge must not be treated as a completed stage.
    labelling.label_snapshots(spark, tiny, store)
    workspace = Workspace(spark, tiny, store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cleaning, "without_later_labels", raise_interrupted)
        cleaning.refresh_training_set(spark, tiny, store)
    completed_tables = (
        "cycle_history",
        "snapshot_history",
        "labelled_snapshots",
        "clean_cycles",
    )
    assert all(workspace.table(name).exists() for name in completed_tables)
    folders = [workspace.table(name).data_folders() for name in completed_tables]

    training_df = cleaning.refresh_training_set(spark, tiny, store)
    assert_matches_sql(training_df, TRAINING_SET, tiny)
    assert folders == [
        workspace.table(name).data_folders() for name in completed_tables
    ]
    row_counts = dict(
        rows_of(
            workspace.report_table("training_set_stages").read(), "table_name", "n_rows"
        )
    )
    assert (
        len(row_counts) == 6
        and row_counts["clean_cycles"] + row_counts["clean_snapshots"]
        == training_df.count()
    )
