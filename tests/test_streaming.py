from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulcast.clock import SEASON_END
from haulcast.operators.labelling import filter_eligible_cycles
from haulcast.plans.scoring_sql import snapshot_predictions_sql
from haulcast.sources.histories import CYCLE_HISTORY
from haulcast.sources.store import StoredTable
from haulcast.sources.workspace import Workspace
from haulcast.streaming import labelling
from haulcast.streaming.ingest import LiveHistory, ingest_cycles, ingest_snapshots
from haulcast.streaming.labelling import label_arriving_cycles
from haulcast.streaming.landing import LandingZone
from haulcast.streaming.scoring import score_arriving_snapshots
from tests.comparison import assert_matches_sql, rows_of
from tests.plan_shapes import list_scratch_tables
from tests.sample_data import (
    make_cycle,
    timestamp_at_hour,
    make_snapshot,
    write_source,
    write_table,
)


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    (tmp_path / "landing").mkdir()
    return LandingZone(str(tmp_path / "landing"), files_per_batch=1)


def stop(*_):
    raise InterruptedError


def test_late_file_and_replayed_batch_do_not_overwrite_newer_rows(
    spark, tmp_path, store, landing, monkeypatch
):
    source = write_source(
        tmp_path,
        cycle_history=[
            make_cycle(1, 0, 10, quantity=1.0),
            make_cycle(2, 0, 10, quantity=2.0),
        ],
    )

    def write_landing_file(name: str, *cycles: dict) -> None:
        write_table(Path(landing.path, name), "cycle_history", list(cycles))

    write_landing_file(
        "2020/3/cycles_9-3-2020",
        make_cycle(1, 0, 10, quantity=None),
        make_cycle(1, 0, 10, quantity=4.0),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "clear", stop)
        ingest_cycles(spark, source, store, landing, fold_every=1)

    write_landing_file(
        "2020/3/cycles_2-3-2020",
        make_cycle(1, 0, 10, quantity=5.0),
        make_cycle(None, 0, 10, quantity=6.0),
    )
    write_landing_file(
        "2020/3/cycles_20-3-2020_copy", make_cycle(2, 0, 10, quantity=7.0)
    )
    history_df = ingest_cycles(spark, source, store, landing, fold_every=3)
    expected = [
        (1, None, date(2020, 3, 9)),
        (2, 2.0, None),
        (None, 6.0, date(2020, 3, 2)),
    ]
    assert rows_of(history_df, "entity", "quantity", "file_day") == expected
    batch_read_df = Workspace(spark, source, store).read("cycle_history")
    assert rows_of(batch_read_df, "entity", "quantity") == [row[:2] for row in expected]


def test_stream_merges_rows_into_history_on_completion(spark, tmp_path, store, landing):
    source = write_source(
        tmp_path, snapshot_history=[make_snapshot(1, 0, 0.0), make_snapshot(2, 0, 0.0)]
    )
    for file_no, time_slot in enumerate(["2_0", "0_30", "0_15"]):
        row = make_snapshot(
            1,
            0,
            0.0,
            quantity=file_no + 1.0,
            line_id=file_no,
            file_path=f"2020/3/1/1_3_2020_{time_slot}",
        )
        write_table(Path(landing.path, f"{file_no}.parquet"), "snapshot_files", [row])
    history_df = ingest_snapshots(spark, source, store, landing)
    assert rows_of(history_df, "quantity", "file_slot") == [
        (2.0, datetime(2020, 3, 1, 0, 30)),
        (900.0, None),
    ]
    workspace = Workspace(spark, source, store)
    assert rows_of(workspace.table("snapshot_history").read(), "quantity") == [
        (2.0,),
        (900.0,),
    ]
    assert not workspace.recent("snapshot_history").data_folders()


def test_batch_reads_include_rows_ingested_by_active_stream(
    spark, tmp_path, store, landing
):
    history = [make_cycle(entity, 0, 10, quantity=5.0) for entity in (1, 2)]
    workspace = Workspace(spark, write_source(tmp_path, cycle_history=history), store)
    live_history = LiveHistory(workspace, CYCLE_HISTORY, fold_every=9)
    initial_run = workspace.run_on(SEASON_END, ["cycle_history"])
    query = live_history.start(LandingZone(landing.path, poll="200 milliseconds"))
    try:
        write_table(
            tmp_path / "upload",
            "cycle_files",
            [make_cycle(1, 0, 10, file_path="2020/3/cycles_1-3-2020")],
        )
        Path(landing.path, "first.parquet").hardlink_to(tmp_path / "upload")
        # Wait twice: the first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and rows_of(
            live_history.read(), "entity", "quantity"
        ) == [(1, 1000), (2, 5)]
        assert rows_of(workspace.read("cycle_history", "entity", "quantity")) == [
            (1, 1000),
            (2, 5),
        ]
        assert workspace.run_on(SEASON_END, ["cycle_history"]) != initial_run
    finally:
        query.stop()


def test_cycles_are_labelled_exactly_once_after_three_day_delay(
    spark, tmp_path, store, landing, monkeypatch
):
    source = write_source(
        tmp_path, snapshot_history=[make_snapshot(1, 5, 4.0), make_snapshot(2, 25, 2.0)]
    )
    cycles = [make_cycle(1, 0, 10), make_cycle(2, 20, 30)]
    write_table(Path(landing.path, "first.parquet"), "cycle_history", cycles)

    def run_labelling_at(run_hour: float) -> list[tuple]:
        labels_df = label_arriving_cycles(
            spark,
            source,
            store,
            landing,
            SEASON_END.label_period,
            lambda: timestamp_at_hour(run_hour),
        )
        return rows_of(labels_df, "entity", "quantity")

    # Simulate a failure after the first labels are written but before the pending cycles are saved.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "replace", stop)
        run_labelling_at(82)
    write_table(Path(landing.path, "again.parquet"), "cycle_history", cycles)
    assert run_labelling_at(101.9) == [(1, 500)]
    assert run_labelling_at(102) == [(1, 500), (2, 250)]


def test_late_and_long_running_cycles_join_to_old_snapshots(
    spark, tmp_path, store, landing
):
    source = write_source(
        tmp_path,
        snapshot_history=[make_snapshot(entity, -995, 4.0) for entity in (1, 2, 3)],
    )
    cycles = [
        make_cycle(1, -1000, -990),
        make_cycle(2, -400_000, 10),
        make_cycle(3, 0, 10),
        make_cycle(None, -1000, 0),
    ]
    write_table(Path(landing.path, "cycles.parquet"), "cycle_history", cycles)
    labels_df = label_arriving_cycles(
        spark,
        source,
        store,
        landing,
        SEASON_END.label_period,
        lambda: timestamp_at_hour(100),
    )
    assert rows_of(labels_df, "entity", "quantity") == [(1, 500), (2, 500)]


def test_streaming_labeller_compacts_labels_and_cleans_up_temporary_data(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(labelling, "MAX_FOLDERS_PER_MONTH", 2)
    # Each of the 50 micro-batches adds one cycle; ten cycles become ready for labelling in every tenth batch.
    cycles = [
        make_cycle(entity, entity // 10, entity // 10 + 10) for entity in range(50)
    ]
    snapshots = [make_snapshot(entity, 5, 4.0) for entity in range(50)]
    source = write_source(tmp_path, cycle_history=cycles, snapshot_history=snapshots)
    workspace = Workspace(spark, source, store)
    period = SEASON_END.label_period
    run_times = (timestamp_at_hour(81 + batch_no // 10) for batch_no in range(1, 51))
    labeller = labelling.StreamingLabeller(workspace, period, lambda: next(run_times))
    eligible_df = filter_eligible_cycles(workspace.read("cycle_history"), period)
    scratch_before = list_scratch_tables(spark)
    for entity in range(50):
        labeller.advance(eligible_df.filter(f"entity = {entity}"))
        assert len(workspace.table("live_labels").data_folders()) <= 2
        assert (
            list_scratch_tables(spark) == scratch_before
            and len(list(Path(store, "waiting_cycles", "data").iterdir())) == 1
        )
    assert rows_of(labeller.read(), "entity", "quantity") == [
        (entity, 500) for entity in range(50)
    ]


def test_snapshots_are_scored_exactly_once_across_restarts(spark, tiny, store, landing):
    snapshots = pq.read_table(f"{tiny}/snapshot_files.parquet")
    for file_no, batch in enumerate([snapshots[100:], snapshots[:100]]):
        pq.write_table(batch, f"{landing.path}/{file_no}.parquet")
        scores_df = score_arriving_snapshots(spark, tiny, store, landing)
    assert_matches_sql(
        scores_df,
        snapshot_predictions_sql("snapshot_files", "line_id, entity, snap_ts"),
        tiny,
    )
