"""Streaming labelling of snapshots once their cycle has arrived and its settling period has elapsed."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulcast.clock import Period, RunClock
from haulcast.operators.labelling import filter_eligible_cycles, assign_labels
from haulcast.operators.merge import deduplicate_by_key
from haulcast.plans.common import with_measure_list
from haulcast.schema import CYCLE_KEY, LABEL_SCHEMA, SNAPSHOT_KEY, TABLE_SCHEMAS
from haulcast.session import create_local_df, materialize, scratch_scope
from haulcast.sources.reach import read_snapshots_for_cycles
from haulcast.sources.store import PartitionSpec, StateTable
from haulcast.sources.workspace import Workspace
from haulcast.streaming.landing import LandingZone

# Compact a monthly label partition into one folder once appends have spread it over more than this many.
MAX_FOLDERS_PER_MONTH = 8


class StreamingLabeller:
    """Labels the snapshot history from a stream of cycles, writing to `live_labels`, partitioned by month.

    Eligible cycles are buffered in the `waiting_cycles` table until `now()` is `settling` past their end. Labels are
    committed before their cycles are removed from that table, and cycles that already have labels are skipped. Each
    cycle's labels are therefore written exactly once, even after a replay or duplicate delivery.

    Each batch cleans up its scratch tables and old versions of `waiting_cycles`, so the stream can run indefinitely.
    """

    def __init__(
        self,
        workspace: Workspace,
        period: Period,
        now: Callable[[], datetime],
        settling: timedelta = RunClock.settling,
    ):
        self._workspace = workspace
        self._period = period
        self._now = now
        self._settling = settling
        self._waiting = StateTable(workspace.store / "waiting_cycles")
        self._labels = workspace.table(
            "live_labels", PartitionSpec("end_ts", SNAPSHOT_KEY)
        )

    def start(self, landing: LandingZone) -> StreamingQuery:
        cycles_df = filter_eligible_cycles(
            landing.read(self._workspace.spark, "cycle_history"), self._period
        )
        writer = cycles_df.writeStream.foreachBatch(
            lambda batch_df, _: self.advance(batch_df)
        )
        return landing.start(writer, self._workspace, "live_labels")

    @scratch_scope()
    def advance(self, batch_df: DataFrame | None = None) -> None:
        """Buffer any new eligible cycles, and label all pending cycles whose settling period has elapsed."""
        is_settled = F.col("end_ts") <= F.lit(self._now() - self._settling)
        pending_df = (
            self._waiting.read() if self._waiting.exists() else self._no_cycles()
        )
        if batch_df is not None:
            pending_df = materialize(
                deduplicate_by_key(
                    pending_df.unionByName(batch_df), CYCLE_KEY, pending_df.columns
                )
            )
        settled_df = pending_df.filter(is_settled)
        n_settled = settled_df.count()
        if n_settled:
            self._label(settled_df)
        if n_settled or batch_df is not None:
            self._waiting.replace(pending_df.filter(~is_settled))

    def _no_cycles(self) -> DataFrame:
        return filter_eligible_cycles(
            create_local_df(self._workspace.spark, [], TABLE_SCHEMAS["cycle_history"]),
            self._period,
        )

    def _label(self, cycles_df: DataFrame) -> None:
        snapshots_df = read_snapshots_for_cycles(self._workspace, cycles_df).drop(
            "prediction"
        )
        if self._labels.exists():
            labelled_keys_df = (
                self._labels.read(self._labels.parts_of(cycles_df))
                .select(*CYCLE_KEY)
                .distinct()
            )
            cycles_df = cycles_df.join(labelled_keys_df, list(CYCLE_KEY), "left_anti")
        self._labels.append(assign_labels(snapshots_df, cycles_df, self._period))
        self._labels.compact(MAX_FOLDERS_PER_MONTH)

    def read(self) -> DataFrame:
        """Return all labels written so far."""
        return (
            self._labels.read()
            if self._labels.exists()
            else create_local_df(self._workspace.spark, [], LABEL_SCHEMA)
        )


def label_arriving_cycles(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    landing: LandingZone,
    period: Period,
    now: Callable[[], datetime],
) -> DataFrame:
    """Label snapshots from incoming cycles once those have been closed for three days, and return all labels.

    `now` returns the run time. It is called once per batch and again when the stream ends, since a cycle's settling
    period can elapse while no files arrive.
    """
    labeller = StreamingLabeller(Workspace(spark, source_dir, store_dir), period, now)
    labeller.start(landing).awaitTermination()
    labeller.advance()
    return with_measure_list(labeller.read())
