"""Streaming ingestion into the history tables, handling late, duplicate and out-of-order files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulcast.plans.common import with_measure_list
from haulcast.sources.histories import CYCLE_HISTORY, SNAPSHOT_HISTORY, History
from haulcast.sources.versions import upsert_versions, merge_versions
from haulcast.sources.workspace import Workspace
from haulcast.streaming.landing import LandingZone


class LiveHistory:
    """A history table updated from a stream.

    Rows can be months late, so nearly every batch touches many monthly partitions, and rewriting those each time would
    cause heavy write amplification. Each batch is therefore upserted into a small staging table that is merged on
    read. The staging table is compacted into the history every `fold_every` batches, and when the stream ends.

    Version precedence for a key depends only on the source file and line, which are stored with each row. The result
    is therefore independent of arrival order, and replaying a batch after a restart is idempotent.
    """

    def __init__(self, workspace: Workspace, history: History, fold_every: int):
        self._workspace = workspace
        self._history = history
        self._fold_every = fold_every
        self._folded = workspace.table(history.table)
        self._recent = workspace.recent(history.table)
        self._winners = partial(merge_versions, history.table)

    def start(self, landing: LandingZone) -> StreamingQuery:
        feed = self._history.feed
        df = landing.read(self._workspace.spark, feed.table).withColumn(
            "file_slot", feed.slot_of(F.col("file_path"))
        )
        on_schedule_df = df.filter(feed.on_schedule(F.col("file_slot"))).drop(
            "file_path"
        )
        return landing.start(
            on_schedule_df.writeStream.foreachBatch(self.upsert),
            self._workspace,
            self._history.table,
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._recent.replace(
            self._winners(
                batch_df, self._recent.read() if self._recent.exists() else None
            )
        )
        if (batch_id + 1) % self._fold_every == 0:
            self.fold()

    def fold(self) -> None:
        """Merge the staged rows into the history table and clear the staging table."""
        if self._recent.data_folders():
            self._history.update(self._workspace, self._recent.read(), self._winners)
            self._recent.clear()

    def read(self) -> DataFrame:
        """Return the history as of the last batch, with each row's `file_slot` and `line_id`."""
        if self._folded.exists():
            df = self._folded.read()
        else:
            null_provenance = {
                "line_id": F.lit(None).cast("bigint"),
                "file_slot": F.lit(None).cast("timestamp_ntz"),
            }
            df = self._workspace.source(self._history.table).withColumns(
                null_provenance
            )
        return (
            upsert_versions(self._history.table, self._recent.read(), df)
            if self._recent.data_folders()
            else df
        )

    def ingest(self, landing: LandingZone) -> DataFrame:
        """Run the stream until it terminates, and return the history."""
        self.start(landing).awaitTermination()
        self.fold()
        return self.read()


def ingest_cycles(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    landing: LandingZone,
    fold_every: int = 3,
) -> DataFrame:
    """Stream daily files into the cycle history, keeping the latest file's version, with no late-data cutoff."""
    history_df = LiveHistory(
        Workspace(spark, source_dir, store_dir), CYCLE_HISTORY, fold_every
    ).ingest(landing)
    dated_df = history_df.withColumn("file_day", F.col("file_slot").cast("date"))
    return with_measure_list(dated_df.drop("file_slot", "line_id"), "file_day")


def ingest_snapshots(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    landing: LandingZone,
    fold_every: int = 48,
) -> DataFrame:
    """Stream half-hourly files into the snapshot history, keeping the earliest file's version, with no late-data cutoff."""
    history_df = LiveHistory(
        Workspace(spark, source_dir, store_dir), SNAPSHOT_HISTORY, fold_every
    ).ingest(landing)
    return with_measure_list(history_df.drop("line_id"), "file_slot")
