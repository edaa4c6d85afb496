"""Streaming file source for a Parquet landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulcast.functions.values import nullify_non_finite
from haulcast.schema import TABLE_SCHEMAS
from haulcast.sources.feeds import FEEDS, with_file_provenance
from haulcast.sources.workspace import Workspace


@dataclass(frozen=True)
class LandingZone:
    """A recursively scanned landing directory and its trigger settings. Corrections must arrive as new files.

    With a `poll` interval such as '5 minutes', the stream runs until it is stopped. Without one, it processes the
    available files and terminates, which suits scheduled jobs.
    """

    path: str
    files_per_batch: int = 1000
    poll: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream incoming rows using the table's declared schema, replacing non-finite numbers with null."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        df = (
            spark.readStream.schema(TABLE_SCHEMAS[table_name])
            .options(**options)
            .parquet(self.path)
        )
        for feed in FEEDS:
            if feed.table == table_name:
                df = with_file_provenance(df, feed)
        return nullify_non_finite(df)

    def start(
        self, writer: DataStreamWriter, workspace: Workspace, name: str
    ) -> StreamingQuery:
        """Start a streaming query with its checkpoint in the store, so that it resumes after a restart."""
        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        return (
            writer.option(
                "checkpointLocation", (workspace.store / "streams" / name).path
            )
            .trigger(**trigger)
            .start()
        )
