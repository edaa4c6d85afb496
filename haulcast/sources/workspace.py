"""Access to a job's input tables, output tables and reports."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulcast.clock import RunClock, SlotGrid
from haulcast.functions.values import all_not_null
from haulcast.schema import HISTORY_KEYS, TABLE_SCHEMAS
from haulcast.session import (
    limit_codegen_method_size,
    create_local_df,
    new_scratch_path,
)
from haulcast.sources.feeds import (
    Feed,
    list_existing_files,
    filter_by_slots,
    scan_dated_files,
)
from haulcast.sources.folders import Folder
from haulcast.sources.store import PartitionSpec, StoredTable
from haulcast.sources.tables import read_table, require_columns
from haulcast.sources.versions import upsert_versions

log = logging.getLogger(__name__)


class Workspace:
    """A read-only *source* directory of `<table>.parquet` inputs, and a *store* directory for all job outputs.

    A stored table overrides the source table of the same name, so runs that share a store build on each other's
    output. Without `store_dir`, the store is a new directory under `spark.checkpoint.dir`.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, store_dir: str | None = None
    ):
        limit_codegen_method_size(spark)
        self.spark = spark
        self._source = Folder(spark, source_dir)
        self.store = Folder(spark, store_dir or new_scratch_path(spark))
        self.training_state = self.store / "training_state"

    def has_source(self, name: str) -> bool:
        return (self._source / f"{name}.parquet").exists()

    def source(
        self,
        name: str,
        *columns: str,
        pad: bool = False,
        required: Collection[str] = (),
    ) -> DataFrame:
        """Read the given columns of a source table, defaulting to all columns in its declared schema."""
        schema = (
            StructType([TABLE_SCHEMAS[name][column] for column in columns])
            if columns
            else TABLE_SCHEMAS[name]
        )
        return read_table(
            self.spark,
            (self._source / f"{name}.parquet").path,
            schema,
            pad=pad,
            required=required,
        )

    def table(
        self, name: str, partition_spec: PartitionSpec | None = None
    ) -> StoredTable:
        return StoredTable(self.store / name, partition_spec)

    def recent(self, history_name: str) -> StoredTable:
        """Return the staging table of streamed rows that have not yet been merged into a history table."""
        return self.table(f"{history_name}_recent")

    def read(
        self,
        name: str,
        *columns: str,
        required: Collection[str] = (),
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the stored table, falling back to the source table, and drop rows missing a `required` numeric value.

        History tables include their staged rows. Passing `parts` allows other partitions to be pruned. Fails fast
        if a column is missing.
        """
        table = self.table(name)
        has_staged_rows = name in HISTORY_KEYS and self.recent(name).data_folders()
        if not (table.exists() or has_staged_rows):
            require_columns(TABLE_SCHEMAS[name].names, columns, name)
            return self.source(name, *columns, required=required)
        df = (
            table.read(parts if table.is_divided() else None)
            if table.exists()
            else self.source(name)
        )
        if has_staged_rows:
            df = upsert_versions(name, self.recent(name).read(), df)
        columns = columns or TABLE_SCHEMAS[name].names
        require_columns(df.columns, columns, table.folder.path)
        return df.select(*columns).filter(all_not_null(required))

    def arrivals(
        self, feed: Feed, slots: SlotGrid, skip_corrupt: bool = False
    ) -> DataFrame:
        """Read a feed's rows for the given slots from its landing table, falling back to its tree of dated files."""
        if self.has_source(feed.table):
            return filter_by_slots(self.source(feed.table, pad=True), feed, slots)
        return scan_dated_files(self._source / feed.table, feed, slots, skip_corrupt)

    def arrived_files(self, feed: Feed, slots: SlotGrid) -> DataFrame:
        """Return the `file_path` of each file that has arrived for the given slots."""
        if self.has_source(feed.table):
            return self.source(feed.table, "file_path", pad=True).distinct()
        file_paths = list_existing_files(self._source / feed.table, feed, slots)
        return create_local_df(self.spark, zip(file_paths), "file_path string")

    def run_on(self, clock: RunClock, input_tables: Iterable[str]) -> dict:
        """Return run metadata with the current input table versions. The run's output is stale once they change."""
        versions = {
            name: self.table(name).version() + self.recent(name).version()
            for name in input_tables
        }
        return {
            "run_id": clock.run_id,
            "settled_until": clock.settled_until.isoformat(),
            "inputs": versions,
        }

    def stage(
        self, name: str, run_id: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Write `build()` to a table and return it. A resumed run reuses the table if it has already written it."""
        table = self.table(name)
        if table.written_by(run_id):
            log.info("%s is already finished for run %s", name, run_id)
            return table.read()
        return table.replace(build(), run_id)

    def report_table(self, name: str) -> StoredTable:
        return StoredTable(self.store / "reports" / name, file_format="csv")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a CSV report with a header, and return it as written."""
        table = self.report_table(name)
        log.info("Writing the report %s", table.folder.path)
        return table.replace(df)

    def report_values(
        self, name: str, rows: Iterable[Sequence], schema: str
    ) -> DataFrame:
        """Write a few driver-side rows as a single-file report, preserving their order."""
        return self.report(name, create_local_df(self.spark, rows, schema).coalesce(1))
