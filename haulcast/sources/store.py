"""Output tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job would lose the table, and it cannot overwrite a
table it is reading. Instead, every write goes to a new folder, and a small commit file, written last, lists the folders
that make up the table. Nothing is deleted, except that a `StateTable` cleans up its own earlier writes.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.wallclock import to_local_date
from haulcast.sources.folders import Folder

# Identifies the run that produced a write: a name or a JSON-serializable dictionary.
type Run = str | dict

_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}


class CommitLog:
    """Sequentially numbered commit files for one output. The latest commit describes its current state."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._log = folder / "commits"

    def new_data_folder(self) -> str:
        """Return a unique folder path relative to the output. It is not visible to readers until committed."""
        return f"data/{uuid.uuid4().hex}"

    def latest(self) -> dict | None:
        # Streaming jobs produce many commits, so binary search the contiguous numbers instead of listing the log.
        def is_missing(version: int) -> bool:
            return not (self._log / f"{version:010d}.json").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            json.loads(self._log.read_bytes(f"{version:010d}.json"))
            if version
            else None
        )

    def newest_first(self) -> Iterator[dict]:
        return (
            json.loads(self._log.read_bytes(name))
            for name in reversed(self._log.names())
        )

    def commit(self, parent_commit: dict | None, **metadata) -> None:
        """Write the commit that follows `parent_commit`. Fails if a concurrent run has already written it."""
        version = parent_commit["number"] + 1 if parent_commit else 1
        self._log.publish(
            f"{version:010d}.json", json.dumps({"number": version, **metadata}).encode()
        )


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by the 'day' or 'month' of a timestamp column, and the sort order within each file."""

    time: str
    order: tuple[str, ...]
    grain: str = "month"
    zone: str = "UTC"

    def part(self) -> Column:
        day = to_local_date(F.col(self.time), self.zone).cast("string")
        return F.coalesce(
            day if self.grain == "day" else F.substring_index(day, "-", 2),
            F.lit("unknown"),
        )

    def within(self, parts: Collection[str]) -> Column:
        """Build a filter for the given partitions, using time ranges so Parquet can skip row groups."""
        condition = F.col(self.time).isNull() if "unknown" in parts else F.lit(False)
        for partition in sorted(set(parts) - {"unknown"}):
            start = datetime.fromisoformat(f"{partition}-01"[:10]).replace(
                tzinfo=ZoneInfo(self.zone)
            )
            end = (
                start + timedelta(days=1)
                if self.grain == "day"
                else (start + timedelta(days=31)).replace(day=1)
            )
            condition |= (F.col(self.time) >= start) & (F.col(self.time) < end)
        return condition


class StoredTable:
    """A Parquet or CSV table with atomic writes.

    A write can record the `run` that produced it, so a restarted run can skip that write.
    """

    def __init__(
        self,
        folder: Folder,
        layout: PartitionSpec | None = None,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.layout = layout
        self._format = file_format
        self._options = _CSV_OPTIONS if file_format == "csv" else {}
        self._commits = CommitLog(folder)

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return (self._commits.latest() or {}).get("number", 0)

    def exists(self) -> bool:
        return self.version() > 0

    def last_run(self) -> Run | None:
        return (self._commits.latest() or {}).get("run")

    def written_by(self, run: Run) -> bool:
        return self.last_run() == run

    def runs(self) -> Iterator[Run]:
        """Iterate over the runs recorded in the commit log, newest first."""
        return (
            commit["run"]
            for commit in self._commits.newest_first()
            if commit["run"] is not None
        )

    def is_divided(self) -> bool:
        """Return whether the stored data is partitioned, which is required to read or replace individual partitions."""
        latest = self._commits.latest()
        return latest is not None and None not in latest["folders"].values()

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table or the given partitions. Later writes do not affect the result."""
        latest = self._commits.latest()
        if latest is None:
            raise FileNotFoundError(f"No table has been stored in {self.folder.path}")
        paths = [
            (self.folder / name).path
            for name, partition in latest["folders"].items()
            if parts is None or partition in parts
        ]
        reader = self.folder.spark.read.format(self._format).options(**self._options)
        return reader.schema(latest["schema"]).load(paths)

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`: one short string per day or month."""
        return {
            partition
            for (partition,) in df.select(self.layout.part()).distinct().collect()
        }

    def replace(
        self,
        df: DataFrame,
        run: Run | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table, or only the given partitions, with `df` and return the updated table."""
        latest = self._commits.latest()
        retained_folders = {}
        if latest and parts is not None:
            retained_folders = {
                name: partition
                for name, partition in latest["folders"].items()
                if partition not in parts
            }
        self._write(df, run, latest, retained_folders)
        return self.read()

    def append(self, df: DataFrame, run: Run | None = None) -> None:
        latest = self._commits.latest()
        self._write(df, run, latest, latest["folders"] if latest else {})

    def compact(self, max_folders: int) -> None:
        """Compact each partition that spans more than `max_folders` folders into a single folder."""
        latest = self._commits.latest()
        if fragmented := {
            partition
            for partition, count in Counter(latest["folders"].values()).items()
            if count > max_folders
        }:
            self.replace(self.read(fragmented), latest["run"], fragmented)

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        latest = self._commits.latest()
        self._commits.commit(latest, run=None, folders={}, schema=latest["schema"])

    def data_folders(self) -> list[str]:
        """Return the current version's data folders. Other folders under `data` are obsolete and can be deleted."""
        latest = self._commits.latest()
        return (
            [(self.folder / name).path for name in latest["folders"]] if latest else []
        )

    def _write(
        self,
        df: DataFrame,
        run: Run | None,
        parent_commit: dict | None,
        retained_folders: dict[str, str | None],
    ) -> None:
        name = self._commits.new_data_folder()
        target = self.folder / name
        if self.layout is None:
            df.write.save(target.path, self._format, **self._options)
            added_folders = {name: None}
        else:
            grain = self.layout.grain
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            output_df = df.withColumn(grain, self.layout.part()).hint(
                "rebalance", grain
            )
            output_df = output_df.sortWithinPartitions(
                grain, *map(F.asc_nulls_last, self.layout.order)
            )
            output_df.write.save(
                target.path, self._format, partitionBy=grain, **self._options
            )
            added_folders = {
                f"{name}/{entry}": entry.removeprefix(f"{grain}=")
                for entry in target.names()
            }
        self._commits.commit(
            parent_commit,
            run=run,
            folders={**retained_folders, **added_folders},
            schema=df.schema.toNullable().toDDL(),
        )


class StateTable(StoredTable):
    """A table that is repeatedly overwritten by a single long-running job and has no other readers.

    After each overwrite commits, superseded data written by this instance is deleted. Data from earlier runs is kept.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._own: set[str] = set()

    def replace(
        self,
        df: DataFrame,
        run: Run | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        previous_folders = set(self.data_folders())
        updated_df = super().replace(df, run, parts)
        current_folders = set(self.data_folders())
        for path in self._own - current_folders:
            Folder(self.folder.spark, path).remove()
        self._own = (self._own & current_folders) | (current_folders - previous_folders)
        return updated_df
