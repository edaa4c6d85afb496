"""Dated file feeds for cycles, snapshots and sensor status.

A file is named after its *slot*, a wall-clock time at the site. Only the canonical, unpadded name matches, so copies
and misplaced files are never read. A feed is either a directory tree of such files or a *landing table*, which holds
the rows of all files with their `file_path`.
"""

import posixpath
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.clock import SlotGrid
from haulcast.functions.values import nullify_non_finite
from haulcast.functions.wallclock import wall_clock_literal, wall_clock_epoch_seconds
from haulcast.operators.skew import MAX_BROADCAST_ROWS
from haulcast.schema import TABLE_SCHEMAS
from haulcast.sources.folders import Folder

_MAX_PUSHED_MONTHS = 36
_TIME_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "minute": F.minute,
}


@dataclass(frozen=True)
class Feed:
    """A dated file feed: the table that defines its schema, its path pattern and its delivery interval.

    Every pattern starts with a year folder followed by a month folder.
    """

    name: str
    table: str
    pattern: str
    step: timedelta

    def _pieces(self) -> list[tuple[str, str | None]]:
        return [
            (literal, field) for literal, field, _, _ in Formatter().parse(self.pattern)
        ]

    def regex(self) -> str:
        """Build a regex for canonical paths: numbers are unpadded and repeated fields must have the same value."""
        regex = ""
        for literal, field in self._pieces():
            regex += re.escape(literal)
            if field:
                regex += (
                    rf"\k<{field}>"
                    if f"<{field}>" in regex
                    else rf"(?<{field}>0|[1-9]\d{{0,3}})"
                )
        return regex

    def file_name(self, slot: datetime) -> str:
        return self.pattern.format(
            **{field: getattr(slot, field) for field in _TIME_PARTS}
        )

    def path_of(self, slot: Column) -> Column:
        """Return the canonical file path for each slot."""
        segments = []
        for literal, field in self._pieces():
            segments += (
                [F.lit(literal), _TIME_PARTS[field](slot).cast("string")]
                if field
                else [F.lit(literal)]
            )
        return F.concat(*segments)

    def slot_of(self, path: Column) -> Column:
        """Parse the slot timestamp from `path`, or return null if the path is not canonical."""
        group_refs = {
            field: f"${{{field}}}" if f"{{{field}}}" in self.pattern else "0"
            for field in _TIME_PARTS
        }
        replacement = "{year}-{month}-{day} {hour}:{minute}:0".format(**group_refs)
        # Non-canonical paths match the second alternative, which leaves the capture groups empty.
        return F.regexp_replace(
            path, rf"(?s)^(?:{self.regex()}\z|.*)", replacement
        ).try_cast("timestamp_ntz")

    def on_schedule(self, slot: Column) -> Column:
        """Return true for slots aligned to the feed's delivery interval."""
        return wall_clock_epoch_seconds(slot) % int(self.step.total_seconds()) == 0


CYCLES = Feed(
    "cycles",
    "cycle_files",
    "{year}/{month}/cycles_{day}-{month}-{year}",
    timedelta(days=1),
)
SNAPSHOTS = Feed(
    "snapshots",
    "snapshot_files",
    "{year}/{month}/{day}/{day}_{month}_{year}_{hour}_{minute}",
    timedelta(minutes=30),
)
STATUS = Feed(
    "status", "status_files", "{year}/{month}/{day}/status", timedelta(days=1)
)
FEEDS = (CYCLES, SNAPSHOTS, STATUS)


def expected_files(spark: SparkSession, feed: Feed, slots: SlotGrid) -> DataFrame:
    """Return one row per slot, with its `file_slot` and expected `file_path`."""
    offset = F.col("id") * (slots.step // timedelta(microseconds=1))
    slot = F.timestamp_add("MICROSECOND", offset, wall_clock_literal(slots.first))
    return spark.range(len(slots)).select(
        slot.alias("file_slot"), feed.path_of(slot).alias("file_path")
    )


def filter_by_slots(df: DataFrame, feed: Feed, slots: SlotGrid) -> DataFrame:
    """Filter a landing table to rows from the files of the given slots, and add `file_slot`."""
    expected_df = expected_files(df.sparkSession, feed, slots)
    # Push down path prefix filters so Parquet can skip row groups from years of earlier files.
    months = range(
        slots.first.year * 12 + slots.first.month - 1,
        slots.last.year * 12 + slots.last.month,
    )
    if 0 < len(months) <= _MAX_PUSHED_MONTHS:
        df = df.filter(
            " OR ".join(
                f"file_path LIKE '{month // 12}/{month % 12 + 1}/%'" for month in months
            )
        )
    return df.join(
        F.broadcast(expected_df) if len(slots) <= MAX_BROADCAST_ROWS else expected_df,
        "file_path",
    )


def list_existing_files(root: Folder, feed: Feed, slots: SlotGrid) -> list[str]:
    """List the files that exist under `root` for the given slots. Only folders in range are listed, once each."""
    expected = defaultdict(set)
    for slot in slots:
        folder, name = posixpath.split(feed.file_name(slot))
        expected[folder].add(name)
    return [
        f"{folder}/{name}"
        for folder in expected
        for name in (root / folder).names()
        if name in expected[folder]
    ]


def with_file_provenance(df: DataFrame, feed: Feed) -> DataFrame:
    """Fill in `file_path` and `line_id` from file metadata, for files that lack these columns."""
    source_path = F.regexp_extract(
        "_metadata.file_path", rf"/({feed.regex()})(/[^/]+)?\z", 1
    )
    return df.withColumns(
        {
            "file_path": F.coalesce("file_path", source_path),
            "line_id": F.coalesce("line_id", "_metadata.row_index"),
        }
    )


def scan_dated_files(
    root: Folder, feed: Feed, slots: SlotGrid, skip_corrupt: bool = False
) -> DataFrame:
    """Read the slots' Parquet files from a dated directory tree, returning the same columns as `filter_by_slots`.

    Missing files are skipped. A corrupt file fails the job unless `skip_corrupt` is set.
    """
    paths = [(root / name).path for name in list_existing_files(root, feed, slots)]
    reader = root.spark.read.schema(TABLE_SCHEMAS[feed.table]).option(
        "ignoreCorruptFiles", skip_corrupt
    )
    return filter_by_slots(
        nullify_non_finite(with_file_provenance(reader.parquet(*paths), feed)),
        feed,
        slots,
    )
