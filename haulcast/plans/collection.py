"""Ingest dated files into the history tables and monitor the feeds."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock, SlotGrid
from haulcast.functions.wallclock import (
    format_wall_clock,
    to_local_date,
    seconds_between,
    to_instant,
    to_wall_clock,
)
from haulcast.operators.gaps import find_time_gaps
from haulcast.operators.merge import deduplicate_by_key, join_versions, union_tagged
from haulcast.operators.ordered import with_global_row_number
from haulcast.operators.skew import null_safe_join
from haulcast.plans.common import with_measure_list
from haulcast.schema import CYCLE_KEY, SNAPSHOT_KEY, TABLE_SCHEMAS
from haulcast.sources.feeds import (
    CYCLES,
    FEEDS,
    SNAPSHOTS,
    STATUS,
    Feed,
    expected_files,
)
from haulcast.sources.histories import CYCLE_HISTORY, SNAPSHOT_HISTORY
from haulcast.sources.store import PartitionSpec
from haulcast.sources.versions import PROVENANCE_COLUMNS, precedence_order
from haulcast.sources.workspace import Workspace

DAY_FIRST_FORMAT = "%d-%m-%Y %H:%M:%S"


def collect_cycles(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Upsert the last 91 settled daily files into the stored cycle history and return it.

    Keeps the entire record from the latest file for each cycle. The job is idempotent.
    """
    history = CYCLE_HISTORY.collect(Workspace(spark, source_dir, store_dir), clock)
    return with_measure_list(history.drop(*PROVENANCE_COLUMNS))


def collect_snapshots(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Upsert 90 settled days of half-hourly files into the stored snapshot history and return it.

    Files take precedence over the history. Keeps the entire record from the earliest file for each snapshot.
    The job is idempotent.
    """
    history = SNAPSHOT_HISTORY.collect(Workspace(spark, source_dir, store_dir), clock)
    return with_measure_list(history.drop(*PROVENANCE_COLUMNS))


def cycle_merge_changes(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Dry-run `collect_cycles`: count the cycles it would insert, update or leave as is, per local refuelling date."""
    workspace = Workspace(spark, source_dir, store_dir)
    existing_df = workspace.read("cycle_history")
    incoming_df = deduplicate_by_key(
        CYCLE_HISTORY.arrivals(workspace, clock),
        CYCLE_KEY,
        precedence_order("cycle_history"),
    )
    before, after = F.col("old"), F.col("new")
    daily_counts = (
        join_versions(
            existing_df,
            incoming_df,
            CYCLE_KEY,
            [name for name in existing_df.columns if name not in CYCLE_KEY],
        )
        .groupBy(to_local_date(F.col("end_ts"), clock.zone).alias("local_day"))
        .agg(
            F.count_if(before.isNull()).alias("n_inserted"),
            F.count_if(before != after).alias("n_corrected"),
            F.count_if(before == after).alias("n_unchanged"),
            F.count_if(after.isNull()).alias("n_carried"),
        )
    )
    return daily_counts.withColumn(
        "needs_rewrite", F.col("n_inserted") + F.col("n_corrected") > 0
    )


def scan_snapshot_grid(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    start: str = "01-02-2020 00:00:00",
    end: str = "31-07-2020 00:00:00",
    step_minutes: int = 60,
) -> DataFrame:
    """Read snapshot files at a coarser interval, for backfills and analysis. Times are wall-clock, day first."""
    start_time, end_time = (
        datetime.strptime(text, DAY_FIRST_FORMAT) for text in (start, end)
    )
    slots = SlotGrid(start_time, end_time, timedelta(minutes=step_minutes))
    snapshots = Workspace(spark, source_dir, store_dir).arrivals(SNAPSHOTS, slots)
    return with_measure_list(
        snapshots.select(
            "line_id", "file_slot", *TABLE_SCHEMAS["snapshot_history"].names
        )
    )


def _read_recent_days(
    workspace: Workspace, feed: Feed, clock: RunClock, skip_corrupt: bool
) -> DataFrame:
    slots = clock.file_slots(feed.step)
    file_day = F.col("file_slot").cast("date")
    return workspace.arrivals(feed, slots, skip_corrupt).select(
        "line_id",
        file_day.alias("file_day"),
        F.datediff(F.lit(slots.last.date().isoformat()), file_day).alias("days_back"),
        *(
            name
            for name in TABLE_SCHEMAS[feed.table].names
            if name not in ("line_id", "file_path")
        ),
    )


def scan_cycle_days(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read all cycle versions in the last 91 settled daily files, to trace a correction to its source file."""
    return with_measure_list(
        _read_recent_days(
            Workspace(spark, source_dir, store_dir), CYCLES, clock, skip_corrupt
        )
    )


def scan_status_days(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read the sensor status reports for the last 91 settled days, with each source file's date and age."""
    return _read_recent_days(
        Workspace(spark, source_dir, store_dir), STATUS, clock, skip_corrupt
    )


def missing_files_report(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """List the expected feed files that are missing. The collection jobs skip these silently."""
    workspace = Workspace(spark, source_dir, store_dir)
    missing_by_feed = {}
    for feed in FEEDS:
        slots = clock.file_slots(feed.step)
        arrived_files = workspace.arrived_files(feed, slots)
        missing_by_feed[feed.name] = expected_files(spark, feed, slots).join(
            arrived_files, "file_path", "left_anti"
        )
    return union_tagged(missing_by_feed, "feed").select(
        "feed", "file_slot", F.col("file_path").alias("expected_path")
    )


def file_slot_delays(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Parse each snapshot file's timestamp from its name and count the rows that were more than one slot late."""
    snapshots = Workspace(spark, source_dir, store_dir).read(
        "snapshot_files", "file_path", "snap_ts"
    )
    # Trucks report at the same timestamps, so pre-aggregating leaves few file names to parse.
    snapshot_counts = snapshots.groupBy("file_path", "snap_ts").count()
    delay = seconds_between(F.col("snap_ts"), F.col("slot_ts"))
    return (
        snapshot_counts.withColumn("file_slot", SNAPSHOTS.slot_of(F.col("file_path")))
        .withColumn("slot_ts", to_instant(F.col("file_slot"), clock.zone))
        .groupBy("file_path", "file_slot", "slot_ts")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(
                F.when(
                    delay > SNAPSHOTS.step.total_seconds(), F.col("count")
                ).otherwise(0)
            ).alias("n_late"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def truck_telemetry_gaps(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each truck's telemetry gaps: consecutive half-hour slots with no snapshot."""
    snapshots = Workspace(spark, source_dir, store_dir).read(
        "snapshot_history", *SNAPSHOT_KEY
    )
    return find_time_gaps(snapshots, "entity", "snap_ts", SNAPSHOTS.step)


def archive_snapshots_by_day(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Number all snapshots by truck and time and write them to `snapshot_archive`, partitioned by local date.

    Returns the archive index: each snapshot's row number, local time and the file path for that minute.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    snapshots = workspace.read("snapshot_history")
    # Sort and number only the keys, then use a shuffle hash join to avoid sorting the wide rows.
    numbered_keys, _ = with_global_row_number(
        snapshots.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "row_no"
    )
    table = workspace.table(
        "snapshot_archive", PartitionSpec("snap_ts", SNAPSHOT_KEY, "day", clock.zone)
    )
    archive = table.replace(
        null_safe_join(snapshots, numbered_keys.hint("shuffle_hash"), SNAPSHOT_KEY)
    )
    local_ts = F.col("wall")
    return archive.withColumn(
        "wall", to_wall_clock(F.col("snap_ts"), clock.zone)
    ).select(
        *SNAPSHOT_KEY,
        "row_no",
        local_ts.cast("date").alias("local_day"),
        format_wall_clock(local_ts).alias("local_time"),
        SNAPSHOTS.path_of(local_ts).alias("path_key"),
    )
