"""Jobs that label snapshots from the cycles containing them and check label quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.functions.values import nullify_non_finite
from haulcast.functions.wallclock import seconds_between
from haulcast.operators.intervals import BinnedTimeline
from haulcast.operators.labelling import (
    CYCLE_COLUMNS,
    SNAPSHOT_COLUMNS,
    Labeller,
    filter_eligible_cycles,
    assign_labels,
    deduplicate_labels,
    summarise_retention,
    with_repaired_progress,
)
from haulcast.operators.merge import join_versions
from haulcast.operators.ordered import previous_row, with_running_aggregate
from haulcast.operators.quantiles import aggregate_with_quantile
from haulcast.operators.rules import (
    first_failed_rule,
    consumption_rate,
    plausibility_rules,
)
from haulcast.plans.common import with_measure_list
from haulcast.schema import CYCLE_KEY, LABEL_KEY, SNAPSHOT_KEY
from haulcast.session import run_concurrently, materialize
from haulcast.sources.histories import CYCLE_HISTORY, SNAPSHOT_HISTORY
from haulcast.sources.reach import read_snapshots_for_cycles
from haulcast.sources.store import PartitionSpec, StoredTable
from haulcast.sources.workspace import Workspace

# Differences up to this many litres are treated as rounding error.
LITRE_TOLERANCE = 1e-6

HISTORY_TABLES = ("cycle_history", "snapshot_history")


def _read_eligible_cycles(workspace: Workspace, clock: RunClock) -> DataFrame:
    return filter_eligible_cycles(
        workspace.read("cycle_history", *CYCLE_COLUMNS), clock.label_period
    )


def store_labels(
    workspace: Workspace, clock: RunClock, layout: PartitionSpec | None = None
) -> DataFrame:
    """Compute labels from the history tables, and write `labelled_snapshots`, `label_retention` and its report."""
    labeller = Labeller(
        workspace.read("snapshot_history").drop("prediction"), clock.label_period
    )
    retention = workspace.table("label_retention").replace(
        labeller.retention(_read_eligible_cycles(workspace, clock))
    )
    workspace.report("usable_cycle_share", summarise_retention(retention))
    table = workspace.table("labelled_snapshots", layout)
    return table.replace(
        labeller.labels(retention), workspace.run_on(clock, HISTORY_TABLES)
    )


def label_snapshots(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Label each snapshot with the litres of every plausible cycle that contains it, prorated by running time.

    Overwrites the `labelled_snapshots` table and reports the fraction of cycles with no rejected snapshots.
    """
    return with_measure_list(
        store_labels(Workspace(spark, source_dir, store_dir), clock)
    )


def _find_affected_months(
    workspace: Workspace, clock: RunClock, table: StoredTable, watermark: datetime
) -> set[str]:
    """Return the month partitions of cycles that arrived or settled since `watermark`, or contain such a snapshot."""
    cycles = _read_eligible_cycles(workspace, clock)
    watermark_ts = F.lit(watermark)
    settled = workspace.read("snapshot_history").filter(F.col("ref_ts") > watermark_ts)
    snapshots = (
        SNAPSHOT_HISTORY.arrivals(workspace, clock)
        .select(*SNAPSHOT_KEY)
        .union(settled.select(*SNAPSHOT_KEY))
    )
    end_timestamps = (
        BinnedTimeline(snapshots, "entity", "snap_ts")
        .within(cycles, "start_ts", "end_ts")
        .select("end_ts")
        .union(CYCLE_HISTORY.arrivals(workspace, clock).select("end_ts"))
        .union(cycles.filter(F.col("end_ts") > watermark_ts).select("end_ts"))
    )
    return table.parts_of(end_timestamps)


def relabel_after_merge(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Merge late and corrected files, update `labelled_snapshots`, and list the labels added, changed or removed.

    Labels are partitioned by the month in which their cycle ends. Only partitions that the merge or the advancing
    watermark can affect are recomputed, from the snapshots in their cycles' time range. If another job has modified
    the history tables since the last run, all partitions are recomputed. The job is idempotent.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    table = workspace.table("labelled_snapshots", PartitionSpec("end_ts", SNAPSHOT_KEY))
    if not table.exists():
        store_labels(workspace, clock, table.layout)
    watermark = datetime.fromisoformat(table.last_run()["settled_until"])
    inputs_unchanged = (
        table.last_run()["inputs"] == workspace.run_on(clock, HISTORY_TABLES)["inputs"]
    )

    run_concurrently(
        spark,
        lambda: CYCLE_HISTORY.collect(workspace, clock),
        lambda: SNAPSHOT_HISTORY.collect(workspace, clock),
    )
    cycles = _read_eligible_cycles(workspace, clock)
    months = None
    if inputs_unchanged and table.is_divided() and watermark <= clock.settled_until:
        months = _find_affected_months(workspace, clock, table, watermark)
        cycles = cycles.filter(table.layout.within(months))
    old_labels = table.read(months)
    labels = assign_labels(
        read_snapshots_for_cycles(workspace, cycles).drop("prediction"),
        cycles,
        clock.label_period,
    )
    table.replace(labels, workspace.run_on(clock, HISTORY_TABLES), months)
    return _diff_labels(old_labels, table.read(months))


def _diff_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    old = F.col("old.quantity")
    new = F.col("new.quantity")
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(
            (old.isNull() != new.isNull()) | (F.abs(new - old) > LITRE_TOLERANCE),
            "changed",
        )
    )
    return (
        join_versions(old_labels, new_labels, LABEL_KEY, ["quantity"])
        .select(
            *LABEL_KEY,
            change_kind.alias("change_kind"),
            old.alias("old_quantity"),
            new.alias("new_quantity"),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def label_repaired_snapshots(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Label snapshots after repairing their running time, so that counter decreases and nulls don't distort labels."""
    workspace = Workspace(spark, source_dir, store_dir)
    repaired_df = with_repaired_progress(
        workspace.read("snapshot_history", *SNAPSHOT_COLUMNS)
    )
    labels = assign_labels(
        materialize(repaired_df),
        _read_eligible_cycles(workspace, clock),
        clock.label_period,
    )
    return labels.select(*LABEL_KEY, "ref_ts", "raw_progress", "progress", "quantity")


def live_prediction_error(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Compute per-truck error metrics for live predictions against the labels available after refuelling."""
    workspace = Workspace(spark, source_dir, store_dir)
    snapshots = workspace.read("snapshot_history", *SNAPSHOT_COLUMNS, "prediction")
    labels = assign_labels(
        snapshots, _read_eligible_cycles(workspace, clock), clock.label_period
    )
    errors = deduplicate_labels(labels).select(
        "entity", (F.col("prediction") - F.col("quantity")).alias("error")
    )
    errors = materialize(nullify_non_finite(errors).dropna()).withColumn(
        "abs_error", F.abs("error")
    )
    aggregates = [
        F.count("*").alias("n_rows"),
        F.avg("error").alias("bias"),
        F.avg("abs_error").alias("mae"),
        F.count_if(F.col("error") < -LITRE_TOLERANCE).alias("n_under"),
    ]
    summary = aggregate_with_quantile(
        errors, ["entity"], aggregates, "abs_error", 0.95, "error_q95"
    )
    return summary.select("entity", "n_rows", "bias", "mae", "error_q95", "n_under")


def match_snapshots_to_cycles(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Range-join each snapshot to every cycle of the same truck that contains it, including implausible cycles."""
    workspace = Workspace(spark, source_dir, store_dir)
    timeline = BinnedTimeline(
        workspace.read("snapshot_history", *SNAPSHOT_KEY), "entity", "snap_ts"
    )
    joined_df = timeline.within(
        workspace.read("cycle_history", *CYCLE_KEY, "start_ts"), "start_ts", "end_ts"
    )
    hours = seconds_between(F.col("start_ts"), F.col("snap_ts")) / 3600
    return joined_df.select(
        *SNAPSHOT_KEY, "start_ts", "end_ts", hours.alias("hours_into_cycle")
    )


def label_retention(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Count the snapshots retained and rejected during labelling for each eligible cycle."""
    workspace = Workspace(spark, source_dir, store_dir)
    labeller = Labeller(
        workspace.read("snapshot_history", *SNAPSHOT_KEY, "progress"),
        clock.label_period,
    )
    retention = labeller.retention(_read_eligible_cycles(workspace, clock))
    return retention.select(*CYCLE_KEY, "n_matched", "n_kept", "n_rejected", "kept_pct")


def usable_cycle_share(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Compute the fraction of eligible cycles with no rejected snapshots.

    A drop suggests faulty running-time counters.
    """
    return summarise_retention(label_retention(spark, source_dir, store_dir, clock))


def repair_progress(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each snapshot's raw running time and a repaired value that is non-decreasing between refuellings."""
    snapshots = Workspace(spark, source_dir, store_dir).read(
        "snapshot_history", *SNAPSHOT_KEY, "ref_ts", "progress"
    )
    is_repaired = ~F.col("progress").eqNullSafe(F.col("raw_progress"))
    return with_repaired_progress(snapshots).select(
        *SNAPSHOT_KEY,
        "ref_ts",
        "raw_progress",
        "progress",
        is_repaired.alias("repaired"),
    )


def two_back_refuellings(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add the lag-2 refuelling quantity and flag to each cycle, taken from the same truck's previous cycle."""
    cycles = Workspace(spark, source_dir, store_dir).read(
        "cycle_history", *CYCLE_KEY, "prev_quantity", "prev_normal"
    )
    lagged_df = with_running_aggregate(
        cycles,
        ["entity"],
        "end_ts",
        "before",
        previous_row("prev_quantity", "prev_normal"),
    )
    prev_cycle = F.when(F.col("entity").isNotNull(), F.col("before"))
    return lagged_df.select(
        *cycles.columns,
        prev_cycle["prev_quantity"].alias("prev2_quantity"),
        prev_cycle["prev_normal"].alias("prev2_normal"),
    )


def cycle_plausibility_audit(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each cycle's consumption rates and the first plausibility rule that it fails."""
    cycles = Workspace(spark, source_dir, store_dir).read(
        "cycle_history", *CYCLE_COLUMNS
    )
    return cycles.select(
        *CYCLE_KEY,
        consumption_rate("elapsed").alias("hourly_rate"),
        consumption_rate("progress").alias("running_rate"),
        F.coalesce(first_failed_rule(plausibility_rules()), F.lit("plausible")).alias(
            "verdict"
        ),
    )
