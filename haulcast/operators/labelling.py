"""Label snapshots with the estimated litres of fuel a truck had consumed at snapshot time.

Consumption is only measured at refuelling. Pro-rating it over the cycle by `progress` (running time) turns every
snapshot into a training row and covers the small quantities that are rare in real cycles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.clock import Period
from haulcast.functions.values import all_not_null
from haulcast.operators.intervals import BinnedTimeline
from haulcast.operators.merge import deduplicate_by_key
from haulcast.operators.ordered import preceding_max, with_running_aggregate
from haulcast.operators.rules import (
    DEFAULT_FLEET_LIMITS,
    FleetLimits,
    consumption_rate,
    passes,
    plausibility_rules,
)
from haulcast.operators.skew import join_lookup
from haulcast.schema import CYCLE_KEY, FLAGS, LABEL_KEY, SNAPSHOT_KEY
from haulcast.session import materialize

# A snapshot is rejected if its running time exceeds that of its whole cycle. A cycle with more rejections than this
# has an unreliable counter and produces no labels.
MAX_REJECTED = 2

LABEL_COLUMNS = (*LABEL_KEY, "ref_ts", "quantity", "prev_quantity", *FLAGS)
# Snapshot and cycle columns required for labelling.
SNAPSHOT_COLUMNS = (*SNAPSHOT_KEY, "ref_ts", "quantity", "is_normal", "progress")
CYCLE_COLUMNS = (
    *CYCLE_KEY,
    "start_ts",
    "quantity",
    "prev_normal",
    "elapsed",
    "progress",
    "payload",
    "loaded",
    "mean_cycle",
)


def filter_eligible_cycles(
    cycles_df: DataFrame, period: Period, limits: FleetLimits = DEFAULT_FLEET_LIMITS
) -> DataFrame:
    """Select the labelling columns of plausible cycles that end in the period and start with a normal refuelling."""
    is_eligible = (
        period.contains("end_ts")
        & (F.col("prev_normal") == "True")
        & passes(plausibility_rules(limits))
    )
    return cycles_df.filter(is_eligible).select(
        *CYCLE_KEY,
        "start_ts",
        F.col("progress").alias("cycle_progress"),
        consumption_rate("progress").alias("running_rate")
    )


def _is_within_cycle_progress() -> Column:
    return F.col("progress") <= F.col("cycle_progress")


class Labeller:
    """Labels a snapshot table using two joins with the eligible cycles.

    The first join reads three columns and counts rejections per cycle before the shuffle. The second carries the wide
    snapshot rows, so they are shuffled at most once and never grouped by cycle.
    """

    def __init__(
        self, snapshots: DataFrame, period: Period, max_rejected: int = MAX_REJECTED
    ):
        self._timeline = BinnedTimeline(snapshots, "entity", "snap_ts")
        self._carried = [
            name for name in snapshots.columns if name not in LABEL_COLUMNS
        ]
        self._period = period
        self._max_rejected = max_rejected

    def retention(self, eligible_df: DataFrame) -> DataFrame:
        """Add the counts of matched, kept and rejected snapshots to each eligible cycle."""
        counts_df = (
            self._timeline.within(eligible_df, "start_ts", "end_ts")
            .groupBy(*CYCLE_KEY)
            .agg(
                F.count("*").alias("n_matched"),
                F.count_if(_is_within_cycle_progress()).alias("n_kept"),
            )
        )
        joined_df = eligible_df.join(counts_df, list(CYCLE_KEY), "left").fillna(
            0, ["n_matched", "n_kept"]
        )
        return joined_df.withColumns(
            {
                "n_rejected": F.col("n_matched") - F.col("n_kept"),
                "kept_pct": F.try_divide("n_kept", "n_matched") * 100,
            }
        )

    def labels(self, retention_df: DataFrame) -> DataFrame:
        """Return one labelled row per reliable cycle and retained snapshot.

        A snapshot's own `quantity` and `is_normal` describe the previous refuelling, so they become `prev_` columns.
        """
        reliable_df = retention_df.filter(F.col("n_rejected") <= self._max_rejected)
        matched_df = self._timeline.within(reliable_df, "start_ts", "end_ts")
        labelled_df = (
            matched_df.filter(
                _is_within_cycle_progress() & self._period.contains("ref_ts")
            )
            .withColumnsRenamed(
                {"quantity": "prev_quantity", "is_normal": "prev_normal"}
            )
            .withColumns(
                {
                    "quantity": F.col("running_rate") * F.col("progress"),
                    "is_normal": F.lit("True"),
                }
            )
        )
        return labelled_df.select(*LABEL_COLUMNS, *self._carried)


def assign_labels(
    snapshots: DataFrame, eligible_df: DataFrame, period: Period
) -> DataFrame:
    """Label snapshots using the given eligible cycles. Additional snapshot columns are passed through."""
    labeller = Labeller(snapshots, period)
    return labeller.labels(materialize(labeller.retention(eligible_df)))


def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Keep one label per snapshot, from the cycle that ends first."""
    return deduplicate_by_key(labels_df, SNAPSHOT_KEY, ["end_ts"])


def without_later_labels(stored_df: DataFrame) -> DataFrame:
    """Deduplicate a wide stored table like `deduplicate_labels`.

    The few duplicates are identified from the key columns alone and removed with an anti join.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy("end_ts")
    )
    duplicates_df = (
        stored_df.select(*LABEL_KEY, row_number.alias("_place"))
        .filter(F.col("_place") > 1)
        .drop("_place")
    )
    return join_lookup(stored_df, duplicates_df, LABEL_KEY, ["snap_ts"], "left_anti")


def summarise_retention(
    retention_df: DataFrame, max_rejected: int = MAX_REJECTED
) -> DataFrame:
    """Summarise labelling quality in one row. A cycle is usable if it has no rejections, even if it has no matches."""
    counts_df = retention_df.agg(
        F.count("*").alias("n_cycles"),
        F.count_if(F.col("n_matched") == 0).alias("n_empty"),
        F.count_if(F.col("n_rejected") == 0).alias("n_usable"),
        F.count_if(F.col("n_rejected") > max_rejected).alias("n_discarded"),
    )
    return counts_df.withColumn("usable_share", F.try_divide("n_usable", "n_cycles"))


def with_repaired_progress(snapshots: DataFrame) -> DataFrame:
    """Make `progress` non-decreasing between refuellings, and keep the reported value as `raw_progress`.

    Snapshots with a null truck, timestamp or last refuelling time cannot be ordered and are left unchanged.
    """
    df = with_running_aggregate(
        snapshots,
        ("entity", "ref_ts"),
        "snap_ts",
        "_peak",
        preceding_max(F.col("progress")),
    )
    running_max = F.when(all_not_null((*SNAPSHOT_KEY, "ref_ts")), F.col("_peak"))
    return df.withColumns(
        {
            "raw_progress": F.col("progress"),
            "progress": F.greatest("progress", running_max),
        }
    ).drop("_peak")
