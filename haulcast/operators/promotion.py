"""Quality gate for promoting candidate models to production.

The *ledger* has one row per model: its `mae_limit`, the `model_version` in production and that version's `mae`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.operators.metrics import absolute_error, is_real_cycle
from haulcast.operators.ordered import preceding_min, with_running_aggregate
from haulcast.session import materialize


def round_for_ledger(error: Column) -> Column:
    """Round an error to the ledger's precision of three decimal places, using half-even rounding."""
    return F.bround(error, 3)


def compute_candidate_errors(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each candidate's `mae` on real cycles, or null if it scored none."""
    return scores.groupBy(*keys).agg(
        round_for_ledger(F.avg(F.when(is_real_cycle(), absolute_error()))).alias("mae")
    )


def decide_promotions(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `mae_limit`, `incumbent_mae` and `decision` to candidates with a `model_name` and an `mae`.

    A candidate is rejected if its MAE is not below the limit or either value is null. A tie keeps the incumbent.
    """
    thresholds = ledger.select(
        "model_name", "mae_limit", F.col("mae").alias("incumbent_mae")
    )
    keep_or_promote = F.when(F.col("mae") >= F.col("incumbent_mae"), "keep").otherwise(
        "promote"
    )
    decision = F.when(F.col("mae") < F.col("mae_limit"), keep_or_promote).otherwise(
        "reject"
    )
    with_thresholds = candidates.join(thresholds, "model_name", "left")
    return with_thresholds.select(
        *candidates.columns, "mae_limit", "incumbent_mae", decision.alias("decision")
    )


def replay_runs(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Replay promotion decisions in `run_id` order and return the updated ledger.

    Each promotion lowers the incumbent MAE, so a run is promoted only if it passes the gate and sets a new minimum.
    Adds `old_mae`, `n_promotions` and the latest `promoted_run_id`.
    """
    eligible_runs = (
        decide_promotions(candidates, ledger)
        .filter(F.col("decision") == "promote")
        .select("model_name", "run_id", "mae")
    )
    with_running_min = with_running_aggregate(
        materialize(eligible_runs),
        ["model_name"],
        "run_id",
        "bar",
        preceding_min(F.col("mae")),
    )
    promotions = (
        with_running_min.filter(F.col("bar").isNull() | (F.col("mae") < F.col("bar")))
        .groupBy("model_name")
        .agg(
            F.min("mae").alias("new_mae"),
            F.count("*").cast("int").alias("n_promotions"),
            F.max("run_id").alias("promoted_run_id"),
        )
    )
    updated = ledger.join(promotions, "model_name", "left").fillna(0, ["n_promotions"])
    return updated.withColumns(
        {"old_mae": F.col("mae"), "mae": F.coalesce("new_mae", "mae")}
    ).drop("new_mae")


def with_promotions(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ledger updated with each promoted candidate's `model_version` and `mae`. Other rows are unchanged."""
    decisions = decide_promotions(
        candidates.select("model_name", "model_version", "mae"), ledger
    )
    promoted = decisions.filter(F.col("decision") == "promote").select(*ledger.columns)
    return ledger.join(promoted, "model_name", "left_anti").unionByName(promoted)
