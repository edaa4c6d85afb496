"""Evaluate past retraining runs using their test predictions in `holdout_scores`. A *candidate* is a run's model."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.functions.values import to_double_array
from haulcast.models.schedule import TrainingSchedule
from haulcast.operators import metrics
from haulcast.operators.promotion import (
    compute_candidate_errors,
    decide_promotions,
    replay_runs,
)
from haulcast.operators.quantiles import sketch_quantiles
from haulcast.operators.skew import join_on_vector
from haulcast.plans.common import read_complete_rows
from haulcast.schema import FEATURES, TARGET
from haulcast.session import materialize
from haulcast.sources.workspace import Workspace

CANDIDATE_KEY = ("run_id", "model_name")
# Upper bound of the calibration range: tank capacity, rounded up.
CALIBRATION_MAX_LITRES = 4600


def _read_holdout_scores(
    spark: SparkSession, source_dir: str, store_dir: str | None
) -> DataFrame:
    return Workspace(spark, source_dir, store_dir).read("holdout_scores")


def error_metrics(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarise each candidate's absolute test errors, on all rows and on real cycles only."""
    scores = metrics.with_row_sets(_read_holdout_scores(spark, source_dir, store_dir))
    return metrics.summarise_errors(scores, [*CANDIDATE_KEY, "row_set"]).drop("n_under")


def approx_error_quantiles(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate each model's median and p95 error across all runs, using single-pass sketches to avoid a sort."""
    errors = metrics.with_errors(_read_holdout_scores(spark, source_dir, store_dir))
    return sketch_quantiles(
        errors,
        ["model_name", "origin"],
        "abs_error",
        {"q50": 0.5, "q95": 0.95},
        "n_rows",
    )


def error_direction(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute how often each candidate underestimates the fuel quantity of a real cycle."""
    return metrics.summarise_error_direction(
        _read_holdout_scores(spark, source_dir, store_dir).filter(
            metrics.is_real_cycle()
        ),
        CANDIDATE_KEY,
    )


def asymmetric_batch_loss(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batch_size: int = TrainingSchedule.batch_size,
) -> DataFrame:
    """Compute the training loss, which penalises frequent underestimates, per batch of each candidate's scores."""
    return metrics.compute_batch_losses(
        _read_holdout_scores(spark, source_dir, store_dir),
        CANDIDATE_KEY,
        "score_id",
        batch_size,
    )


def error_histogram(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, bins: int = 15
) -> DataFrame:
    """Compute a histogram of each candidate's absolute errors on real cycles."""
    cycles = _read_holdout_scores(spark, source_dir, store_dir).filter(
        metrics.is_real_cycle()
    )
    return metrics.compute_error_histogram(cycles, CANDIDATE_KEY, ["score_id"], bins)


def calibration_table(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, bins: int = 20
) -> DataFrame:
    """Compare predicted and actual litres across the tank's range, on all test rows and on real cycles only."""
    scores = metrics.with_row_sets(_read_holdout_scores(spark, source_dir, store_dir))
    return metrics.compute_calibration(
        scores, [*CANDIDATE_KEY, "row_set"], CALIBRATION_MAX_LITRES, bins
    )


def holdout_originals(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each run's test rows whose target and features exactly match a real cycle, regardless of origin."""
    workspace = Workspace(spark, source_dir, store_dir)
    df = read_complete_rows(workspace).select(
        "row_id", "origin", TARGET, to_double_array((TARGET, *FEATURES)).alias("values")
    )
    cycles = df.filter(metrics.is_real_cycle())
    non_cycles = df.filter(~metrics.is_real_cycle())
    # A real cycle always matches itself, so only the other rows need the join.
    matched_df = join_on_vector(
        non_cycles, cycles.select("values").distinct(), "values", ["row_id"]
    )
    holdout_keys = workspace.read("holdout_scores", "run_id", "row_id").distinct()
    return holdout_keys.join(cycles.unionByName(matched_df), "row_id").select(
        "run_id", "row_id", "origin", TARGET
    )


def promotion_decisions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate each candidate independently against its model's error limit and the incumbent's recorded error."""
    workspace = Workspace(spark, source_dir, store_dir)
    return decide_promotions(
        compute_candidate_errors(workspace.read("holdout_scores"), CANDIDATE_KEY),
        workspace.read("model_ledger"),
    )


def update_ledger(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the runs in order and overwrite the ledger. Each promotion sets the error that later runs must improve on.

    Logged candidates have no stored weights, so only the recorded errors change, not the versions in production.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    candidates = compute_candidate_errors(
        workspace.read("holdout_scores"), CANDIDATE_KEY
    )
    ledger = workspace.read("model_ledger")
    updated_ledger = materialize(replay_runs(candidates, ledger))
    workspace.table("model_ledger").replace(updated_ledger.select(*ledger.columns))
    return updated_ledger.select(
        "model_name", "mae_limit", "old_mae", "mae", "n_promotions", "promoted_run_id"
    )
