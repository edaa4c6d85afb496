"""Feature selection by importance and correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.models.boosting import Boosting, fit_boosted
from haulcast.models.ensembles import Ensemble
from haulcast.operators.correlation import (
    REDUNDANCY_THRESHOLD,
    collect_correlation_lookup,
    compute_correlations,
    prune,
    rank_pairs,
)
from haulcast.operators.rules import filter_valid_rows, cycle_training_rules
from haulcast.operators.scaling import compute_statistics
from haulcast.operators.splits import BOOSTING_FRACTIONS, filter_split, with_split
from haulcast.schema import CORE_MEASURES, CYCLE_KEY, FEATURES, FLAGS, TARGET
from haulcast.session import run_concurrently, create_local_df, materialize
from haulcast.sources.workspace import Workspace

CANDIDATE_FEATURES = ("prev_quantity", *FLAGS, *CORE_MEASURES)
RANKING_SCHEMA = "feature string, importance double, importance_rank int, kept boolean"


def rank_correlations(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Rank all feature pairs by descending correlation and flag strong positive or negative correlations."""
    df = Workspace(spark, source_dir, store_dir).read("feature_rows", *FEATURES)
    return rank_pairs(compute_correlations(df, FEATURES), threshold)


def prune_correlated_features(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    order: tuple[str, ...] = FEATURES,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Flag features made redundant by a retained higher-priority feature, by signed and by absolute correlation."""
    correlations = collect_correlation_lookup(
        compute_correlations(
            Workspace(spark, source_dir, store_dir).read("feature_rows", *order), order
        )
    )
    decisions = [
        (mode, *decision)
        for mode in ("signed", "absolute")
        for decision in prune(
            correlations, order, threshold, absolute=mode == "absolute"
        )
    ]
    schema = "prune_mode string, feature string, priority int, kept boolean, dropped_by string, correlation double"
    return create_local_df(spark, decisions, schema)


def rank_and_prune_features(
    ensemble: Ensemble, correlations: dict[tuple[str, str], float], threshold: float
) -> list[tuple]:
    """Return `RANKING_SCHEMA` rows by gain. A feature is kept unless it correlates with a higher-ranked kept one."""
    importance = {name: gain for name, _, gain in ensemble.usage()}
    decisions = prune(correlations, list(importance), threshold)
    return [
        (
            decision.feature,
            importance[decision.feature],
            decision.priority,
            decision.kept,
        )
        for decision in decisions
    ]


def select_features(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
    boosting: Boosting = Boosting(),
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Rank candidate features by boosted-tree gain on clean cycles and keep the best of each correlated group.

    Writes the `selection_scaler` and `selection_model` tables and reports `feature_importance` and `correlated_features`.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    cycles = workspace.read("cycle_history", *CYCLE_KEY, TARGET, *CANDIDATE_FEATURES)
    df = materialize(
        with_split(
            filter_valid_rows(cycles, cycle_training_rules(clock.cycles_since)),
            BOOSTING_FRACTIONS,
            CYCLE_KEY,
        )
    )

    def train_and_evaluate() -> tuple[Ensemble, float | None]:
        train_stats = compute_statistics(filter_split(df, "train"), CANDIDATE_FEATURES)
        workspace.table("selection_scaler").replace(train_stats.to_table(spark))
        scaled = train_stats.minmax_scaler(CANDIDATE_FEATURES).transform(df)
        ensemble = fit_boosted(
            scaled, CANDIDATE_FEATURES, boosting, workspace.training_state
        ).best()
        workspace.table("selection_model").replace(ensemble.to_table(spark))
        errors = filter_split(scaled, "test").select(
            F.abs(ensemble.prediction() - F.col(TARGET)).alias("error")
        )
        return ensemble, errors.agg(F.avg("error")).first()[0]

    def compute_and_report_correlations() -> dict[tuple[str, str], float]:
        matrix = materialize(compute_correlations(df, CANDIDATE_FEATURES))
        workspace.report(
            "correlated_features",
            rank_pairs(matrix, threshold).filter("is_high").drop("is_high"),
        )
        return collect_correlation_lookup(matrix)

    (ensemble, test_mae), correlations = run_concurrently(
        spark, train_and_evaluate, compute_and_report_correlations
    )
    ranking = rank_and_prune_features(ensemble, correlations, threshold)
    workspace.report_values(
        "feature_importance",
        (row[:2] for row in ranking),
        "feature string, importance double",
    )
    return create_local_df(
        spark,
        ((*row, test_mae) for row in ranking),
        f"{RANKING_SCHEMA}, test_mae double",
    )
