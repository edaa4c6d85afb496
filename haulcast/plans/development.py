"""Develop a new fuel model from the history tables: feature selection, architecture search, training and testing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.models.bookkeeping import content_digest, fingerprint
from haulcast.models.boosting import Boosting, fit_boosted
from haulcast.models.objectives import Regression
from haulcast.models.recipes import QUICK_FUEL_NETWORK, FuelRecipe
from haulcast.models.registry import ModelRegistry
from haulcast.models.schedule import TrainingSchedule
from haulcast.models.scoring import Model
from haulcast.models.search import QUICK_SEARCH, SearchConfig, Trial
from haulcast.models.shards import Fit
from haulcast.models.training import HISTORY_SCHEMA, Trainer, history_rows
from haulcast.operators.correlation import (
    REDUNDANCY_THRESHOLD,
    collect_correlation_lookup,
    compute_correlations,
)
from haulcast.operators.metrics import summarise_errors, is_real_cycle
from haulcast.operators.scaling import compute_statistics
from haulcast.operators.splits import NETWORK_FRACTIONS, filter_split, with_split
from haulcast.plans.cleaning import get_current_clean_rows
from haulcast.plans.common import get_rehearsal_dir
from haulcast.plans.retraining import TRAINING_SET
from haulcast.plans.selection import (
    CANDIDATE_FEATURES,
    RANKING_SCHEMA,
    rank_and_prune_features,
)
from haulcast.plans.tuning import run_and_rank_trials
from haulcast.schema import TARGET
from haulcast.session import run_concurrently, create_local_df
from haulcast.sources.workspace import Workspace

DEVELOPED_MODEL = "developed_network"


@dataclass(frozen=True)
class DevelopmentConfig:
    """Settings for feature selection, architecture search and training. Defaults match the standalone jobs."""

    boosting: Boosting = Boosting()
    threshold: float = REDUNDANCY_THRESHOLD
    search: SearchConfig = SearchConfig()
    schedule: TrainingSchedule = FuelRecipe.schedule


QUICK_DEVELOPMENT = DevelopmentConfig(
    search=QUICK_SEARCH, schedule=QUICK_FUEL_NETWORK.schedule
)


def _select_features(
    workspace: Workspace, cycles: DataFrame, settings: DevelopmentConfig, run: str
) -> tuple[str, ...]:
    """Return the features left after pruning, by importance. Validation cycles are used only for early stopping."""

    def rank_features() -> DataFrame:
        trees, correlations = run_concurrently(
            workspace.spark,
            lambda: fit_boosted(
                cycles, CANDIDATE_FEATURES, settings.boosting, workspace.training_state
            ).best(),
            lambda: collect_correlation_lookup(
                compute_correlations(filter_split(cycles, "train"), CANDIDATE_FEATURES)
            ),
        )
        ranking = rank_and_prune_features(trees, correlations, settings.threshold)
        return workspace.report_values("development_features", ranking, RANKING_SCHEMA)

    selected_df = (
        workspace.stage("development_features", run, rank_features)
        .filter("kept")
        .select("importance_rank", "feature")
    )
    return tuple(name for _, name in sorted(selected_df.collect()))


def _select_architecture(
    workspace: Workspace,
    cycles: DataFrame,
    features: tuple[str, ...],
    search: SearchConfig,
    run: str,
) -> Trial:
    def rank_trials() -> DataFrame:
        return run_and_rank_trials(
            workspace,
            cycles,
            TRAINING_SET.key,
            features,
            search,
            "development_architectures",
        )

    ranking = workspace.stage("development_trials", run, rank_trials)
    return Trial(*ranking.filter("trial_rank = 1").select(*Trial._fields).first())


def _train_final_model(
    workspace: Workspace,
    df: DataFrame,
    features: tuple[str, ...],
    best_trial: Trial,
    schedule: TrainingSchedule,
    run: str,
) -> Model:
    """Train the best architecture from scratch like the production networks, then register and reload the model."""
    registry = ModelRegistry(workspace)

    def train_and_register() -> DataFrame:
        train_stats = compute_statistics(filter_split(df, "train"), (TARGET, *features))
        objective = Regression(
            best_trial.network(len(features)), train_stats[TARGET], FuelRecipe.penalised
        )
        trainer = Trainer(df, TRAINING_SET.key, schedule, workspace.training_state)
        trained = trainer.train(
            [Fit(DEVELOPED_MODEL, objective, train_stats.minmax_scaler(features))]
        )
        workspace.report_values(
            "development_history", history_rows(trained), HISTORY_SCHEMA
        )
        versions = registry.add({DEVELOPED_MODEL: trained[0].model()}, run)
        return create_local_df(
            workspace.spark, versions.items(), "model_name string, model_version bigint"
        )

    return registry.load(
        dict(workspace.stage("development_version", run, train_and_register).collect())
    )[DEVELOPED_MODEL]


def _develop_model(
    workspace: Workspace, df: DataFrame, settings: DevelopmentConfig
) -> tuple[Model, Trial] | None:
    """Return the final network and its architecture. `df` must not contain test rows."""
    cycles = df.filter(is_real_cycle())
    if cycles.select("split").distinct().count() < 2:
        return None
    # Each stage's fingerprint covers its own settings and everything upstream.
    run = fingerprint(content_digest(df), settings.boosting, settings.threshold)
    features = _select_features(workspace, cycles, settings, run)
    df = df.select(*TRAINING_SET.key, "split", TARGET, *features)
    run = fingerprint(run, settings.search)
    best_trial = _select_architecture(
        workspace, df.filter(is_real_cycle()), features, settings.search, run
    )
    return (
        _train_final_model(
            workspace,
            df,
            features,
            best_trial,
            settings.schedule,
            fingerprint(run, settings.schedule),
        ),
        best_trial,
    )


def develop_fuel_model(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
    settings: DevelopmentConfig = DevelopmentConfig(),
) -> DataFrame:
    """Develop a new network in one run: label and clean, select features, search architectures, train and test.

    Features and architecture are selected on real cycles; the final model also trains on labelled snapshots. All
    stages share one split, grouped by cycle, and test rows are held out until training ends. The model is added to
    the registry as `developed_network`; the ledger is not modified.

    Returns every clean row with its prediction, the network's `feature_list` in rank order, and its `units`. These are
    null if the training or validation split has no real cycles. Writes the reports `development_features`,
    `development_architectures`, `development_history` and, for the real test cycles, `development_errors`.

    A rerun on the same store repeats only stages that are incomplete or whose input data or settings have changed.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    df = with_split(
        get_current_clean_rows(workspace, clock, CANDIDATE_FEATURES),
        NETWORK_FRACTIONS,
        TRAINING_SET.cycle,
    )
    predicted = F.lit(None)
    feature_list = None
    units = None
    if result := _develop_model(
        workspace, df.filter(F.col("split") != "test"), settings
    ):
        model, best_trial = result
        predicted = model.prediction()
        feature_list = ",".join(model.features)
        units = ",".join(map(str, best_trial.units))
    scored_df = df.select(
        *TRAINING_SET.key,
        "end_ts",
        "split",
        F.col(TARGET).alias("actual"),
        predicted.cast("double").alias("predicted"),
        F.lit(feature_list).cast("string").alias("feature_list"),
        F.lit(units).cast("string").alias("units"),
    )
    scored_df = workspace.table("development_predictions").replace(scored_df)
    workspace.report(
        "development_errors",
        summarise_errors(
            filter_split(scored_df, "test").filter(is_real_cycle()), ["split"]
        ),
    )
    return scored_df


def quick_develop_fuel_model(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Run `develop_fuel_model` with fewer trials, fits and epochs, writing to the store's `rehearsal` directory."""
    return develop_fuel_model(
        spark, source_dir, get_rehearsal_dir(store_dir), clock, QUICK_DEVELOPMENT
    )
