"""Scoring and evaluation jobs for the stored fuel prediction networks."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.functions.values import literal_at_index, to_double_array
from haulcast.functions.wallclock import to_local_date
from haulcast.models.registry import (
    ModelRegistry,
    ModelVersion,
    load_models,
    n_parameters,
)
from haulcast.models.reliance import UNPERMUTED, compute_permutation_errors
from haulcast.models.scoring import Model, estimate_litres, score_with_models
from haulcast.operators.metrics import absolute_error, is_real_cycle
from haulcast.operators.profiles import melt
from haulcast.operators.rules import filter_valid_rows, cycle_training_rules
from haulcast.operators.scaling import rescale
from haulcast.operators.sensors import FULL_MODEL, SensorFeatures
from haulcast.schema import SNAPSHOT_KEY, TARGET
from haulcast.session import create_local_df
from haulcast.sources.workspace import Workspace

_VERSION_KEY = list(ModelVersion._fields)


def score_with_production_model(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    name: str = FULL_MODEL,
) -> DataFrame:
    """Score the prepared dataset with a production network. Rows with a missing feature get a null prediction."""
    workspace = Workspace(spark, source_dir, store_dir)
    _, model = ModelRegistry(workspace).production([name]).get(name, (None, None))
    df = workspace.read(
        "feature_rows", "row_id", TARGET, *(model.features if model else ())
    )
    predicted = model.prediction() if model else F.lit(None).cast("double")
    scored = df.select(
        "row_id", F.col(TARGET).alias("actual"), predicted.alias("predicted")
    )
    return scored.withColumn("abs_error", absolute_error())


def score_by_available_sources(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Re-estimate litres for every stored snapshot using the production model that matches its available sensors."""
    workspace = Workspace(spark, source_dir, store_dir)
    sensors = SensorFeatures.from_table(workspace.read("sensor_columns"))
    prod_models = ModelRegistry(workspace).production()
    return estimate_litres(
        workspace.read("snapshot_history"), sensors, prod_models, *SNAPSHOT_KEY
    )


def production_error_by_month(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Compute each production model's error on clean cycles by local month, alongside its ledger MAE and limit.

    The quality gate relies on the error recorded at promotion. This shows whether a model has degraded since then.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    registry = ModelRegistry(workspace)
    prod_models = registry.production()
    cycles = filter_valid_rows(
        workspace.read("cycle_history"), cycle_training_rules(clock.cycles_since)
    )
    month = F.trunc(to_local_date(F.col("end_ts"), clock.zone), "month").alias("month")
    scores = score_with_models(
        cycles,
        [model for _, model in prod_models.values()],
        month,
        F.col(TARGET).alias("actual"),
    )
    errors = scores.groupBy("model_no", "month").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("predicted") - F.col("actual")).alias("bias"),
        F.avg(absolute_error()).alias("mae"),
    )
    named_errors = errors.withColumn(
        "model_name", literal_at_index(prod_models, "model_no").cast("string")
    ).drop("model_no")
    ledger_metrics = registry.ledger().select(
        "model_name", F.col("mae").alias("ledger_mae"), "mae_limit"
    )
    return named_errors.join(ledger_metrics, "model_name").withColumn(
        "within_limit", F.col("mae") < F.col("mae_limit")
    )


def production_permutation_importance(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank each production network's features by its MAE on real cycles when one feature at a time is permuted.

    A `scrambled_mae` far above `mae` means the network depends heavily on the feature, so its sensor should be
    monitored. If it is close to `mae`, a sensor failure could go unnoticed. Ties at three decimals are broken by name.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    prod_models = ModelRegistry(workspace).production()
    inputs = [
        (model_no, input_no, name, feature, version)
        for model_no, (name, (version, model)) in enumerate(prod_models.items())
        for input_no, feature in enumerate((None, *model.features), start=UNPERMUTED)
    ]
    schema = "model_no int, input_no int, model_name string, feature string, model_version bigint"
    cycles = workspace.read("feature_rows").filter(is_real_cycle())
    errors = compute_permutation_errors(
        cycles, [model for _, model in prod_models.values()], "row_id"
    )
    scored = create_local_df(spark, inputs, schema).join(
        errors, ["model_no", "input_no"], "left"
    )

    model_window = Window.partitionBy("model_no")
    is_permuted = F.col("input_no") != UNPERMUTED
    baseline_mae = F.max(F.when(~is_permuted, F.col("mae"))).over(model_window)
    rank_window = model_window.orderBy(
        F.round("scrambled_mae", 3).desc_nulls_last(), "feature"
    )
    return (
        scored.withColumns(
            {
                "mae": baseline_mae,
                "scrambled_mae": F.col("mae"),
                "n_rows": F.coalesce("n_rows", F.lit(0)),
            }
        )
        .filter(is_permuted)
        .withColumn("reliance_rank", F.row_number().over(rank_window))
        .drop("model_no", "input_no")
    )


def _evaluate_on_real_cycles(workspace: Workspace, versions: DataFrame) -> DataFrame:
    """Return `n_rows`, `mae` and `mse` for each model version that can score at least one real cycle.

    Versions are evaluated in batches with one scan each. A batch's weights are released before the next is loaded.
    """
    cycles = workspace.read("feature_rows").filter(
        is_real_cycle() & F.col(TARGET).isNotNull()
    )

    def evaluate_batch(models: dict[ModelVersion, Model]) -> list[tuple]:
        scores = score_with_models(
            cycles, list(models.values()), F.col(TARGET).alias("actual")
        )
        errors = scores.groupBy("model_no").agg(
            F.count("*"), F.avg(absolute_error()), F.avg(absolute_error() ** 2)
        )
        return [
            (*list(models)[model_no], *metrics)
            for model_no, *metrics in errors.collect()
        ]

    schema = (
        "model_name string, model_version bigint, n_rows bigint, mae double, mse double"
    )
    return create_local_df(
        workspace.spark,
        chain.from_iterable(map(evaluate_batch, load_models(versions))),
        schema,
    )


def compare_with_production(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate each model's latest and production versions on the same real cycles and report which has lower MAE.

    This is fairer than using the ledger's error, which was measured on different rows. Ties go to the incumbent.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    registry = ModelRegistry(workspace)
    versions = registry.versions()
    candidates = versions.groupBy("model_name").agg(
        F.max("model_version").alias("candidate_version")
    )
    incumbents = registry.ledger().select(
        "model_name", F.col("model_version").alias("incumbent_version")
    )
    pairs = incumbents.join(candidates, "model_name", "left")
    versions_to_compare = pairs.withColumn(
        "model_version", F.explode(F.array("candidate_version", "incumbent_version"))
    )
    errors = _evaluate_on_real_cycles(
        workspace, versions.join(versions_to_compare, _VERSION_KEY, "left_semi")
    )

    def get_metric(role: str, metric: str) -> Column:
        return F.max(
            F.when(F.col("model_version") == F.col(f"{role}_version"), F.col(metric))
        )

    comparison = (
        versions_to_compare.join(errors, _VERSION_KEY, "left")
        .groupBy("model_name", "candidate_version", "incumbent_version")
        .agg(
            F.coalesce(get_metric("candidate", "n_rows"), F.lit(0)).alias("n_rows"),
            get_metric("candidate", "mae").alias("candidate_mae"),
            get_metric("incumbent", "mae").alias("incumbent_mae"),
        )
    )
    better_role = F.when(
        F.col("incumbent_mae") <= F.col("candidate_mae"), "incumbent"
    ).otherwise("candidate")
    return comparison.withColumn("better", F.when(F.col("n_rows") > 0, better_role))


def rescale_to_production(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    name: str = FULL_MODEL,
) -> DataFrame:
    """Return each real cycle's features scaled for a model's latest version and rescaled for its production version."""
    workspace = Workspace(spark, source_dir, store_dir)
    registry = ModelRegistry(workspace)
    _, incumbent = registry.production([name]).get(name, (None, None))
    if incumbent is None:
        return create_local_df(
            spark,
            [],
            "row_id bigint, feature string, candidate_scaled double, incumbent_scaled double",
        )
    candidate = registry.latest([name])[name]
    features = incumbent.features
    scaled = candidate.scaler.transform(
        workspace.read("feature_rows").filter(is_real_cycle())
    )
    rescaled = rescale(
        scaled.withColumn("before", to_double_array(features)),
        candidate.scaler,
        incumbent.scaler,
    )
    return (
        melt(rescaled, features, "row_id", "before")
        .filter(F.col("value").isNotNull())
        .select(
            "row_id",
            literal_at_index(features, "column_no").alias("feature"),
            F.col("before")[F.col("column_no")].alias("candidate_scaled"),
            F.col("value").alias("incumbent_scaled"),
        )
    )


def model_store_round_trip(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the ledger and every version of its models to a standalone registry in `model_export`.

    To verify the export, each version is reloaded from it and evaluated on the real cycles.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    exported_registry = ModelRegistry(workspace).export(
        (workspace.store / "model_export").path
    )
    versions = exported_registry.versions()
    prod_versions = exported_registry.ledger().select(
        *_VERSION_KEY, F.lit(True).alias("in_production")
    )
    return (
        versions.select(*_VERSION_KEY, n_parameters().alias("n_parameters"))
        .join(prod_versions, _VERSION_KEY, "left")
        .join(_evaluate_on_real_cycles(workspace, versions), _VERSION_KEY, "left")
        .fillna({"in_production": False, "n_rows": 0})
        .select(*_VERSION_KEY, "in_production", "n_parameters", "n_rows", "mse")
    )
