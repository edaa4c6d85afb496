"""Exploratory data analysis jobs: profiles, distributions and coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.functions.values import parse_boolean, literal_at_index
from haulcast.functions.wallclock import to_local_date
from haulcast.models.scoring import prepare_live_inputs
from haulcast.operators.correlation import compute_correlations
from haulcast.operators.drift import compute_drift
from haulcast.operators.histograms import compute_density_grid, compute_histogram
from haulcast.operators.merge import union_tagged
from haulcast.operators.profiles import profile_columns, approx_column_quantiles
from haulcast.operators.sensors import SensorFeatures
from haulcast.schema import FEATURES, FLAGS, MEASURES, TARGET
from haulcast.sources.workspace import Workspace

PROFILED_TABLES = ("cycle_history", "snapshot_history", "feature_rows")


def table_profile(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the row count, missing count and range of each numeric column in the history and feature tables."""
    workspace = Workspace(spark, source_dir, store_dir)
    return union_tagged(
        {name: profile_columns(workspace.read(name)) for name in PROFILED_TABLES},
        "table_name",
    )


def approx_measure_ranges(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute approximate 0.1, 0.5 and 0.9 quantiles of each telemetry measure over all snapshots."""
    snapshots = Workspace(spark, source_dir, store_dir).read(
        "snapshot_history", *MEASURES
    )
    return approx_column_quantiles(
        snapshots, MEASURES, {"q10": 0.1, "q50": 0.5, "q90": 0.9}
    )


def target_histogram(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, bins: int = 20
) -> DataFrame:
    """Compute target histograms for real cycles and for labelled snapshots, with bins ranked by frequency."""
    df = Workspace(spark, source_dir, store_dir).read(
        "feature_rows", "row_id", "origin", TARGET
    )
    frequency_window = Window.partitionBy("origin").orderBy(F.desc("n_rows"), "bin_no")
    histogram = compute_histogram(df, ["origin"], TARGET, bins, ["row_id"])
    return histogram.withColumn("frequency_rank", F.row_number().over(frequency_window))


def feature_target_density(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram of each feature against the target."""
    df = Workspace(spark, source_dir, store_dir).read("feature_rows", TARGET, *FEATURES)
    return compute_density_grid(df, FEATURES, TARGET, bins)


def correlation_matrix(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute Pearson correlations between the cycle history's 60 numeric columns, using pairwise-complete rows."""
    columns = (TARGET, "prev_quantity", *MEASURES)
    return compute_correlations(
        Workspace(spark, source_dir, store_dir).read("cycle_history", *columns), columns
    )


def live_input_drift(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Measure drift between the snapshots and the training data, per local month and feature.

    A growing `distance`, or many values outside the training range, indicates that the model needs retraining.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    features = (
        SensorFeatures.from_table(workspace.read("sensor_columns"))
        .combination()
        .features
    )
    month = F.trunc(to_local_date(F.col("snap_ts"), clock.zone), "month")
    live_inputs = prepare_live_inputs(workspace.read("snapshot_history")).withColumn(
        "month_start", month
    )
    drift = compute_drift(
        live_inputs, workspace.read("feature_rows", *features), features, "month_start"
    )
    return drift.withColumn(
        "column_no", literal_at_index(features, "column_no")
    ).withColumnRenamed("column_no", "feature")


def source_model_coverage(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List each sensor combination's model, its features and the number of cycles with complete data for it."""
    workspace = Workspace(spark, source_dir, store_dir)
    sensors = SensorFeatures.from_table(workspace.read("sensor_columns"))
    cycles = workspace.read("cycle_history", TARGET, *FEATURES).withColumns(
        {name: parse_boolean(F.col(name)) for name in FLAGS}
    )
    mask_counts = cycles.groupBy(
        F.when(F.col(TARGET).isNotNull(), sensors.mask()).otherwise(0).alias("mask")
    ).count()
    model_structs = [
        F.struct(
            F.lit(combo.name).alias("model_name"),
            F.lit(",".join(combo.features)).alias("feature_list"),
            F.lit(len(combo.features)).alias("n_features"),
            F.expr(
                f"coalesce(sum(count) FILTER (WHERE mask & {combo.mask} = {combo.mask}), 0)"
            ).alias("n_complete"),
        )
        for combo in sensors.combinations()
    ]
    totals = mask_counts.agg(
        F.array(*model_structs).alias("models"), F.sum("count").alias("n_cycles")
    )
    coverage = totals.select(F.inline("models"), "n_cycles")
    return coverage.withColumn(
        "complete_pct", F.col("n_complete") / F.col("n_cycles") * 100
    ).drop("n_cycles")
