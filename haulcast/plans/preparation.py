"""Feature preparation jobs: vector assembly, scaling, dimensionality reduction and dataset splits."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.bins import to_grid
from haulcast.functions.draws import SEED
from haulcast.functions.values import to_double_array
from haulcast.models.architectures import GRID
from haulcast.models.components import DEFAULT_LANDMARKS, fit_pca, fit_kernel_pca
from haulcast.models.schedule import TrainingSchedule
from haulcast.operators.scaling import compute_statistics
from haulcast.operators.sensors import SensorFeatures
from haulcast.operators.splits import NETWORK_FRACTIONS, split_tail, with_split
from haulcast.plans.common import read_complete_rows
from haulcast.schema import FEATURES, TARGET
from haulcast.sources.workspace import Workspace


def source_feature_vectors(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    sources: str = "specto,radar,loads,gps",
) -> DataFrame:
    """Return the target and ordered feature vector for the comma-separated sensor `sources`, ignoring unknown names."""
    workspace = Workspace(spark, source_dir, store_dir)
    combo = SensorFeatures.from_table(workspace.read("sensor_columns")).combination(
        sources
    )
    columns = (TARGET, *combo.features)
    return workspace.read("feature_rows", "row_id", *columns, required=columns).select(
        "row_id",
        F.lit(combo.name).alias("model_name"),
        TARGET,
        to_double_array(combo.features).alias("features"),
    )


def minmax_scale_features(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Scale every feature to the range 0 to 1, and store the bounds as `minmax_scaler` for use on other tables."""
    workspace = Workspace(spark, source_dir, store_dir)
    df = workspace.read("feature_rows", "row_id", TARGET, *FEATURES)
    stats = compute_statistics(df, FEATURES)
    workspace.table("minmax_scaler").replace(stats.to_table(spark))
    return stats.minmax_scaler(FEATURES).transform(df)


def standardized_feature_grids(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    grid: tuple[int, int] = GRID,
) -> DataFrame:
    """Standardise each complete row's features and reshape them into the convolutional model's input grid.

    Returns one record per grid row. Means and standard deviations are stored as `standard_scaler`.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    grid_col = to_grid(FEATURES, *grid)
    df = read_complete_rows(workspace)
    stats = compute_statistics(df, FEATURES)
    workspace.table("standard_scaler").replace(stats.to_table(spark))
    scaled_df = stats.standard_scaler(FEATURES).transform(df)
    return scaled_df.select(
        "row_id", F.posexplode(grid_col).alias("grid_row", "cells")
    ).select(
        "row_id",
        "grid_row",
        *(F.col("cells")[i].alias(f"c{i}") for i in range(grid[1])),
    )


def principal_components(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Project the standardised features onto their leading principal components, stored as `principal_components`."""
    workspace = Workspace(spark, source_dir, store_dir)
    df = read_complete_rows(workspace)
    projection = fit_pca(
        df, compute_statistics(df, FEATURES).standard_scaler(FEATURES), count
    )
    workspace.table("principal_components").replace(projection.to_table(spark))
    return projection.transform(df, "pc").select("row_id", *projection.names("pc"))


def kernel_principal_components(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    count: int = 5,
    landmarks: int = DEFAULT_LANDMARKS,
) -> DataFrame:
    """Derive non-linear features with approximate kernel PCA, and store the projection as `kernel_components`."""
    workspace = Workspace(spark, source_dir, store_dir)
    df = read_complete_rows(workspace)
    scaler = compute_statistics(df, FEATURES).standard_scaler(FEATURES)
    projection = fit_kernel_pca(df, scaler, count, ["row_id"], landmarks)
    workspace.table("kernel_components").replace(projection.to_table(spark))
    return projection.transform(df, "kpc").select("row_id", *projection.names("kpc"))


def split_by_cycle(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split rows into training, validation and test sets, grouped by cycle.

    Assignments are stable across reruns and when rows are added.
    """
    df = Workspace(spark, source_dir, store_dir).read(
        "feature_rows", "row_id", "cycle_id"
    )
    return with_split(df, NETWORK_FRACTIONS, seed=seed)


def validation_tail_split(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batch_size: int = TrainingSchedule.batch_size,
) -> DataFrame:
    """Hold out exactly the last 20% of complete rows for validation, and number the batches within each split."""
    df = read_complete_rows(Workspace(spark, source_dir, store_dir)).select("row_id")
    return split_tail(df, ["row_id"], Fraction(1, 5)).selectExpr(
        "row_id", "split", "row_no", f"row_no div {batch_size} AS batch_no"
    )
