"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002) for a numeric target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED, uniform
from haulcast.functions.values import quote_identifier, to_double_array
from haulcast.operators.neighbours import find_nearest_neighbours
from haulcast.operators.scaling import compute_statistics
from haulcast.operators.skew import find_skewed_keys, salted_join
from haulcast.session import materialize

DEFAULT_NEIGHBOURS = 5


def find_similar_rows(
    df: DataFrame,
    features: Sequence[str],
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Return each `row_id` and its k nearest `neighbours`, after min-max scaling the features over `df`."""
    scaled = compute_statistics(df, features).minmax_scaler(features).transform(df)
    points = scaled.select(
        F.col("row_id").alias("id"), to_double_array(features).alias("vector")
    )
    return find_nearest_neighbours(points, k, seed=seed).withColumnRenamed(
        "id", "row_id"
    )


def interpolate(
    df: DataFrame,
    features: Sequence[str],
    target_col: str,
    discrete_features: Sequence[str] = (),
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate one synthetic row per input row by interpolating towards one of its k nearest neighbours.

    `gap` is the random interpolation weight. `discrete_features`, such as flags, cannot be interpolated and are
    copied from the input row.
    """
    neighbour_idx = F.floor(
        uniform(seed, "neighbour", "row_id") * F.size("neighbours")
    ).cast("int")
    sampled_neighbours = find_similar_rows(df, features, k, seed).select(
        "row_id",
        F.get("neighbours", neighbour_idx)["id"].alias("neighbour_id"),
        uniform(seed, "gap", "row_id").alias("gap"),
    )
    columns = [target_col, *features]
    neighbour_values = df.select(
        F.col("row_id").alias("neighbour_id"), to_double_array(columns).alias("_far")
    )
    # Duplicate rows share the same few neighbours, so the join key can be heavily skewed.
    sampled_neighbours = materialize(sampled_neighbours)
    skewed_keys = find_skewed_keys(sampled_neighbours, ["neighbour_id"])
    pairs = salted_join(
        df.join(sampled_neighbours, "row_id"),
        neighbour_values,
        ["neighbour_id"],
        skewed_keys,
        ["row_id"],
    )
    value_exprs = [
        (
            quoted
            if column in discrete_features
            else f"{quoted} + gap * (_far[{i}] - {quoted}) AS {quoted}"
        )
        for i, (column, quoted) in enumerate(
            zip(columns, map(quote_identifier, columns), strict=True)
        )
    ]
    return pairs.selectExpr("row_id", "neighbour_id", "gap", *value_exprs)
