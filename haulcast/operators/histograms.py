"""Equal-width binning for histograms and scatter plots of arbitrarily large datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.bins import bin_number
from haulcast.functions.values import literal_at_index
from haulcast.operators.profiles import melt
from haulcast.operators.skew import join_lookup


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bins: int,
    row_key: Sequence[str],
) -> DataFrame:
    """Count rows in `bins` equal-width bins between each group's minimum and maximum, including empty bins.

    If a group has a single distinct value, its range is padded by 0.1% on each side, or by 0.001 if the value is zero.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    margin = (
        F.when(min_value != max_value, 0.0)
        .when(min_value == 0, 0.001)
        .otherwise(F.abs(min_value) * 0.001)
    )
    ranges_df = non_null_df.groupBy(*keys).agg(
        (min_value - margin).alias("_lo"),
        (((max_value + margin) - (min_value - margin)) / bins).alias("_width"),
    )
    lo, width = F.col("_lo"), F.col("_width")
    binned_df = join_lookup(non_null_df, ranges_df, keys, row_key).withColumn(
        "_bin", bin_number(F.col(value_col), lo, width, bins)
    )
    bin_counts = F.expr(
        f"array({', '.join(f'count_if(_bin = {index + 1})' for index in range(bins))})"
    )
    counts_df = binned_df.groupBy(*keys, lo, width).agg(bin_counts.alias("_tallies"))
    return counts_df.select(
        "*", F.posexplode("_tallies").alias("_before", "n_rows")
    ).select(
        *keys,
        (F.col("_before") + 1).alias("bin_no"),
        (lo + F.col("_before") * width).alias("bin_lo"),
        (lo + (F.col("_before") + 1) * width).alias("bin_hi"),
        "n_rows",
    )


def compute_density_grid(
    df: DataFrame, features: Sequence[str], target_col: str, bins: int
) -> DataFrame:
    """Compute a 2D histogram of each feature against the target, omitting empty cells and rows where either is null."""
    pairs_df = melt(
        df.filter(F.col(target_col).isNotNull()), features, target_col
    ).filter(F.col("value").isNotNull())
    ranges_df = pairs_df.groupBy("column_no").agg(
        *(F.min(axis).alias(f"_lo_{axis}") for axis in (target_col, "value")),
        *(
            ((F.max(axis) - F.min(axis)) / bins).alias(f"_width_{axis}")
            for axis in (target_col, "value")
        ),
    )

    def assign_bin(axis: str) -> Column:
        return bin_number(
            F.col(axis), F.col(f"_lo_{axis}"), F.col(f"_width_{axis}"), bins
        )

    # `ranges_df` has one row per feature, so it is safe to broadcast.
    grid_df = (
        pairs_df.join(F.broadcast(ranges_df), "column_no")
        .groupBy(
            "column_no",
            assign_bin(target_col).alias("target_bin"),
            assign_bin("value").alias("feature_bin"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(target_col).alias("mean_target"),
            F.avg("value").alias("mean_feature"),
        )
    )
    return grid_df.select(
        literal_at_index(features, "column_no").alias("feature"), *grid_df.columns[1:]
    )
