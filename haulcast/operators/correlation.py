"""Pearson correlation between all column pairs, using pairwise-complete observations.

Sixty columns give 1,830 pairs, far too many for one `corr` aggregate each, and MLlib's matrix needs complete rows.
Instead, each task computes the moments of every pair with a few matrix products, and Spark merges the partial results.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.values import literal_at_index, to_double_array
from haulcast.operators.matrices import to_matrix

# Two features are considered redundant at or above this correlation.
REDUNDANCY_THRESHOLD = 0.5

_MOMENTS_SCHEMA = "x int, y int, n double, mean_x double, mean_y double, squares_x double, squares_y double, products double"


def _batch_moments(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return pairwise counts, means, and centred sums of squares and cross-products.

    Entry [x, y] describes column x over the rows where y is also present.
    """
    present = ~np.isnan(matrix)
    mask = present.astype(np.float64)
    shift = np.nan_to_num(matrix[present.argmax(axis=0), np.arange(matrix.shape[1])])
    shifted = np.where(present, matrix - shift, 0.0)
    count = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = np.square(shifted).T @ mask
    offsets = sums / np.maximum(count, 1)
    means = shift[:, None] + offsets
    squares = raw_squares - sums * offsets
    products = shifted.T @ shifted - sums * offsets.T

    # Pairs whose values lie far from the shift suffer catastrophic cancellation. Recompute them using one of their
    # own rows as the shift, which also gives constant columns exactly zero variance.
    for x, y in zip(*np.nonzero(squares < 1e-6 * raw_squares), strict=True):
        pair = matrix[:, [x, y]][present[:, x] & present[:, y]]
        offset = (pair - pair[0]).mean(axis=0)
        centred = pair - pair[0] - offset
        means[x, y], means[y, x] = pair[0] + offset
        (squares[x, y], products[x, y]), (products[y, x], squares[y, x]) = (
            centred.T @ centred
        )
    return count, means, squares, products


def _merge_moments(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    weight = right[0] / np.maximum(count, 1)
    factor = left[0] * weight * delta
    return (
        count,
        left[1] + weight * delta,
        left[2] + right[2] + factor * delta,
        left[3] + right[3] + factor * delta.T,
    )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in batches:
        if batch.num_rows:
            batch_moments = _batch_moments(to_matrix(batch["values"]))
            moments = (
                _merge_moments(moments, batch_moments) if moments else batch_moments
            )
    if moments:
        count, means, squares, products = moments
        x, y = (index.astype(np.int32) for index in np.triu_indices(len(count)))
        columns = [
            x,
            y,
            count[x, y],
            means[x, y],
            means[y, x],
            squares[x, y],
            squares[y, x],
            products[x, y],
        ]
        yield pa.record_batch(
            columns, names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
        )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix as `(var1, var2, n_rows, correlation)` rows.

    The correlation is null where either column is constant.
    """
    moments_df = df.select(to_double_array(columns).alias("values")).mapInArrow(
        _partition_moments, _MOMENTS_SCHEMA
    )
    n = F.col("n")
    pair_window = Window.partitionBy("x", "y")

    def centre_mean(mean: str) -> Column:
        """Return the partition mean minus the overall mean, which is exactly 0 if all partition means are equal."""
        shifted_mean = F.col(f"{mean}_above")
        return shifted_mean - F.sum(n * shifted_mean).over(pair_window) / F.sum(n).over(
            pair_window
        )

    def pool(moment_col: str, left_delta_col: str, right_delta_col: str) -> Column:
        return F.sum(
            F.col(moment_col) + n * F.col(left_delta_col) * F.col(right_delta_col)
        )

    denominator = F.sqrt(pool("squares_x", "gap_x", "gap_x")) * F.sqrt(
        pool("squares_y", "gap_y", "gap_y")
    )
    ratio = F.least(
        F.greatest(
            F.try_divide(pool("products", "gap_x", "gap_y"), denominator), F.lit(-1.0)
        ),
        F.lit(1.0),
    )
    coefficient = F.when(
        denominator > 0, F.when(F.col("x") == F.col("y"), 1.0).otherwise(ratio)
    )
    upper_df = (
        moments_df.filter(n > 0)
        .withColumns(
            {
                f"{mean}_above": F.col(mean) - F.min(mean).over(pair_window)
                for mean in ("mean_x", "mean_y")
            }
        )
        .withColumns({"gap_x": centre_mean("mean_x"), "gap_y": centre_mean("mean_y")})
        .groupBy("x", "y")
        .agg(F.sum(n).cast("bigint").alias("n_rows"), coefficient.alias("correlation"))
    )
    n_cols = len(columns)
    grid_df = df.sparkSession.range(n_cols * n_cols).selectExpr(
        f"int(id div {n_cols}) AS i", f"int(id % {n_cols}) AS j"
    )
    matrix_df = grid_df.withColumns(
        {"x": F.least("i", "j"), "y": F.greatest("i", "j")}
    ).join(upper_df, ["x", "y"], "left")
    return matrix_df.select(
        literal_at_index(columns, "i").alias("var1"),
        literal_at_index(columns, "j").alias("var2"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "correlation",
    )


def rank_pairs(
    matrix_df: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Rank distinct column pairs by descending signed correlation, skipping nulls.

    `is_high` flags pairs whose absolute correlation exceeds the threshold.
    """
    pairs_df = matrix_df.filter(
        (F.col("var1") < F.col("var2")) & F.col("correlation").isNotNull()
    )
    # The collected list has only one entry per column pair. Round so that floating-point noise does not break ties.
    entry = F.struct(
        (0.0 - F.round("correlation", 9)).alias("place"), "var1", "var2", "correlation"
    )
    sorted_df = pairs_df.agg(F.array_sort(F.collect_list(entry)).alias("pairs"))
    return sorted_df.select(F.posexplode("pairs").alias("ahead", "pair")).select(
        "pair.var1",
        "pair.var2",
        "pair.correlation",
        (F.col("ahead") + 1).alias("pair_rank"),
        (F.abs("pair.correlation") > threshold).alias("is_high"),
    )


def collect_correlation_lookup(matrix_df: DataFrame) -> dict[tuple[str, str], float]:
    """Collect non-null correlations into a dict keyed by column pair. Its size depends only on the column count."""
    non_null_df = matrix_df.filter(F.col("correlation").isNotNull())
    return {
        (var1, var2): value
        for var1, var2, value in non_null_df.select(
            "var1", "var2", "correlation"
        ).collect()
    }


class PruningDecision(NamedTuple):
    """Whether a feature is kept and, if dropped, the retained feature that makes it redundant and their correlation."""

    feature: str
    priority: int
    kept: bool
    dropped_by: str | None
    correlation: float | None


def prune(
    lookup: Mapping[tuple[str, str], float],
    features: Sequence[str],
    threshold: float = REDUNDANCY_THRESHOLD,
    absolute: bool = False,
) -> list[PruningDecision]:
    """Greedily prune redundant features, given in priority order.

    A feature is dropped if its correlation with an earlier retained feature is at or above the threshold.
    """
    redundant = {
        pair
        for pair, value in lookup.items()
        if (abs(value) if absolute else value) >= threshold
    }
    decisions = []
    for priority, feature in enumerate(features, start=1):
        dropped_by = next(
            (
                prev.feature
                for prev in decisions
                if prev.kept and (prev.feature, feature) in redundant
            ),
            None,
        )
        decisions.append(
            PruningDecision(
                feature,
                priority,
                dropped_by is None,
                dropped_by,
                lookup.get((dropped_by, feature)),
            )
        )
    return decisions
