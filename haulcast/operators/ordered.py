"""Skew-tolerant lags, running aggregates and row numbers.

A window function processes each group in a single task. Skewed groups are therefore split into *slices* at quantiles
of the order column. Each slice is windowed separately, then combined with a one-row aggregate of the preceding slices.

The order column must be numeric or a timestamp, and unique within its group. Nulls sort last.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED
from haulcast.operators.skew import (
    MAX_SALT_BUCKETS,
    find_skewed_keys,
    get_group_limit,
    null_safe_join,
)
from haulcast.session import create_local_df, materialize


@dataclass(frozen=True)
class Running:
    """A running aggregate over the rows preceding the current row; null for the first row of a group.

    `accumulate` is the window aggregate and `combine` merges an earlier and a later partial result. `summarise`
    aggregates a whole slice given its order column, and is needed when `accumulate` is order-dependent.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    summarise: Callable[[Column, Column], Column] | None = None


def preceding_max(value: Column) -> Running:
    return Running(value, F.max, F.greatest)


def preceding_min(value: Column) -> Running:
    return Running(value, F.min, F.least)


def preceding_sum(value: Column) -> Running:
    return Running(
        value, F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
    )


def previous_row(*columns: str) -> Running:
    """Build a lag aggregate that returns the previous row's `columns` as a struct, preserving nulls."""
    return Running(
        F.struct(*columns),
        F.last,
        lambda earlier, later: F.coalesce(later, earlier),
        lambda value, order_col: F.max_by(
            value, F.struct(order_col.isNull(), order_col)
        ),
    )


def _preceding_rows_window(keys: Sequence[str], order_col: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(F.asc_nulls_last(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slices(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add `_slice`, a bucket index that increases with the order column in skewed groups and is null elsewhere."""
    sort_value = F.coalesce(F.col(order_col).cast("double"), F.lit(math.inf))
    with_sort_value = null_safe_join(df, skewed_keys, keys, "left").withColumn(
        "_place", F.when(F.col("_size").isNotNull(), sort_value)
    )
    n_skewed_rows = skewed_keys.agg(F.sum("_size")).first()[0]
    n_slices = min(
        math.ceil(n_skewed_rows / get_group_limit(df.sparkSession)), MAX_SALT_BUCKETS
    )
    # The boundaries do not affect the result, and sampling a few hundred rows per slice is enough to balance slices.
    sample = with_sort_value.select("_place").sample(
        min(1.0, 200 * n_slices / n_skewed_rows), seed=SEED
    )
    boundaries = sample.approxQuantile(
        "_place", [i / n_slices for i in range(1, n_slices)], 0.1 / n_slices
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *boundaries, math.inf}),
        inputCol="_place",
        outputCol="_slice",
    )
    return bucketizer.transform(with_sort_value).drop("_size", "_place")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    running: Running,
) -> DataFrame:
    """Add `output_col`, the running aggregate over the preceding rows in each group."""
    skewed_keys = find_skewed_keys(df, keys)
    if skewed_keys is None:
        return df.withColumn(
            output_col,
            running.accumulate(running.value).over(
                _preceding_rows_window(keys, order_col)
            ),
        )

    sliced = _with_slices(df, skewed_keys, keys, order_col)
    slice_keys = [*keys, "_slice"]
    slice_agg = (
        running.summarise(running.value, F.col(order_col))
        if running.summarise
        else running.accumulate(running.value)
    )
    slice_summaries = (
        sliced.filter(F.col("_slice").isNotNull())
        .groupBy(*slice_keys)
        .agg(slice_agg.alias("_summary"))
    )
    prefix_agg = running.accumulate(F.col("_summary")).over(
        _preceding_rows_window(keys, "_slice")
    )
    slice_prefixes = slice_summaries.select(*slice_keys, prefix_agg.alias("_carried"))
    windowed = sliced.withColumn(
        output_col,
        running.accumulate(running.value).over(
            _preceding_rows_window(slice_keys, order_col)
        ),
    )
    joined = null_safe_join(windowed, slice_prefixes, slice_keys, "left")
    return joined.withColumn(
        output_col, running.combine(F.col("_carried"), F.col(output_col))
    ).drop("_slice", "_carried")


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group."""
    return with_running_aggregate(
        df, keys, order_col, output_col, preceding_sum(F.lit(1))
    ).withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number and return the result with the total row count.

    The data is range-partitioned, sorted and materialized to keep partition boundaries stable. Only one summary row
    per partition is collected to the driver.
    """
    sort_exprs = [F.asc_nulls_last(column) for column in order_cols]
    partitioned = df.repartitionByRange(*sort_exprs).sortWithinPartitions(*sort_exprs)
    partitioned = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, n_rows = [], 0
    for partition_id, first_id, size in sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    ):
        offsets.append((partition_id, n_rows - first_id))
        n_rows += size
    with_offsets = partitioned.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return (
        with_offsets.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
            "_range", "_shift"
        ),
        n_rows,
    )


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    initial_state: Column,
    update_state: Callable[[Column, Column], Column],
    is_finished: Callable[[Column], Column],
) -> DataFrame:
    """Fold each group's rows in order with `update_state(state, row)` and return its keys and final `state`.

    Groups are processed in parallel, in chunks no larger than the group limit. The next chunk is read only for groups
    that have one and do not yet satisfy `is_finished`; `update_state` must leave a finished state unchanged.
    """
    row_struct = F.struct(
        order_col,
        *(column for column in df.columns if column not in (*keys, order_col))
    )
    sorted_rows = F.array_sort(F.collect_list(row_struct)).alias("_rows")
    if find_skewed_keys(df, keys) is None:
        return (
            df.groupBy(*keys)
            .agg(sorted_rows)
            .select(
                *keys, F.aggregate("_rows", initial_state, update_state).alias("state")
            )
        )

    chunk_size = get_group_limit(df.sparkSession)
    chunk_col = F.floor(F.col("_position") / chunk_size).alias("_chunk")
    chunks = materialize(
        with_group_row_number(df, keys, order_col, "_position")
        .groupBy(*keys, chunk_col)
        .agg(sorted_rows)
    )
    active_groups = chunks.filter(F.col("_chunk") == 0).select(
        *keys, initial_state.alias("state")
    )
    finished_groups = active_groups.limit(0)
    chunk_idx = 0
    while not active_groups.isEmpty():
        chunk = null_safe_join(
            active_groups, chunks.filter(F.col("_chunk") == chunk_idx), keys, "left"
        )
        state = F.coalesce(F.aggregate("_rows", F.col("state"), update_state), "state")
        is_full_chunk = F.coalesce(F.size("_rows") == chunk_size, F.lit(False))
        folded = materialize(
            chunk.select(*keys, state.alias("state"), is_full_chunk.alias("_full"))
        )
        is_active = F.col("_full") & ~is_finished(F.col("state"))
        finished_groups = finished_groups.unionByName(
            folded.filter(~is_active).drop("_full")
        )
        active_groups = folded.filter(is_active).drop("_full")
        chunk_idx = chunk_idx + 1
    return finished_groups
