"""Deduplication, upserts and unions. All key comparisons are null-safe."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.operators.skew import null_safe_join


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, with all its columns.

    Spark also applies the window group limit before the shuffle, so even a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def upsert(
    new_df: DataFrame,
    old_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Deduplicate `new_df` by key and upsert it into `old_df`. Matched rows are fully overwritten, even by nulls."""
    unmatched_df = null_safe_join(
        old_df, new_df.select(*keys).distinct(), keys, "left_anti"
    )
    return deduplicate_by_key(new_df, keys, order_by).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. `tag_col` records each row's source."""
    tagged_dfs = [
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def join_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join two versions on `keys`, nesting `columns` in `old` and `new` structs. A missing side is null."""

    def to_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*keys).alias("_key"), F.struct(*columns).alias(name))

    return (
        to_structs(old_df, "old")
        .join(to_structs(new_df, "new"), "_key", "full")
        .select("_key.*", "old", "new")
    )
