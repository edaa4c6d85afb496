"""Joins that keep tasks balanced when join keys are skewed.

Operators first count rows per key, which uses partial aggregation before the shuffle, and apply skew handling only
to the skewed keys. Evenly distributed data therefore gets the standard query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.session import materialize

GROUP_LIMIT_SETTING = "spark.haulcast.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Maximum row count of a broadcast table.
MAX_BROADCAST_ROWS = 100_000
# Caps both the number of skewed keys and the salt buckets per key. At the cap, any remaining group and any bucket
# holds at most 1/10,000 of the rows.
MAX_SALT_BUCKETS = 10_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys and `_size` of the largest groups over the limit with a broadcast hint, or None if none exist."""
    spark = df.sparkSession
    group_sizes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > get_group_limit(spark))
    )
    largest_groups = (
        group_sizes.orderBy(F.desc("_size")).limit(MAX_SALT_BUCKETS).toArrow()
    )
    return (
        F.broadcast(spark.createDataFrame(largest_groups, group_sizes.schema))
        if largest_groups.num_rows
        else None
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, matching `groupBy` semantics. Supports inner, left and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run `null_safe_join`, salting the `skewed_keys` of `left` to distribute each across several tasks.

    Left rows are assigned to salt buckets by hashing `salt_cols`, which should distinguish rows that share a key.
    Matching right rows are replicated to every bucket. `skewed_keys` may be computed on a subset of the join keys.
    """
    if skewed_keys is None:
        return null_safe_join(left, right, keys, how)
    required_buckets = F.ceil(
        F.coalesce("_size", F.lit(1)) / get_group_limit(left.sparkSession)
    )
    n_buckets = F.least(required_buckets, F.lit(MAX_SALT_BUCKETS))
    skew_cols = [key for key in keys if key in skewed_keys.columns]
    salted_left, replicated_right = (
        null_safe_join(df, skewed_keys, skew_cols, "left") for df in (left, right)
    )
    salted_left = salted_left.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), n_buckets)
    )
    replicated_right = replicated_right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return null_safe_join(
        salted_left.drop("_size"), replicated_right.drop("_size"), [*keys, "_salt"], how
    ).drop("_salt")


def join_on_vector(
    left: DataFrame, right: DataFrame, vector_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join on an array column that may be heavily duplicated in `left`. Skew is detected on the array's hash."""
    left, right = (
        df.withColumn("_digest", F.xxhash64(vector_col)) for df in (left, right)
    )
    return salted_join(
        left,
        right,
        ["_digest", vector_col],
        find_skewed_keys(left, ["_digest"]),
        salt_cols,
    ).drop("_digest")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a per-group lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    lookup = materialize(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, find_skewed_keys(df, keys), salt_cols, how)
