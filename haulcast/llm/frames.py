"""Skew-resistant helpers for joins, running totals and grouped maps that bound each task's share of the rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.session import materialize

MAX_BROADCAST_BYTES = 32 << 20
# Per-row hash table overhead, excluding column values.
_ROW_OVERHEAD_BYTES = 32
_ROWS_PER_BATCH = 256
# Size of a single Spark bitmap.
_PAGE_BITS = 1 << 15
# Bitmap filter bits per ID, for a false positive rate of 1 in 64. The filter is capped at 32 MB.
_FILTER_BITS_PER_ID = 64
MAX_SIEVE_BITS = 8 * MAX_BROADCAST_BYTES


def _materialize_and_measure(
    df: DataFrame, extra_bytes: Column | int
) -> tuple[DataFrame, int, bool]:
    """Materialize `df` to shared storage and return it with its row count and whether it fits in a broadcast."""
    materialized_df = materialize(df)
    row_bytes = (
        F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long") + extra_bytes
    )
    n_rows, total_bytes = materialized_df.agg(F.count("*"), F.sum(row_bytes)).first()
    return materialized_df, n_rows, (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    `extra_bytes` is the size of a row's variable-length data. A larger DataFrame is reshuffled, which lets Spark split
    skewed partitions on the other side. It could not do so if this side came directly from an aggregation on the
    join key.
    """
    materialized_df, _, is_small = _materialize_and_measure(df, extra_bytes)
    return F.broadcast(materialized_df) if is_small else materialized_df


def split_by_bitmap_filter(
    df: DataFrame, ids: DataFrame, key: str, n_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `ids` and rows whose key definitely is not.

    The IDs are hashed into a bitmap of about `n_bits` bits, which is broadcast in pages.
    """
    key_hash = F.xxhash64(F.col(key).cast("long"))
    page = F.pmod(F.shiftright(key_hash, 32), max(n_bits // _PAGE_BITS, 1))
    bit = F.pmod(key_hash, _PAGE_BITS).cast("int")
    pages_df = ids.groupBy(page.alias("_page")).agg(
        F.bitmap_construct_agg(bit).alias("_bitmap")
    )
    byte = F.conv(
        F.hex(F.substr("_bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    is_set = F.bit_get(byte, bit % 8).eqNullSafe(1)
    joined_df = df.withColumn("_page", page).join(
        F.broadcast(pages_df), "_page", "left"
    )
    return joined_df.where(is_set).drop(*pages_df.columns), joined_df.where(
        ~is_set
    ).drop(*pages_df.columns)


def join_decisions(
    df: DataFrame,
    decisions_df: DataFrame,
    how: str = "inner",
    extra_bytes: Column | int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Join large rows, such as documents, to decisions about a subset of them (inner, left or left_anti).

    A small decisions table is broadcast, as in `broadcast_if_small`. Otherwise `split_by_bitmap_filter` prefilters `df`
    to keep unmatched rows out of the shuffle. Prefiltering adds a second scan for left and anti joins, and is skipped
    if the decisions would saturate the largest filter. All three strategies return the same result.
    """
    lookup_df, n_decisions, is_small = _materialize_and_measure(
        decisions_df, extra_bytes
    )
    if is_small:
        return df.join(F.broadcast(lookup_df), key, how)
    if 2 * n_decisions > MAX_SIEVE_BITS:
        return df.join(lookup_df, key, how)
    candidates_df, unmatched_df = split_by_bitmap_filter(
        df, lookup_df, key, min(_FILTER_BITS_PER_ID * n_decisions, MAX_SIEVE_BITS)
    )
    joined_df = candidates_df.join(lookup_df, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the cumulative sum of `value` in each group, excluding the current row.

    Group keys must not be null, and the first column of `order` must be a 64-bit hash. Its leading bits split each
    group into evenly sized buckets, so only one subtotal per bucket is shuffled to a single task.
    """
    bucket_bits = (
        8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucketed_df = df.withColumns(
        {"_slice": F.shiftright(order[0], 64 - bucket_bits), "_value": value}
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_value").over(window) - F.col("_value")

    bucket_keys = [*keys, "_slice"]
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum("_value").alias("_value"))
    offsets_df = totals_df.select(
        *bucket_keys, sum_preceding(keys, ["_slice"]).alias("_carried")
    )
    joined_df = bucketed_df.withColumn(name, sum_preceding(bucket_keys, order)).join(
        offsets_df, bucket_keys
    )
    return joined_df.select(*df.columns, (F.col(name) + F.col("_carried")).alias(name))


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `step` with `mapInArrow`, releasing unused memory to the OS after each batch.

    Spark reuses Python workers, so their allocators would otherwise retain one job's peak memory during the next.
    """

    def iter_with_cleanup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            _release_unused_memory()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from step(iter_with_cleanup(batches))
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    step: Callable[[list[dict]], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `step` to each group of rows and flatten the results. The caller must ensure group sizes are bounded.

    Groups share Arrow batches, which is much cheaper than `applyInArrow` for millions of small groups.
    """
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (record for chunk in slices for record in chunk.to_pylist())
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in step(list(group))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys),
        process_partition,
        spark_schema,
    )
