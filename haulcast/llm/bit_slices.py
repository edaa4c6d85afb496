"""Exact top-k inner-product search on a bit-sliced index (O'Neil and Quass, 1997; Rinfret et al., 2001).

Each index block stores one *slice* per attribute and bit position: a bitmap over the block's rows. Adding slices
with AND, OR and XOR scores 64 rows per machine word. The top rows are then selected starting from the most
significant slice of the sum, without materializing a score per row.

Slice arrays have the bit position as their first axis, least significant first, and the bitmap words as their last.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from haulcast.llm.corpus import deduplicate_by_key
from haulcast.llm.words import concat_ranges
from haulcast.session import materialize

SCALE = 256
BLOCK_ROWS = 4096
# Approximate upper bounds on the number of blocks and queries per search task.
TILE_BLOCKS = 64
TILE_QUERIES = 4096

_QUERY_BATCH_SIZE = 16
_MAX_QUANTISED_VALUE = 2**62 - 1
_LONG_RANGE = -(2**63), 2**63 - 1
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantise_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantise each `embedding` as floor(scale * x), clipped to 62 bits, and return `vec_id` and `values`.

    Drops rows with a null id, a null vector, or a null or non-finite component. Rows are deduplicated by id, keeping
    the vector that sorts last.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    values = F.transform(
        "embedding",
        lambda x: F.greatest(
            F.least(F.floor(x.cast("double") * scale), F.lit(_MAX_QUANTISED_VALUE)),
            F.lit(-_MAX_QUANTISED_VALUE),
        ),
    )
    return deduplicate_by_key(vectors.filter(is_finite), "vec_id", "embedding").select(
        "vec_id", values.alias("values")
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index quantised vectors as one row per `block`. Blocks are assigned by id hash to avoid skew from equal vectors.

    Each block has ascending `ids`, per-attribute minimums in `lows`, and the `slices` of the offsets from `lows`.
    """
    n_blocks = max(math.ceil(vectors.count() / block_rows), 1)

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        values = _to_padded_matrix(block["values"]).T
        lows = values.min(axis=1)
        offsets = values - lows[:, None]
        n_bits = max(int(offsets.max()).bit_length(), 1)
        slices = np.stack(
            [_pack_bits((offsets >> bit) & 1 == 1) for bit in range(n_bits)]
        )
        ids = block["vec_id"].to_numpy()
        return pa.table(
            {
                "block": block["block"][:1],
                "ids": [ids],
                "lows": [lows],
                "slices": [slices.tobytes()],
            }
        )

    blocks = vectors.select(
        "vec_id", "values", F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block")
    ).groupBy("block")
    return materialize(
        blocks.applyInArrow(
            encode_block, "block long, ids array<long>, lows array<long>, slices binary"
        )
    )


def add_slices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers using ripple-carry addition."""
    total = np.zeros((max(len(left), len(right)) + 1, *left.shape[1:]), left.dtype)
    total[: len(left)] = left
    carry = total[-1]
    for bit, total_slice in enumerate(total[:-1]):
        right_slice = right[bit] if bit < len(right) else np.uint64(0)
        generate = total_slice & right_slice
        propagate = total_slice ^ right_slice
        np.bitwise_xor(propagate, carry, out=total_slice)
        carry &= propagate
        carry |= generate
    return total if carry.any() else total[:-1]


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's bit-sliced scores, up to an additive constant per query.

    For each weight bit, the attributes whose weight has that bit set are summed by tree reduction and shifted to that
    position. Attributes with a negative weight use their bitwise complement, which reverses their order.
    """
    n_attributes = slices.shape[1]
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    operand_idx = np.arange(n_attributes) + n_attributes * (weights < 0)
    zero_idx = 2 * n_attributes
    sums = [np.zeros((1, len(weights), slices.shape[2]), slices.dtype)]
    for bit in range(int(np.abs(weights).max()).bit_length()):
        has_bit = (np.abs(weights) >> bit) & 1 == 1
        selected_idx = np.sort(np.where(has_bit, operand_idx, zero_idx))[
            :, : max(has_bit.sum(axis=1).max(), 1)
        ]
        terms = np.take(operands, selected_idx.T, axis=1)
        while (n_terms := terms.shape[1]) > 1:
            if n_terms % 2:
                terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
            terms = add_slices(*np.split(terms, 2, axis=1))
        sums.append(np.pad(terms[:, 0], [(bit, 0), (0, 0), (0, 0)]))
    return reduce(add_slices, sums)


def select_top_k(sums: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k candidates with the highest sums per query. Ties at the cutoff go to the earliest rows."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | (tied & bit_slice)
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)
    selected = _unpack_bits(selected)
    tied = _unpack_bits(tied)
    return selected | (
        tied & (tied.cumsum(axis=1) <= k - selected.sum(axis=1, keepdims=True))
    )


def _search_block(
    block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
) -> list[pa.Table]:
    ids = np.array(block["ids"])
    lows = np.array(block["lows"], object)
    slices = np.frombuffer(block["slices"], "<u8").reshape(
        -1, len(lows), -(-len(ids) // 64)
    )
    highs = lows + (1 << len(slices)) - 1
    queries = np.pad(
        queries[:, : len(lows)], [(0, 0), (0, max(len(lows) - queries.shape[1], 0))]
    )
    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        weights = queries[start : start + _QUERY_BATCH_SIZE]
        sums = weighted_sums(slices, weights)
        query, row = np.nonzero(
            select_top_k(
                sums, _pack_bits((ids != batch_ids[:, None]) | (not exclude_self)), k
            )
        )
        # Decode the sums as Python integers, since they may exceed 64 bits before the constant is added.
        digits = ((sums[:, query, row // 64] >> (row % 64).view(np.uint64)) & 1).astype(
            object
        )
        constants = (weights.astype(object) * np.where(weights < 0, highs, lows)).sum(
            axis=1
        )
        scores = np.clip(
            sum(digit << bit for bit, digit in enumerate(digits)) + constants[query],
            *_LONG_RANGE,
        )
        hits.append(
            pa.table(
                [batch_ids[query], ids[row], scores.astype(np.int64)],
                schema=_HITS_SCHEMA,
            )
        )
    return hits


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    sorted_hits = hits.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = sorted_hits["query_id"].to_numpy()
    return sorted_hits.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_queries: int = TILE_QUERIES,
) -> DataFrame:
    """Return `query_id`, one-based `rank`, `vec_id` and `score` for each quantised query's top k inner products.

    Ties go to the smaller `vec_id`. With fewer than k candidates, all are returned. `exclude_self` skips the row with
    the query's id. Vectors of different lengths are zero-padded. Scores are clipped to the signed 64-bit range.
    """
    n_blocks = index.count()
    n_groups = max(math.ceil(queries.count() / tile_queries), 1)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_stripes = max(
        math.ceil(n_blocks / TILE_BLOCKS), min(n_blocks, 2 * parallelism), 1
    )

    def search_tile(blocks: pa.Table, query_table: pa.Table) -> pa.Table:
        top_hits = _HITS_SCHEMA.empty_table()
        if len(query_table):
            query_ids = query_table["vec_id"].to_numpy()
            weights = _to_padded_matrix(query_table["values"])
            for i in range(len(blocks)):
                block_hits = _search_block(
                    blocks.slice(i, 1).to_pylist()[0],
                    query_ids,
                    weights,
                    k,
                    exclude_self,
                )
                top_hits = _top_k_hits(pa.concat_tables([top_hits, *block_hits]), k)
        return top_hits

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        bucket: Column,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        df = df.withColumn(bucket_col, bucket.cast("int"))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
        return df.repartition(n_stripes * n_groups, "stripe", "group").groupBy(
            "stripe", "group"
        )

    query_group = F.pmod(F.xxhash64("vec_id"), n_groups)
    block_tiles = group_by_tile(
        index, "stripe", F.col("block") % n_stripes, "group", n_groups
    )
    query_tiles = group_by_tile(
        queries.select("vec_id", "values"), "group", query_group, "stripe", n_stripes
    )
    hits = block_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
