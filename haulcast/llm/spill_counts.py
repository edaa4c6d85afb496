"""Corpus-wide counting of id pairs by external merge sort, with the counts aggregated back to each document.

1. A task buffers *records*: a pair (a, b), a document, and the pair's frequency in it. When the buffer is full it
   *spills*: the records are partitioned by the low bits of b, their *radix*, and each partition is sorted by b, a and
   document and compressed into a *run*.
2. The runs of each radix go through a multi-level heap merge with bounded fan-in, which totals each pair's count.
3. The totals are propagated back down the merge tree. They are sorted by b, so one pass finds the maximum count for
   each b, and each run's records are streamed against them to produce per-document sums.

A run stores its distinct pairs separately from its records, and only those lists are merged. A pair that occurs in
every document therefore costs a merge one entry per run, and each task reads the records of a bounded number of runs.
"""

import heapq
import math
import struct
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.words import find_run_starts

SPILL_RECORDS = 1 << 21
FAN_IN = 32
RADIXES = 16
ID_BITS = 20

RUN_COLUMNS = ("radix", "tally", "n_records", "slots", "times", "doc_ids")
RUN_SCHEMA = "radix int, " + ", ".join(f"{name} binary" for name in RUN_COLUMNS[1:])

# Within a spill, a document is identified by its slot: its index in the buffer.
_SLOT_BITS = 19
# Each entry of a `tally` is a packed pair and its count.
_ENTRY_FORMAT = "<qq"
_ENTRIES_PER_CHUNK = 4096


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers after splitting them into byte planes, since their high bytes rarely vary."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


class SpillBuffer:
    """In-memory buffer of the records that a task has accumulated since its last spill."""

    def __init__(self, max_records: int = SPILL_RECORDS):
        self._max_records = max_records
        self._empty()

    def _empty(self) -> None:
        self._doc_ids, self._keys, self._times = [], [], []

    def add(
        self, doc_ids: np.ndarray, n_pairs: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> None:
        """Buffer up to a quarter million documents, whose pairs are concatenated in `a` and `b`."""
        if len(a) and max(a.max(), b.max()) >> ID_BITS:
            raise ValueError(f"Ids must be below {1 << ID_BITS}")
        b = b.astype(np.int64)
        slots = sum(map(len, self._doc_ids)) + np.arange(len(doc_ids))
        keys = ((b % RADIXES << ID_BITS | b) << ID_BITS | a) << _SLOT_BITS | np.repeat(
            slots, n_pairs
        )
        keys.sort()
        key_starts = find_run_starts(keys)
        self._doc_ids.append(doc_ids.copy())
        self._keys.append(keys[key_starts])
        self._times.append(np.diff(key_starts, append=len(keys)).astype("<i4"))

    @property
    def is_full(self) -> bool:
        n_records = sum(map(len, self._keys))
        n_documents = sum(map(len, self._doc_ids))
        return n_records >= self._max_records or n_documents >= 1 << (_SLOT_BITS - 1)

    def spill(self) -> Iterator[dict]:
        """Flush the buffer, yielding one `RUN_SCHEMA` row per non-empty radix."""
        if not self._keys:
            return
        doc_ids, keys, frequencies = map(
            np.concatenate, (self._doc_ids, self._keys, self._times)
        )
        self._empty()
        radixes = (keys >> (2 * ID_BITS + _SLOT_BITS)).astype(np.uint8)
        compressed_ids = _compress_ints(doc_ids)
        for radix in np.flatnonzero(np.bincount(radixes)).tolist():
            indices = np.flatnonzero(radixes == radix)
            indices = indices[np.argsort(keys[indices])]
            pairs, slots = np.divmod(keys[indices], 1 << _SLOT_BITS)
            pair_starts = find_run_starts(pairs)
            pair_counts = np.column_stack(
                [
                    pairs[pair_starts],
                    np.add.reduceat(frequencies[indices], pair_starts, dtype=np.int64),
                ]
            )
            yield {
                "radix": radix,
                "tally": zstandard.compress(pair_counts.astype("<i8").tobytes(), 1),
                "n_records": _compress_ints(
                    np.diff(pair_starts, append=len(indices)).astype("<i4")
                ),
                "slots": _compress_ints(np.diff(slots, prepend=0).astype("<i4")),
                "times": _compress_ints(frequencies[indices]),
                "doc_ids": compressed_ids,
            }


def _iter_pair_counts(tally: bytes) -> Iterator[tuple[int, int]]:
    """Yield the (pair, count) entries of `tally` in ascending pair order, decompressing lazily."""
    with zstandard.ZstdDecompressor().stream_reader(tally) as reader:
        while chunk := reader.read(_ENTRIES_PER_CHUNK * struct.calcsize(_ENTRY_FORMAT)):
            yield from struct.iter_unpack(_ENTRY_FORMAT, chunk)


def merge_pair_counts(tallies: Iterable[bytes]) -> bytes:
    """Merge sorted, compressed lists of pair counts into one, summing the counts of each pair."""
    merged = heapq.merge(*map(_iter_pair_counts, tallies))
    summed = (
        (pair, sum(map(itemgetter(1), entries)))
        for pair, entries in groupby(merged, itemgetter(0))
    )
    compressor = zstandard.ZstdCompressor(1).compressobj()
    chunks = [
        compressor.compress(np.array(chunk, "<i8").tobytes())
        for chunk in batched(summed, _ENTRIES_PER_CHUNK)
    ]
    return b"".join([*chunks, compressor.flush()])


def _decode_pair_counts(tally: bytes) -> np.ndarray:
    """Decompress all of `tally` into a two-row array of pairs and counts."""
    return (
        np.frombuffer(
            zstandard.ZstdDecompressor().stream_reader(tally).readall(), "<i8"
        )
        .reshape(-1, 2)
        .T.copy()
    )


def _merge_lane(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
    return pa.table(
        {
            "radix": [key[0]],
            "lane": [key[1]],
            "tally": [merge_pair_counts(runs["tally"].to_pylist())],
        }
    )


def _compute_document_contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    pairs, counts = _decode_pair_counts(totals["tally"][0].as_py())
    b_starts = find_run_starts(pairs >> ID_BITS)
    is_best = counts == np.repeat(
        np.maximum.reduceat(counts, b_starts), np.diff(b_starts, append=len(pairs))
    )
    contributions = [np.empty((3, 0), np.int64)]
    for run in runs.to_pylist():
        doc_ids = _decompress_ints(run["doc_ids"], "<i8")
        frequencies = _decompress_ints(run["times"], "<i4").astype(np.int64)
        pair_indices = np.repeat(
            np.searchsorted(pairs, _decode_pair_counts(run["tally"])[0]),
            _decompress_ints(run["n_records"], "<i4"),
        )
        slots = np.cumsum(_decompress_ints(run["slots"], "<i4"))
        sums = np.zeros((2, len(doc_ids)), np.int64)
        np.add.at(sums[0], slots, frequencies * is_best[pair_indices])
        np.add.at(sums[1], slots, frequencies * counts[pair_indices])
        contributions.append(np.vstack([doc_ids, sums])[:, sums[1] != 0])
    return pa.table(list(np.hstack(contributions)), ["doc_id", "n_best", "count_sum"])


def aggregate_pair_counts_by_document(
    runs: DataFrame, fan_in: int = FAN_IN
) -> DataFrame:
    """Compute two sums from stored runs, over all pair occurrences in each `doc_id` that has any.

    `count_sum` totals their corpus-wide counts, and `n_best` counts those with the maximum count among pairs with the
    same b, ties included. Each task merges about `fan_in` runs, which does not affect the result.
    """
    if fan_in < 2:
        raise ValueError("A merge must take in at least two runs")
    max_runs_per_radix = (
        runs.groupBy("radix").count().agg(F.max("count")).first()[0] or 1
    )
    # A lane is one merge group within a level and radix. Count the lanes at each level, from the leaves to the root.
    lane_counts = [math.ceil(max_runs_per_radix / fan_in)]
    while lane_counts[-1] > 1:
        lane_counts.append(math.ceil(lane_counts[-1] / fan_in))

    def group_by_lane(df: DataFrame, n_lanes: int):
        return df.repartition(RADIXES * n_lanes, "radix", "lane").groupBy(
            "radix", "lane"
        )

    runs = runs.withColumn("lane", F.pmod(F.xxhash64("doc_ids"), lane_counts[0]))
    pair_counts = runs.select("radix", "lane", "tally")
    for n_lanes in lane_counts:
        lanes = group_by_lane(
            pair_counts.withColumn("lane", F.col("lane") % n_lanes), n_lanes
        )
        pair_counts = lanes.applyInArrow(
            _merge_lane, "radix int, lane long, tally binary"
        )
    for n_parent_lanes, n_child_lanes in pairwise(reversed(lane_counts)):
        child_lanes = F.explode(
            F.sequence("lane", F.lit(n_child_lanes - 1), F.lit(n_parent_lanes))
        )
        pair_counts = pair_counts.withColumn("lane", child_lanes).repartition(
            RADIXES * n_child_lanes, "radix", "lane"
        )
    cogrouped = group_by_lane(runs, lane_counts[0]).cogroup(
        group_by_lane(pair_counts, lane_counts[0])
    )
    partial_sums = cogrouped.applyInArrow(
        _compute_document_contributions, "doc_id long, n_best long, count_sum long"
    )
    return partial_sums.groupBy("doc_id").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
