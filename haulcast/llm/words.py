"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# Every row counts as at least this long, which bounds the rows of a chunk too.
MIN_ROW_BYTES = 64

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `size` bytes in their column `text`."""
    for batch in batches:
        lengths = np.maximum(pc.binary_length(batch["text"]).to_numpy(), MIN_ROW_BYTES)
        for start, stop in pairwise(
            [*find_run_starts(counts_to_offsets(lengths)[:-1] // size), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The `count` integers from each `start` on, end to end."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_RATIO_64 + right)


def hash_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for each of the consecutive runs of `counts` values. It depends on their order."""
    places = concat_ranges(1, counts).view(np.uint64)
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hash_pairs(places, values))]
    )
    return np.diff(sums[counts_to_offsets(counts)])


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce every `width` consecutive values, by default to a hash. Halves that are combined may overlap."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach = reach + step
    return values


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """For every position in `data`, the eight bytes that start there as one integer."""
    return np.ndarray((len(data),), f"{byte_order}u8", data + bytes(8), strides=(1,))


def is_space(values: np.ndarray) -> np.ndarray:
    return (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in at least one of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


class Words:
    """The words of some UTF-8 texts, numbered through. Text `i` has the words from `bounds[i]` to `bounds[i + 1]`.

    `starts` and `stops` are positions in `data`, which has a space before each text.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b""])
        edges = find_run_starts(is_space(np.frombuffer(self.data, np.uint8)))
        self.starts, self.stops = edges[1::2], edges[2::2]
        self.bounds = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.stops - self.starts
        n_parts = (lengths + 7) >> 3
        at = np.repeat(self.starts, n_parts) + 8 * concat_ranges(0, n_parts)
        parts = (
            sliding_uint64(self.data)[at]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(self.stops, n_parts) - at, 8)]
        )
        return hash_runs(parts, n_parts) + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the text of every `width` consecutive words that lie within one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )
