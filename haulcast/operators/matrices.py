"""NumPy interop for matrix operations that Spark's built-in functions cannot express.

Rows are passed to NumPy as Arrow batches, and executors return only fixed-size summaries.
"""

import itertools
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import to_double_array

# Limits on the number and total size of the summaries merged in one tree reduction step.
MAX_FAN_IN = 64
MAX_MERGE_BYTES = 512 * 2**20

# A multiple of every common BLAS kernel height.
_TILE_ROWS = 768


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, mapping null to NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow column of arrays, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def apply_in_tiles(
    func: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function to fixed-height tiles of a matrix.

    BLAS summation order depends on the input shape. A fixed shape makes identical rows give identical results
    regardless of batching, and keeps intermediate values small enough for the CPU cache.
    """
    padded = np.pad(matrix, ((0, -len(matrix) % _TILE_ROWS), (0, 0)))
    return np.concatenate(
        [func(tile) for tile in padded.reshape(-1, _TILE_ROWS, matrix.shape[1])]
    )[: len(matrix)]


def map_vectors(func: Callable[[np.ndarray], np.ndarray], vectors: Column) -> Column:
    """Transform an array column batch by batch. `func` maps a matrix of input rows to a matrix of output rows."""

    @F.arrow_udf("array<double>")
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return to_vectors(func(to_matrix(batch)))

    return apply_to_batch(vectors)


def merge_sums(left: tuple, right: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def reduce_partitions(
    df: DataFrame,
    n_partitions: int,
    decode: Callable,
    summarise: Callable,
    merge: Callable,
    summary_bytes: int,
):
    """Summarise each partition and tree-reduce the summaries in partition order, so that results are reproducible.

    `decode` converts a partition's Arrow batches into the input of `summarise`. Returns None if there is no data.
    """
    schema = "slot long, summary binary"
    fan_in = max(2, min(MAX_FAN_IN, MAX_MERGE_BYTES // max(summary_bytes, 1)))

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = decode(batches)
        first = next(matrices, None)
        if first is not None:
            summary = summarise(itertools.chain([first], matrices))
            yield pa.record_batch(
                {
                    "slot": [TaskContext.get().partitionId()],
                    "summary": [pickle.dumps(summary)],
                }
            )

    def merge_summaries(group: pa.Table):
        return reduce(
            merge,
            (
                pickle.loads(group["summary"][row].as_buffer())
                for row in np.argsort(group["slot"])
            ),
        )

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "slot": [group["slot"][0].as_py() // fan_in],
                "summary": [pickle.dumps(merge_summaries(group))],
            }
        )

    summaries_df = df.mapInArrow(summarise_partition, schema)
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        parents_df = summaries_df.withColumn(
            "parent", F.expr(f"slot div {fan_in}")
        ).repartition(n_partitions, "parent")
        summaries_df = parents_df.groupBy("parent").applyInArrow(reduce_group, schema)
    collected = summaries_df.toArrow()
    return merge_summaries(collected) if collected.num_rows else None


def reduce_rows(
    df: DataFrame,
    columns: Sequence[str],
    summarise: Callable[[np.ndarray], object],
    merge: Callable = merge_sums,
    summary_bytes: int = 0,
):
    """Reduce a DataFrame to one summary in a single pass, or None if it is empty. `summarise` is called per batch."""
    vectors_df = df.select(to_double_array(columns).alias("values"))
    return reduce_partitions(
        vectors_df,
        vectors_df.rdd.getNumPartitions(),
        lambda batches: (
            to_matrix(batch["values"]) for batch in batches if batch.num_rows
        ),
        lambda matrices: reduce(merge, map(summarise, matrices)),
        merge,
        summary_bytes,
    )


class RowBlocks:
    """Columns cached on the executors as prebuilt matrix blocks, for iterative algorithms.

    The cache keeps its lineage, so Spark can recompute blocks after an executor is lost. Use as a context manager.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.record_batch(
                        {"block": [to_matrix(batch["values"]).tobytes()]}
                    )

        self._width = len(columns)
        self._blocks = df.select(to_double_array(columns).alias("values")).mapInArrow(
            encode, "block binary"
        )

    def __enter__(self) -> "RowBlocks":
        self._partitions = self._blocks.persist(
            StorageLevel.MEMORY_AND_DISK
        ).rdd.getNumPartitions()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def total(
        self, summarise: Callable[[np.ndarray], tuple], summary_bytes: int = 0
    ) -> tuple | None:
        """Sum the tuples returned by `summarise` over all blocks in one pass. Returns None if there are no rows."""
        n_cols = self._width

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                for block in batch["block"]:
                    yield np.frombuffer(block.as_buffer()).reshape(-1, n_cols)

        def sum_blocks(blocks: Iterator[np.ndarray]) -> tuple:
            return reduce(merge_sums, map(summarise, blocks))

        return reduce_partitions(
            self._blocks,
            self._partitions,
            decode,
            sum_blocks,
            merge_sums,
            summary_bytes,
        )
