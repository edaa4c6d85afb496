"""Preprocess and shard the training data so that each pass reads only its own rows, ready for training.

Networks with the same scaler share a dataset (`deck`): the rows with no missing inputs, scaled and sorted by a hash of
their key. A dataset is split into chunks (`hand`) of full batches, and only its last chunk can be smaller. Chunks are
assigned to shards round-robin, and a pass consists of one chunk per shard. Validation chunks have negative indices and
belong to the first pass.

Chunks are written to shared storage, one Parquet row group each. A few consecutive passes form a partition (`volume`):
a directory with one file per shard. As a result, a pass lists one directory and skips the row groups of other passes,
an epoch scans the table once regardless of its size, and no data is lost when an executor fails.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import quote_identifier, to_double_array
from haulcast.models.schedule import TrainingSchedule
from haulcast.operators.matrices import to_matrix
from haulcast.operators.scaling import Scaler
from haulcast.schema import TARGET
from haulcast.session import arrow_schema, clone_session, write_scratch

# Target size and maximum number of training chunks for each shard's file in a partition.
FILE_BYTES = 32 << 20
MAX_PASSES_PER_VOLUME = 64
# Maximum number of hash ranges used for sorting. The driver collects one count per range and dataset.
_MAX_RANGES = 1 << 15

_SHARD_SCHEMA = "deck int, pass long, hand long, pieces array<binary>"
_FRAGMENT_SCHEMA = (
    "task int, volume string, deck int, pass long, hand long, first long, piece binary"
)
_WRITE_OPTIONS = {
    "partitionBy": "volume",
    "compression": "none",
    "parquet.block.row.count.limit": "1",
}
_READ_CONF = {
    # AQE would run every stage as a separate job, and has nothing to optimise here.
    "spark.sql.adaptive.enabled": "false",
    # Rows are few and large, so process them one at a time. Codegen for each new plan would not pay off.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    # Every file contributes one chunk per pass, so give tasks equal numbers of whole files.
    "spark.sql.files.openCostInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "4g",
    # Weights are shuffled in every pass, and the shuffle files would fill the disks long before driver GC runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class ShardedDataset:
    """Training and validation row counts, and the chunk layout, for the networks that share a scaler."""

    number: int
    scaler: Scaler
    schedule: TrainingSchedule
    n_train: int
    n_validation: int

    def _n_hands(self, n_rows: int) -> int:
        return max(-(-n_rows // self.schedule.hand_rows), 1)

    @property
    def shards(self) -> int:
        """The number of shards that are assigned a chunk."""
        return min(
            self._n_hands(max(self.n_train, self.n_validation)), self.schedule.shards
        )

    @property
    def passes(self) -> int:
        return -(-self._n_hands(self.n_train) // self.shards)

    @property
    def hand_bytes(self) -> int:
        return 4 * (len(self.scaler.features) + 1) * self.schedule.hand_rows

    def pass_of(self, hand: int) -> int:
        return max(hand, 0) // self.shards

    def _volume_of(self, hand: int) -> int:
        """Return a chunk's partition index. Validation chunks fill partitions from 0 downwards."""
        chunks_per_partition = self.shards * min(
            max(FILE_BYTES // self.hand_bytes, 1), MAX_PASSES_PER_VOLUME
        )
        return (
            hand // chunks_per_partition
            if hand >= 0
            else -(~hand // chunks_per_partition)
        )

    def volumes(self, passes: range) -> list[str]:
        """Return the names of the partitions that hold the chunks for the given passes."""
        first_chunk = passes[0] * self.shards or -self._n_hands(self.n_validation)
        indices = range(
            self._volume_of(first_chunk), self._volume_of(passes[-1] * self.shards) + 1
        )
        return [
            f"{self.number}_{index}"
            for index in indices
            if self.n_train or self.n_validation
        ]

    def pieces(self, rows: np.ndarray, first: int, is_train: bool) -> Iterator[dict]:
        """Scale raw rows that start at offset `first` in their split, and yield one fragment per chunk they span."""
        scaled = np.column_stack([self.scaler.scale(rows[:, :-1]), rows[:, -1]]).astype(
            np.float32
        )
        chunk_size = self.schedule.hand_rows
        for fragment in filter(
            len, np.split(scaled, range(-first % chunk_size, len(rows), chunk_size))
        ):
            chunk_id = first // chunk_size if is_train else ~(first // chunk_size)
            yield {
                "task": chunk_id % self.shards
                + (self._volume_of(chunk_id) + self.number) * self.shards,
                "volume": f"{self.number}_{self._volume_of(chunk_id)}",
                "deck": self.number,
                "pass": self.pass_of(chunk_id),
                "hand": chunk_id,
                "first": first,
                "piece": fragment.tobytes(),
            }
            first += len(fragment)

    def rows_of(self, fragments: Sequence[bytes]) -> np.ndarray:
        """Deserialise a chunk into a matrix of scaled features, with the target in the last column."""
        return np.frombuffer(b"".join(fragments), np.float32).reshape(
            -1, len(self.scaler.features) + 1
        )


class Deal:
    """Materialises one sharded dataset per scaler (`decks`) from rows whose `split` is 'train' or 'validation'.

    Use it as a context manager; the stored chunks are deleted on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        schedule: TrainingSchedule,
        scalers: Iterable[Scaler],
    ):
        spark, scalers = df.sparkSession, list(dict.fromkeys(scalers))
        columns = list(
            dict.fromkeys(
                name for scaler in scalers for name in (*scaler.features, TARGET)
            )
        )
        n_ranges = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_RANGES)
        keyed_df = _with_shuffle_keys(df, key, scalers, columns, n_ranges)

        counts = np.zeros((n_ranges, 2, len(scalers)), np.int64)
        count_exprs = (F.count_if(F.col("usable")[i]) for i in range(len(scalers)))
        for range_id, is_train, *dataset_counts in (
            keyed_df.groupBy("range", "trains").agg(*count_exprs).collect()
        ):
            counts[range_id, int(is_train)] = dataset_counts
        n_validation, n_train = counts.sum(axis=0).tolist()
        datasets = [
            ShardedDataset(i, scaler, schedule, n_train[i], n_validation[i])
            for i, scaler in enumerate(scalers)
        ]

        sorted_df = (
            keyed_df.repartitionById(n_ranges, "range")
            .sortWithinPartitions("draw", "key")
            .drop("draw", "key")
        )
        fragments_df = _build_shard_fragments(
            sorted_df, datasets, columns, counts.cumsum(axis=0) - counts
        )
        # With at least as many tasks as shards, no task writes two shards of a `volume`, so each gets its own file.
        by_task_df = fragments_df.repartitionById(
            max(n_ranges, *(dataset.shards for dataset in datasets)), "task"
        )
        sorted_fragments = F.sort_array(F.collect_list(F.struct("first", "piece")))[
            "piece"
        ].alias("pieces")
        chunks_df = (
            by_task_df.groupBy("task", "volume", "deck", "pass", "hand")
            .agg(sorted_fragments)
            .drop("task")
        )

        self.decks = {dataset.scaler: dataset for dataset in datasets}
        self._folder = write_scratch(chunks_df, **_WRITE_OPTIONS)
        self.spark = clone_session(spark, _READ_CONF)
        self._open = lru_cache(
            lambda *paths: self.spark.read.schema(_SHARD_SCHEMA).parquet(*paths)
        )
        self._cached: set[DataFrame] = set()

    def __enter__(self) -> "Deal":
        return self

    def __exit__(self, *_) -> None:
        for chunks_df in self._cached:
            chunks_df.unpersist()
        self._folder.remove()

    def hands(
        self, datasets: Iterable[ShardedDataset], pass_no: int | None = None
    ) -> DataFrame:
        """Read the chunks (`deck`, `hand`, `pieces`) of the given datasets for one pass, or all passes by default."""
        passes = {
            ds: range(ds.passes) if pass_no is None else range(pass_no, pass_no + 1)
            for ds in datasets
        }
        partition_names = (
            name for ds, pass_range in passes.items() for name in ds.volumes(pass_range)
        )
        chunks_df = self._open(
            *((self._folder / f"volume={name}").path for name in partition_names)
        )
        if (
            pass_no == 0
            and all(ds.passes == 1 for ds in passes)
            and chunks_df not in self._cached
        ):
            # Cache these few chunks: every job reads them, and opening their files takes as long as processing them.
            self._cached.add(chunks_df.persist())
        return (
            chunks_df if pass_no is None else chunks_df.filter(f"pass = {pass_no}")
        ).drop("pass")


def _with_shuffle_keys(
    df: DataFrame,
    key: Sequence[str],
    scalers: Sequence[Scaler],
    columns: Sequence[str],
    n_ranges: int,
) -> DataFrame:
    """Select each row's `values`, per-dataset `usable` flags, key hash (`draw`) and order-preserving hash `range`."""
    hash_expr = f"shiftrightunsigned(xxhash64('shard', {', '.join(map(quote_identifier, key))}), 1)"
    # Finiteness check: x * 0 equals 0 only if x is finite.
    zero_exprs = (
        " + ".join(
            f"{quote_identifier(name)} * 0D" for name in (*scaler.features, TARGET)
        )
        for scaler in scalers
    )
    return df.select(
        F.struct(*key).alias("key"),
        F.expr(f"{hash_expr} AS draw"),
        F.expr(
            f"int(shiftright(shiftright({hash_expr}, 31) * {n_ranges}, 32)) AS range"
        ),
        F.expr("split = 'train' AS trains"),
        F.expr(
            f"array({', '.join(f'{expr} <=> 0D' for expr in zero_exprs)}) AS usable"
        ),
        to_double_array(columns).alias("values"),
    )


def _build_shard_fragments(
    sorted_df: DataFrame,
    datasets: Sequence[ShardedDataset],
    columns: Sequence[str],
    offsets: np.ndarray,
) -> DataFrame:
    """Split each sorted hash range into chunk fragments, given the row `offsets` per range, split and dataset."""
    offsets_bc = sorted_df.sparkSession.sparkContext.broadcast(offsets)
    column_indices = [
        [columns.index(name) for name in (*dataset.scaler.features, TARGET)]
        for dataset in datasets
    ]
    schema = arrow_schema(_FRAGMENT_SCHEMA)

    def split_into_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_seen = np.zeros((2, len(datasets)), np.int64)
        for batch in filter(len, batches):
            values = to_matrix(batch["values"])
            usable = to_matrix(batch["usable"])
            is_train = np.array(batch["trains"])
            for split, dataset_id in np.ndindex(rows_seen.shape):
                rows = values[
                    np.ix_(
                        usable[:, dataset_id] & (is_train == split),
                        column_indices[dataset_id],
                    )
                ]
                offset = int(
                    offsets_bc.value[batch["range"][0].as_py(), split, dataset_id]
                    + rows_seen[split, dataset_id]
                )
                rows_seen[split, dataset_id] += len(rows)
                yield pa.RecordBatch.from_pylist(
                    list(datasets[dataset_id].pieces(rows, offset, bool(split))), schema
                )

    return sorted_df.mapInArrow(split_into_fragments, _FRAGMENT_SCHEMA)
