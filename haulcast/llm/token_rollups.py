"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.corpus import deduplicate_documents, prepare_arrow_input
from haulcast.llm.frames import map_batches
from haulcast.llm.tokens import BATCH_BYTES, Vocabulary
from haulcast.llm.words import chunks
from haulcast.session import materialize, scratch_scope
from haulcast.sources.folders import Folder
from haulcast.sources.store import CommitLog

ROLLUP_KEYS = ("source", "lang", "tokenizer")
# Once the journal reaches this many folders, it is compacted before the next batch is applied.
MAX_JOURNAL_FOLDERS = 8
# Limit on the number of doc_id ranges used to prune the journal scan for a batch.
_MAX_ID_RANGES = 64

_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_JOURNAL_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Count tokens per document and vocabulary.

    Returns `doc_id`, `source`, `lang`, `tokenizer` and `n_tokens`. Null text counts as zero tokens.
    """
    vocabularies = [Vocabulary(docs.sparkSession, path) for path in tokenizer_paths]

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, BATCH_BYTES):
            texts, metadata = chunk["text"].to_pylist(), chunk.drop_columns("text")
            for vocabulary in vocabularies:
                counts = [len(ids) for ids in vocabulary.encoder().encode(texts)]
                versions = pa.repeat(vocabulary.version, len(chunk))
                yield metadata.append_column("tokenizer", versions).append_column(
                    "n_tokens", pa.array(counts)
                )

    dimension_cols = [F.col(name).cast("string") for name in ("source", "lang")]
    return map_batches(
        prepare_arrow_input(
            deduplicate_documents(docs, "source", "lang"), "doc_id", *dimension_cols
        ),
        count_batch_tokens,
        _COUNTS_SCHEMA,
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by `keys`, dropping groups that net to zero."""
    sums = deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()


def _id_range_predicate(ids: DataFrame) -> Column:
    """Build a range predicate covering every `doc_id` in `ids`, so Parquet can skip unrelated pages."""
    min_id, max_id = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright("doc_id", ((max_id - min_id) // _MAX_ID_RANGES).bit_length())
    ranges = ids.groupBy(bucket).agg(F.min("doc_id"), F.max("doc_id")).collect()
    return F.expr(
        " OR ".join(
            f"doc_id >= {first} AND doc_id <= {last}" for _, first, last in ranges
        )
    )


class TokenRollup:
    """Token totals stored in a folder alongside the journal of signed per-document deltas they aggregate.

    Each batch writes its deltas and updated totals to new folders, then publishes both with its batch ID in a single
    commit file. This makes batches atomic and idempotent across failures and retries. Before a commit is superseded,
    a receipt file is written for its batch, which keeps commits small and detects replays without scanning the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._commits = CommitLog(Folder(spark, path))
        self._receipts = Folder(spark, path) / "receipts"

    def version(self) -> int:
        """Return the number of commits so far."""
        return (self._commits.latest() or {}).get("number", 0)

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for every `source`, `lang` and `tokenizer` that has documents."""
        return self._read(self._commits.latest(), "totals", _TOTALS_SCHEMA)

    def documents(self) -> DataFrame:
        """Return the `doc_id` of every document counted under at least one tokenizer."""
        return self._live(self._commits.latest()).select("doc_id").distinct()

    @scratch_scope()
    def apply(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch of upserts and deletes. If `batch_id` is already committed, do nothing and return False.

        `counts` has the output schema of `count_tokens`. Each row upserts the count, source and language for a
        (`doc_id`, `tokenizer`) key. Duplicate keys resolve to the row with the most tokens; a null count is 0.
        `deleted` lists the `doc_id` values to delete under all tokenizers. Deletes take precedence over upserts.
        Deletes of unknown documents and rows with a null `doc_id` are ignored.
        """
        state = self._commits.latest()
        if (state and batch_id in state["batches"]) or (
            self._receipts / _hash_batch_id(batch_id)
        ).exists():
            return False
        if state and len(state["journal"]) >= MAX_JOURNAL_FOLDERS:
            self.compact()
            state = self._commits.latest()
        empty_df = self._spark.read.schema(_COUNTS_SCHEMA).parquet()
        changes = self._changes(
            state,
            empty_df if counts is None else counts,
            empty_df if deleted is None else deleted,
        )
        staged = {"journal": [self._write(changes.sortWithinPartitions("doc_id"))]}
        deltas = self._read(staged, "journal", _TOTALS_SCHEMA)
        totals_folder = self._write(
            _sum_deltas(
                self._read(state, "totals", _TOTALS_SCHEMA).unionByName(deltas),
                *ROLLUP_KEYS,
            )
        )
        journal_folders = state["journal"] if state else []
        self._commit(
            state,
            batches=[batch_id],
            journal=journal_folders + staged["journal"],
            totals=[totals_folder],
        )
        return True

    def compact(self) -> None:
        """Compact the journal to one row per live count, range-partitioned by `doc_id` so later batches scan less."""
        state = self._commits.latest()
        if state:
            compacted_folder = self._write(self._live(state).orderBy("doc_id"))
            self._commit(
                state, batches=[], journal=[compacted_folder], totals=state["totals"]
            )

    def _live(self, state: dict | None) -> DataFrame:
        return _sum_deltas(
            self._read(state, "journal", _JOURNAL_SCHEMA), "doc_id", *ROLLUP_KEYS
        )

    def _commit(self, state: dict | None, **metadata) -> None:
        for receipt in map(_hash_batch_id, state["batches"] if state else ()):
            if not (self._receipts / receipt).exists():
                self._receipts.publish(receipt, b"")
        self._commits.commit(state, **metadata)

    def _changes(
        self, state: dict | None, counts: DataFrame, deleted: DataFrame
    ) -> DataFrame:
        """Compute signed deltas that retract the journal entries of updated or deleted documents and add new counts."""
        doc_id = F.col("doc_id").cast("long")
        payload = F.struct(
            F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
            "source",
            "lang",
        )
        upserts = counts.groupBy(doc_id.alias("doc_id"), "tokenizer").agg(
            F.max(payload).alias("row")
        )
        deletes = deleted.select(doc_id).distinct()
        operations = upserts.unionByName(deletes, allowMissingColumns=True).filter(
            F.col("doc_id").isNotNull()
        )
        operations = materialize(operations)

        is_deletion = F.col("row").isNull()
        additions = operations.filter(~is_deletion).join(
            operations.filter(is_deletion), "doc_id", "left_anti"
        )
        additions = additions.select(
            "doc_id", "tokenizer", "row.*", F.lit(1).alias("n_docs")
        )
        journal = self._read(state, "journal", _JOURNAL_SCHEMA).filter(
            _id_range_predicate(operations)
        )
        targets = operations.select(
            F.col("doc_id").alias("target"), F.col("tokenizer").alias("under"), "row"
        )
        join_condition = (F.col("doc_id") == F.col("target")) & (
            is_deletion | F.col("tokenizer").eqNullSafe(F.col("under"))
        )
        retractions = journal.join(targets, join_condition, "left_semi")
        retractions = retractions.withColumns(
            {name: -F.col(name) for name in ("n_docs", "n_tokens")}
        )
        return _sum_deltas(additions.unionByName(retractions), "doc_id", *ROLLUP_KEYS)

    def _read(self, state: dict | None, dataset: str, schema: str) -> DataFrame:
        paths = (
            [(self._commits.folder / name).path for name in state[dataset]]
            if state
            else []
        )
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame) -> str:
        folder_name = self._commits.new_data_folder()
        df.write.parquet((self._commits.folder / folder_name).path)
        return folder_name
