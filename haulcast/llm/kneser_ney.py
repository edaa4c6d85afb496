"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

The model operates on UTF-8 bytes, so it needs no tokenizer and supports scripts without spaces. This also limits
overfitting when scoring the training corpus: word n-grams would memorise any document with a few duplicates. For the
same reason, singleton n-grams are fully discounted to the backoff; otherwise noise would inflate its own score.

Model size is unbounded. The model is a set of *entries* whose weights sum to a log probability, so lookups can be
distributed and run in any order. For a byte `w` and each context `h` immediately preceding it,

    log p(w | h) = log p(w | shorter h) + log backoff(h) + gain(h w)

where an unseen context has no backoff entry and an unseen n-gram has no gain entry.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.llm.corpus import deduplicate_documents, prepare_arrow_input
from haulcast.llm.frames import map_batches, broadcast_if_small
from haulcast.llm.key_filter import build_bloom_filter, might_contain
from haulcast.llm.words import (
    MIN_ROW_BYTES,
    chunks,
    mix64,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)
from haulcast.session import materialize

ORDER = 5
MAX_ORDER = 6
MAX_BROADCAST_ENTRIES = 2_000_000
SHARD_ENTRIES = 50_000

# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
BEGIN, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 256

# An n-gram and its row index within the chunk are packed into one 64-bit integer.
_ROW_BITS = 64 - 8 * MAX_ORDER
_ROW_MASK = (1 << _ROW_BITS) - 1
_CHUNK_BYTES = MIN_ROW_BYTES << (_ROW_BITS - 1)
_MAX_PENDING_COUNTS = 2_000_000
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, known double, rest array<struct<keys: long, uses: long>>"
)


@dataclass(frozen=True)
class NGramModel:
    """A sharded n-gram model. Each row of `shards` holds a sorted array of 64-bit hash `keys` and their `weights`.

    The shards marked `frequent` are small enough to broadcast together. The number of other shards is unbounded.
    """

    order: int
    shards: DataFrame


def _prepare_texts(docs_df: DataFrame) -> DataFrame:
    return prepare_arrow_input(
        deduplicate_documents(docs_df, "lang"),
        "doc_id",
        F.xxhash64("lang").alias("language"),
    )


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        sort_idx = np.argsort(languages)
        for start, stop in pairwise(
            [*find_run_starts(languages[sort_idx]), len(sort_idx)]
        ):
            for chunk in chunks([batch.take(sort_idx[start:stop])], _CHUNK_BYTES):
                yield languages[sort_idx[start]], chunk


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, as big-endian integers, and their count per text."""
    padded = b"".join(
        part for text in texts for part in (BEGIN * (order - 1), text, END)
    )
    counts = np.array([len(text) + 1 for text in texts])
    return (sliding_uint64(padded, ">") >> 8 * (8 - order))[
        concat_ranges(counts_to_offsets(counts + order - 1)[:-1], counts)
    ], counts


def _keys(
    language: np.ndarray,
    n: np.ndarray | int,
    is_backoff: np.ndarray | bool,
    ngram: np.ndarray,
) -> np.ndarray:
    """Compute hash keys for entries of order `n`. For backoff entries, `ngram` holds the context."""
    tag = (2 * np.asarray(n) + is_backoff).astype(np.uint64) << 8 * MAX_ORDER
    return mix64((ngram.view(np.uint64) | tag) ^ language.view(np.uint64)).view(
        np.int64
    )


def _count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams per `language`, pre-aggregating within each task before the shuffle."""

    def flush_counts(pending: dict[int, list]) -> Iterator[pa.RecordBatch]:
        while pending:
            language, partial_counts = pending.popitem()
            ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
            sort_idx = np.argsort(ngrams, kind="stable")
            starts = find_run_starts(ngrams[sort_idx])
            columns = [
                np.full(len(starts), language),
                ngrams[sort_idx[starts]],
                np.add.reduceat(counts[sort_idx], starts),
            ]
            yield pa.record_batch(columns, ["language", "gram", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_pending = defaultdict(list), 0
        for language, chunk in _split_by_language(batches):
            ngrams, counts = np.unique(
                _extract_ngrams(chunk["text"].to_pylist(), order)[0], return_counts=True
            )
            pending[language].append((ngrams.view(np.int64), counts))
            n_pending += len(ngrams)
            if n_pending > _MAX_PENDING_COUNTS:
                yield from flush_counts(pending)
                n_pending = 0
        yield from flush_counts(pending)

    partial_df = map_batches(
        texts_df.select("language", "text"),
        count_partition,
        "language long, gram long, count long",
    )
    return partial_df.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _ngram_suffix(length_expr: str) -> Column:
    return F.expr(f"gram & (shiftleft(1L, 8 * ({length_expr})) - 1) AS gram")


def _add_lower_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams, whose `count` is the continuation count (the number of distinct preceding bytes)."""
    levels_df = counts_df.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(order))))
    extended_df = levels_df.groupBy("language", "n", _ngram_suffix("n + 1")).agg(
        F.sum("count").alias("frequency")
    )
    count = (
        F.when(F.col("n") == order, F.sum("frequency"))
        .otherwise(F.count("*"))
        .alias("count")
    )
    return extended_df.groupBy("language", "n", _ngram_suffix("n")).agg(
        count, F.sum("frequency").alias("frequency")
    )


def _estimate_discounts(ngrams_df: DataFrame) -> DataFrame:
    """Estimate discounts for counts k = 1, 2 and 3+ per language and order. Invalid estimates fall back to k / 2."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = {
        k: k
        - (k + 1) * ratio * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    discounts = [
        F.when((value > 0) & (value < k), value).otherwise(k / 2)
        for k, value in estimates.items()
    ]
    return ngrams_df.groupBy("language", "n").agg(
        F.array(*discounts).alias("discounts")
    )


def _build_model_entries(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Compute n-gram gains and context backoff weights. Each window partition and join key has at most 256 rows."""
    discount_idx = (
        F.when(F.col("frequency") == 1, 0)
        .otherwise(F.least("count", F.lit(3)))
        .cast("int")
    )
    discounts = F.array_prepend("discounts", 1.0)
    window = Window.partitionBy("language", "n", "context")
    total = F.sum("count").over(window)
    probs_df = ngrams_df.join(
        broadcast_if_small(_estimate_discounts(ngrams_df), 40), ["language", "n"]
    ).withColumn("context", F.shiftright("gram", 8))
    probs_df = probs_df.withColumns(
        {
            "own": (F.col("count") - discounts[discount_idx]) / total,
            "backoff": sum(
                discounts[k] * F.count_if(discount_idx == k).over(window)
                for k in range(4)
            )
            / total,
            "uses": F.when(
                F.col("gram") == F.min("gram").over(window),
                F.sum("frequency").over(window),
            ),
        }
    )
    probs_df = materialize(probs_df.drop("count", "discounts"))

    columns = ("language", "n", "is_backoff", "gram", "weight", "frequency")
    contexts_df = probs_df.filter(F.col("uses").isNotNull())
    entry_dfs = [
        contexts_df.select(
            "language", "n", F.lit(True), "context", F.log("backoff"), "uses"
        ).toDF(*columns)
    ]
    level_df = probs_df.filter(F.col("n") == 1).withColumn(
        "lower", F.lit(1 / ALPHABET_SIZE)
    )
    for n in range(1, order + 1):
        backoff_prob = F.col("backoff") * F.col("lower")
        gain = F.log1p(F.col("own") / backoff_prob)
        entry_dfs.append(
            level_df.select(
                "language", "n", F.lit(False), "gram", gain, "frequency"
            ).toDF(*columns)
        )
        lower_df = level_df.select(
            "language",
            F.col("gram").alias("suffix"),
            (F.col("own") + backoff_prob).alias("lower"),
        )
        level_df = probs_df.filter(F.col("n") == n + 1).withColumn(
            "suffix", _ngram_suffix("n - 1")
        )
        level_df = level_df.join(lower_df, ["language", "suffix"])
    return reduce(DataFrame.unionByName, entry_dfs).filter(F.col("weight") != 0)


def _build_model_shards(entries_df: DataFrame, max_broadcast: int) -> DataFrame:
    """Pack entries into sorted shards, marking the top log2 frequency buckets that fit `max_broadcast` as `frequent`."""
    freq_bucket = F.floor(F.log2("frequency"))
    min_broadcast_bucket, n_entries = math.inf, 0
    for bucket, size in sorted(
        entries_df.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        n_entries += size
        if n_entries <= max_broadcast:
            min_broadcast_bucket = bucket

    def pack_shard(shard: pa.Table) -> pa.Table:
        keys = _keys(
            *(
                shard[name].to_numpy()
                for name in ("language", "n", "is_backoff", "gram")
            )
        )
        sort_idx = np.argsort(keys)
        weights = shard["weight"].to_numpy()[sort_idx]
        return pa.table(
            {
                "frequent": shard["frequent"][:1],
                "keys": [keys[sort_idx]],
                "weights": [weights],
            }
        )

    shard_id = F.pmod(
        F.xxhash64("language", "n", "gram"), n_entries // SHARD_ENTRIES + 1
    )
    grouped = entries_df.withColumns(
        {"frequent": freq_bucket >= min_broadcast_bucket, "shard": shard_id}
    ).groupBy("frequent", "shard")
    return grouped.applyInArrow(
        pack_shard, "frequent boolean, keys array<long>, weights array<double>"
    )


def fit_model(
    docs_df: DataFrame, order: int = ORDER, max_broadcast: int = MAX_BROADCAST_ENTRIES
) -> NGramModel:
    """Fit one model per `lang` on the full text of all documents. `max_broadcast` does not affect scores."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}")
    ngrams_df = materialize(
        _add_lower_orders(_count_ngrams(_prepare_texts(docs_df), order), order)
    )
    return NGramModel(
        order,
        materialize(
            _build_model_shards(
                materialize(_build_model_entries(ngrams_df, order)), max_broadcast
            )
        ),
    )


def _merge_frequent_shards(model: NGramModel) -> tuple[np.ndarray, np.ndarray]:
    """Merge the frequent shards, sorted by key. A trailing zero-weight sentinel avoids bounds checks on lookup."""
    shards = model.shards.filter("frequent").toArrow()
    keys = np.concatenate([*shards["keys"].to_numpy(), [np.iinfo(np.int64).max]])
    sort_idx = np.argsort(keys, kind="stable")
    return (
        keys[sort_idx],
        np.concatenate([*shards["weights"].to_numpy(), [0.0]])[sort_idx],
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    language: int,
    order: int,
    keys: np.ndarray,
    weights: np.ndarray,
    rare_filter: np.ndarray,
) -> pa.RecordBatch:
    """For each text, sum the weights of entries found in `keys` and count the other keys that pass `rare_filter`."""
    ngrams, ngrams_per_text = _extract_ngrams(chunk["text"].to_pylist(), order)
    packed = np.sort(
        (ngrams << _ROW_BITS)
        | np.repeat(np.arange(len(chunk), dtype=np.uint64), ngrams_per_text)
    )
    row_idx = (packed & _ROW_MASK).view(np.int64)
    starts = find_run_starts(packed >> _ROW_BITS)
    unique_ngrams = packed[starts] >> _ROW_BITS
    ngram_counts = np.diff(starts, append=len(packed))

    ngram_scores = np.full(len(unique_ngrams), -math.log(ALPHABET_SIZE))
    lookups = []
    for n in range(1, order + 1):
        suffixes, suffix_idx = np.unique(
            unique_ngrams & ((1 << 8 * n) - 1), return_inverse=True
        )
        for is_backoff, entry_ngrams in ((True, suffixes >> 8), (False, suffixes)):
            query_keys = _keys(np.array([language]), n, is_backoff, entry_ngrams)
            positions = np.searchsorted(keys, query_keys)
            found = keys[positions] == query_keys
            ngram_scores += (weights[positions] * found)[suffix_idx]
            needs_lookup = ~found
            needs_lookup[needs_lookup] = might_contain(
                rare_filter, query_keys[needs_lookup]
            )
            lookup_idx = np.flatnonzero(needs_lookup[suffix_idx])
            # N-grams with the same context share a backoff key, so use the index of its first occurrence.
            key_idx = np.repeat(
                np.searchsorted(entry_ngrams, entry_ngrams[suffix_idx[lookup_idx]]),
                ngram_counts[lookup_idx],
            )
            lookup_rows = row_idx[
                concat_ranges(starts[lookup_idx], ngram_counts[lookup_idx])
            ]
            pairs, pair_counts = np.unique(
                (key_idx << _ROW_BITS) | lookup_rows, return_counts=True
            )
            lookups.append(
                (pairs & _ROW_MASK, query_keys[pairs >> _ROW_BITS], pair_counts)
            )

    lookup_rows, *columns = map(np.concatenate, zip(*lookups, strict=True))
    sort_idx = np.argsort(lookup_rows, kind="stable")
    offsets = counts_to_offsets(np.bincount(lookup_rows, minlength=len(chunk)))
    key_counts = pa.StructArray.from_arrays(
        [column[sort_idx] for column in columns], ["keys", "uses"]
    )
    deferred_lookups = pa.ListArray.from_arrays(offsets.astype(np.int32), key_counts)
    partial_scores = np.bincount(
        row_idx, np.repeat(ngram_scores, ngram_counts), len(chunk)
    )
    return pa.record_batch(
        [chunk["doc_id"], partial_scores, deferred_lookups], ["doc_id", "known", "rest"]
    )


def compute_log_probabilities(docs_df: DataFrame, model: NGramModel) -> DataFrame:
    """Return each document's `doc_id` and natural `log_probability`, including the end marker.

    Frequent entries are broadcast and looked up map-side by binary search. Rare keys are counted per document and
    joined to the remaining shards, after a Bloom filter drops nearly all keys that are not in the model. Null text is
    treated as empty. Unseen languages get a uniform distribution over bytes.
    """
    rare_shards_df = model.shards.filter(~F.col("frequent"))
    order = model.order
    rare_filter = build_bloom_filter(
        rare_shards_df.select(F.explode("keys").alias("key"))
    )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (*_merge_frequent_shards(model), rare_filter)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, chunk in _split_by_language(batches):
            yield _score_chunk(chunk, language, order, *broadcast_model.value)

    partial_df = materialize(
        map_batches(_prepare_texts(docs_df), score_partition, _PARTIAL_SCORES_SCHEMA)
    )
    entries_df = rare_shards_df.select(F.inline(F.arrays_zip("keys", "weights")))
    matched_df = partial_df.select("doc_id", F.inline("rest")).join(entries_df, "keys")
    rare_scores_df = matched_df.groupBy("doc_id").agg(
        F.sum(F.col("uses") * F.col("weights")).alias("rare")
    )
    joined_df = partial_df.join(rare_scores_df, "doc_id", "left")
    return joined_df.select(
        "doc_id",
        (F.col("known") + F.coalesce("rare", F.lit(0.0))).alias("log_probability"),
    )
