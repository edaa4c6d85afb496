"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

1. Use fingerprints to find duplicate sliding *windows* of words and the first document containing each (its *owner*).
2. Merge adjacent windows into passages and extract their text from the owners.
3. Hash-partition the corpus into small shards. Each shard compiles its documents' candidate passages into an
   automaton and scans the documents with it. Only exact automaton matches are removed.

Shuffling one fingerprint per word would cost more than shuffling the corpus itself, so step 1 works on *segments*:
consecutive windows with the same *anchor*, the minimum hash of a window's n-grams (winnowing, Schleimer et al., 2003).
Identical windows have the same anchor, so individual windows only need comparing where distinct segments share an
anchor, and no duplicate is missed.
"""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.llm.corpus import deduplicate_documents, prepare_arrow_input
from haulcast.llm.frames import join_decisions, map_batches, broadcast_if_small
from haulcast.llm.words import (
    MIN_ROW_BYTES,
    Words,
    chunks,
    interval_mask,
    concat_ranges,
    hash_runs,
    find_run_starts,
    reduce_sliding_windows,
)
from haulcast.session import materialize

WINDOW_WORDS = 50
SHARD_BYTES = 1 << 20
# An automaton uses about 70 bytes of memory per character of passage text.
AUTOMATON_BYTES = 1 << 19
# Passages are split at the first segment boundary once the window offset in the owner reaches a multiple of this.
# A segment has at most `width` windows, so the two limits together bound a passage's length.
PASSAGE_WINDOWS = 512

_SEGMENT_SCHEMA = "doc_id long, start int, n_windows int, anchor long, fingerprint long"
_MATCH_KEYS = ["anchor", "fingerprint"]
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, stop: int>>, text binary"


def _window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and hash of the window starting at each word, including windows that cross text boundaries."""
    hashes = words.hashes()
    ngram_size = max(width // 3, 1)
    return reduce_sliding_windows(
        reduce_sliding_windows(hashes, ngram_size), width - ngram_size + 1, np.minimum
    ), reduce_sliding_windows(hashes, width)


def _build_segment_batch(
    doc_ids: pa.Array, starts, n_windows, anchors, fingerprints
) -> pa.RecordBatch:
    columns = [
        starts.astype(np.int32),
        n_windows.astype(np.int32),
        anchors.view(np.int64),
        fingerprints.view(np.int64),
    ]
    return pa.record_batch(
        [doc_ids, *columns], ["doc_id", "start", "n_windows", *_MATCH_KEYS]
    )


def _split_into_segments(texts: DataFrame, width: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk["text"].to_pylist())
            starts, rows = words.windows(width)
            anchors, hashes = (
                values[starts] for values in _window_hashes(words, width)
            )
            # In a periodic text all windows have the same anchor, so segment length is also capped.
            offsets_in_run = concat_ranges(
                0, np.diff(find_run_starts(rows, anchors), append=len(starts))
            )
            segment_starts = np.flatnonzero(offsets_in_run % width == 0)
            rows = rows[segment_starts]
            sizes = np.diff(segment_starts, append=len(starts))
            starts = starts[segment_starts] - words.bounds[rows]
            yield _build_segment_batch(
                chunk["doc_id"].take(rows),
                starts,
                sizes,
                anchors[segment_starts],
                hash_runs(hashes, sizes),
            )

    return map_batches(texts, segment_batches, _SEGMENT_SCHEMA)


def _with_ranges(texts: DataFrame, window_ranges: DataFrame) -> DataFrame:
    """Return the texts referenced by `window_ranges`, each with its ranges collected in a `ranges` array."""
    ranges_by_doc = window_ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n_windows")).alias("ranges")
    )
    return join_decisions(texts, ranges_by_doc, extra_bytes=32 * F.size("ranges"))


def _explode_windows(texts: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """Explode the given segments into single-window segments."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, ranges = Words(chunk["text"].to_pylist()), chunk["ranges"]
            segment_starts, sizes = (
                field.to_numpy() for field in ranges.flatten().flatten()
            )
            rows = np.repeat(
                np.repeat(np.arange(len(chunk)), ranges.value_lengths()), sizes
            )
            starts = concat_ranges(segment_starts, sizes)
            anchors, hashes = (
                values[words.bounds[rows] + starts]
                for values in _window_hashes(words, width)
            )
            yield _build_segment_batch(
                chunk["doc_id"].take(rows),
                starts,
                np.ones_like(starts),
                anchors,
                hashes,
            )

    return map_batches(_with_ranges(texts, segments), explode_batches, _SEGMENT_SCHEMA)


def _find_first_occurrences(segments: DataFrame) -> DataFrame:
    """Return the `first` occurrence of each distinct segment and whether it `recurs` in another document."""
    first = F.min(F.struct("doc_id", "start", "n_windows"))
    return segments.groupBy(*_MATCH_KEYS).agg(
        first.alias("first"), (F.max("doc_id") > first["doc_id"]).alias("recurs")
    )


def _find_duplicate_segments(
    segments: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Match each segment repeated in a later document (`borrower`) to the window range of its first occurrence."""
    recurring = materialize(
        first_occurrences.where("recurs").select(*_MATCH_KEYS, "first.*")
    )
    occurrences = segments.select(
        *_MATCH_KEYS, F.col("doc_id").alias("borrower"), F.col("start").alias("at")
    )
    duplicates = occurrences.join(recurring, _MATCH_KEYS).where(
        F.col("borrower") > F.col("doc_id")
    )
    return duplicates.select(
        "borrower",
        "doc_id",
        "start",
        "n_windows",
        (F.col("at") - F.col("start")).alias("shift"),
    )


def _find_repeated_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return the passages each later document (`borrower`) repeats, as `start` and `n_windows` in owner `doc_id`."""
    segments = materialize(_split_into_segments(texts, width))
    shared_anchors = (
        segments.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    segments = materialize(segments.join(broadcast_if_small(shared_anchors), "anchor"))
    first_occurrences = materialize(_find_first_occurrences(segments))

    has_multiple_owners = F.min("first.doc_id") < F.max("first.doc_id")
    ambiguous_anchors = (
        first_occurrences.groupBy("anchor")
        .agg(has_multiple_owners.alias("contested"))
        .where("contested")
        .select("anchor")
    )
    # Explode every occurrence in the owner, since a passage merged around the first may not match at the others.
    owner_keys = first_occurrences.join(
        broadcast_if_small(ambiguous_anchors), "anchor"
    ).select(*_MATCH_KEYS, "first.doc_id")
    windows = materialize(
        _explode_windows(
            texts,
            segments.join(broadcast_if_small(owner_keys), [*_MATCH_KEYS, "doc_id"]),
            width,
        )
    )
    duplicates = _find_duplicate_segments(segments, first_occurrences).unionByName(
        _find_duplicate_segments(windows, _find_first_occurrences(windows))
    )

    # Gaps and islands: within one alignment of two documents, adjacent ranges have the same total gap before them.
    alignment_keys = ["borrower", "doc_id", "shift"]
    cumulative_window = (
        Window.partitionBy(*alignment_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_gap = (
        F.col("start") + F.col("n_windows") - F.sum("n_windows").over(cumulative_window)
    )
    runs = duplicates.withColumn("run", total_gap).groupBy(
        *alignment_keys, "run", F.floor(F.col("start") / PASSAGE_WINDOWS)
    )
    merged = runs.agg(
        F.min("start").alias("start"), F.sum("n_windows").cast("int").alias("n_windows")
    )
    return merged.select("borrower", "doc_id", "start", "n_windows")


def _join_space_padded(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that matches start and end on word boundaries."""
    return b" ".join([b"", *words, b""])


def _extract_passage_texts(
    texts: DataFrame, passages: DataFrame, width: int
) -> DataFrame:
    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 1 << 16):
            words, ranges = [text.split() for text in chunk["text"].to_pylist()], chunk[
                "ranges"
            ]
            rows, (starts, sizes) = (
                np.repeat(np.arange(len(chunk)), ranges.value_lengths()),
                ranges.flatten().flatten(),
            )
            locations = zip(rows, starts.to_pylist(), sizes.to_pylist(), strict=True)
            passage_texts = [
                _join_space_padded(words[row][start : start + size + width - 1])
                for row, start, size in locations
            ]
            names = ["doc_id", "start", "n_windows", "text"]
            yield pa.record_batch(
                [chunk["doc_id"].take(rows), starts, sizes, passage_texts], names
            )

    return map_batches(
        _with_ranges(texts, passages),
        extract_from_batches,
        "doc_id long, start int, n_windows int, text binary",
    )


def _find_passage_matches(
    docs: list[dict], passages: pa.Table
) -> dict[int, list[tuple[int, int]]]:
    """Find each document's matches against passages owned by earlier documents.

    A match is given as the offsets of its leading and trailing space in the document's space-padded text.
    """
    matches_by_doc = defaultdict(list)
    for chunk in chunks(passages.combine_chunks().to_batches(), AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton()
        for passage in sorted(chunk.to_pylist(), key=lambda passage: -passage["owner"]):
            automaton.add_word(
                passage["text"].decode("latin-1"),
                (passage["owner"], len(passage["text"]) - 1),
            )
        automaton.make_automaton()
        for doc in docs:
            for end, (owner, length) in automaton.iter(doc["spaced"].decode("latin-1")):
                if owner < doc["doc_id"]:
                    matches_by_doc[doc["doc_id"]].append((end - length, end))
    return matches_by_doc


def _remove_matches(doc: dict, matches: list[tuple[int, int]]) -> dict:
    """Build the result row, removing matched words and their trailing whitespace. All other bytes are preserved."""
    n_words = doc["spaced"].count(b" ") - 1
    if not matches:
        return doc | {"n_words": n_words, "n_removed": 0, "spans": []}
    space_offsets = np.flatnonzero(np.frombuffer(doc["spaced"], np.uint8) == 0x20)
    removed_mask = interval_mask(*np.searchsorted(space_offsets, matches).T, n_words)
    span_bounds = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
    text = doc["text"]
    slice_bounds = [
        0,
        *np.append(Words([text]).starts - 1, len(text))[span_bounds],
        len(text),
    ]
    return doc | {
        "n_words": n_words,
        "n_removed": removed_mask.sum(),
        "spans": [
            {"start": start, "stop": stop}
            for start, stop in span_bounds.reshape(-1, 2).tolist()
        ],
        "text": b"".join(
            text[start:stop]
            for start, stop in zip(slice_bounds[0::2], slice_bounds[1::2], strict=True)
        ),
    }


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of `width` consecutive words that also occurs in a document with a smaller `doc_id`.

    Returns one row per document with `n_words`, `n_removed`, the removed `spans` as half-open ranges of word indices,
    and the remaining `text`. All windows are evaluated against the original input. Repeats within one document are
    kept, as are null, empty and short texts. Runtime is linear in text length, even for a text that repeats a single
    phrase throughout. `shard_bytes` controls task size and has no effect on the result.
    """
    docs = deduplicate_documents(docs)
    texts = prepare_arrow_input(docs, "doc_id")
    total_bytes = (
        docs.agg(
            F.sum(F.greatest(F.octet_length("text"), F.lit(MIN_ROW_BYTES)))
        ).first()[0]
        or 0
    )
    n_shards = max(
        total_bytes // shard_bytes,
        8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    passage_keys = ["doc_id", "start", "n_windows"]
    candidates = _find_repeated_passages(texts, width).select(
        F.pmod(F.xxhash64("borrower"), n_shards).alias("shard"), *passage_keys
    )
    candidates = materialize(candidates.distinct())
    passages = candidates.join(
        _extract_passage_texts(
            texts, candidates.select(*passage_keys).distinct(), width
        ),
        passage_keys,
    )
    passages = passages.select("shard", F.col("doc_id").alias("owner"), "text")
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def deduplicate_shard(shard_docs: pa.Table, shard_passages: pa.Table) -> pa.Table:
        rows = [
            doc | {"spaced": _join_space_padded((doc["text"] or b"").split())}
            for doc in shard_docs.to_pylist()
        ]
        matches_by_doc = _find_passage_matches(rows, shard_passages)
        return pa.Table.from_pylist(
            [_remove_matches(doc, matches_by_doc[doc["doc_id"]]) for doc in rows],
            schema,
        )

    sharded = docs.select(
        F.pmod(F.xxhash64("doc_id"), n_shards).alias("shard"),
        "doc_id",
        F.col("text").cast("binary"),
    )
    deduplicated = (
        sharded.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(deduplicate_shard, _RESULT_SCHEMA)
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))
