"""Span-level language identification.

1. Restrict each word's *candidates* to the languages that use its script.
2. Score the word for each candidate with naive Bayes over character n-grams.
3. Use Viterbi decoding to find the highest-scoring label sequence, with a penalty for each language switch.

A word is defined as a run of letters in one script, so texts without spaces need no segmenter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.corpus import deduplicate_documents, prepare_arrow_input
from haulcast.llm.frames import map_batches
from haulcast.llm.scripts import N_SCRIPTS, ScriptWords, character_table
from haulcast.llm.words import chunks, counts_to_offsets, hash_pairs

UNDETERMINED = "und"
ORDER = 4
# Cap on one word's evidence against a language, in nats, so a single name or loanword cannot trigger a switch.
MAX_EVIDENCE = 6.0
SWITCH_PENALTY = 12.0
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01

# N-grams are hashed into buckets. These limits keep a model within 32 MB regardless of the training data.
MAX_BUCKETS = 1 << 18
MAX_WEIGHTS = 1 << 23
MAX_LANGUAGES = 4096

# Smoothing weight for interpolating each language with the mean distribution across languages, so that low-resource
# languages get no advantage on unseen n-grams.
_SHARED = 0.01
_BATCH_BYTES = 2 << 20
_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start: int, stop: int, lang: string>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A naive Bayes language classifier, with `languages` sorted by descending training data size.

    Both matrices have one column per language: `weights` holds the log probability of each n-gram bucket, and `writes`
    flags the scripts that the language uses.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: ScriptWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate language indices across all words, and each distinct word's score per candidate.

        A word's best candidate scores 0 and its non-candidates score -inf. A word in a script that no language uses
        scores 0 for every language.
        """
        is_known = self.writes.any(axis=1)
        allowed = self.writes | ~is_known[:, None]
        candidates = np.flatnonzero(allowed[np.unique(words.scripts)].any(axis=0))
        weights = np.ascontiguousarray(self.weights[:, candidates])
        letter_scores = sum(
            weights.take(buckets, axis=0)
            for buckets in _ngram_buckets(words, len(weights))
        )
        scores = np.add.reduceat(
            letter_scores, counts_to_offsets(words.sizes + 1)[:-1]
        ) * (is_known[words.scripts, None] / ORDER)
        is_candidate = allowed[:, candidates][words.scripts]
        scores -= scores.max(axis=1, where=is_candidate, initial=-np.inf, keepdims=True)
        return candidates, np.where(
            is_candidate, np.maximum(scores, -MAX_EVIDENCE), -np.inf
        )


def _ngram_buckets(words: ScriptWords, n_buckets: int) -> Iterator[np.ndarray]:
    """For each order, yield hash buckets for the n-grams ending at each distinct word's letters and end marker."""
    letters = np.insert(words.letters, np.cumsum(words.sizes), 0).astype(np.uint64)
    hashes = np.zeros_like(letters)
    word_starts = counts_to_offsets(words.sizes + 1)[:-1]
    for order in range(ORDER):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[word_starts] = order
        hashes = hash_pairs(prefix_hashes, letters + 1)
        yield ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _count_features(
    texts: list[bytes], char_table: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return a feature vector of n-gram counts per bucket followed by letter counts per script."""
    words = ScriptWords(texts, char_table)
    word_counts = np.bincount(words.spelling)
    ngram_weights = np.repeat(word_counts, words.sizes + 1)
    ngram_counts = sum(
        np.bincount(buckets, ngram_weights, n_buckets)
        for buckets in _ngram_buckets(words, n_buckets)
    )
    return np.append(
        ngram_counts, np.bincount(words.scripts, word_counts * words.sizes, N_SCRIPTS)
    ).astype(np.int64)


def fit_languages(docs_df: DataFrame) -> LanguageModel:
    """Fit a classifier on the full `text` of documents with a non-null `lang`. Languages with no letters are dropped."""
    labelled_df = (
        deduplicate_documents(docs_df, "lang")
        .withColumn("lang", F.col("lang").cast("string"))
        .dropna(subset="lang")
    )
    languages = sorted(
        lang
        for (lang,) in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
    n_buckets = min(MAX_BUCKETS, MAX_WEIGHTS // max(len(languages), 1))
    char_table = docs_df.sparkSession.sparkContext.broadcast(character_table())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), n_buckets + N_SCRIPTS), np.int64)
        for chunk in chunks(batches, _BATCH_BYTES):
            lang_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            for lang_id in np.unique(lang_ids):
                totals[lang_id] += _count_features(
                    chunk["text"].filter(lang_ids == lang_id).to_pylist(),
                    char_table.value,
                    n_buckets,
                )
        flat_idx = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_idx, "count": totals.ravel()[flat_idx]})

    counts_df = (
        map_batches(
            prepare_arrow_input(labelled_df, "lang"),
            count_partition,
            "cell long, count long",
        )
        .groupBy("cell")
        .sum("count")
    )
    flat_idx, sums = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.zeros((len(languages), n_buckets + N_SCRIPTS))
    counts.ravel()[flat_idx] = sums
    lang_totals = counts.sum(axis=1)
    ranked_ids = np.argsort(-lang_totals, kind="stable")[
        : np.count_nonzero(lang_totals)
    ]
    ngram_probs, script_shares = (
        block / block.sum(axis=0)
        for block in np.split(counts[ranked_ids].T, [n_buckets])
    )
    background_probs = (
        ngram_probs.sum(axis=1, keepdims=True) + _SHARED / n_buckets
    ) / (len(ranked_ids) + _SHARED)
    weights = np.log((1 - _SHARED) * ngram_probs + _SHARED * background_probs).astype(
        np.float32, order="C"
    )
    return LanguageModel(
        tuple(languages[lang_id] for lang_id in ranked_ids),
        weights,
        script_shares >= MIN_SCRIPT_SHARE,
    )


def viterbi_spans(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, ...]:
    """Return the first word index and the label of each span on every text's Viterbi path.

    The scores for word `i` are `scores[word_ids[i]]`. Decoding is vectorized across texts, one word per step. The
    switch penalty is constant, so a path only switches from the best label, and backtracking needs just that label and
    its span start for each word. Ties prefer the path's current label, then the lowest label index.
    """
    counts = np.diff(offsets)
    longest_first = np.argsort(-counts, kind="stable")
    text_starts = offsets[longest_first]
    row_idx = np.arange(len(counts))
    path_scores = np.zeros((len(counts), scores.shape[1]))
    last_switch, (best_labels, best_starts) = np.zeros(
        path_scores.shape, np.int32
    ), np.empty((2, len(word_ids)), np.int32)
    for step, n_active in enumerate(
        np.searchsorted(-counts[longest_first], -np.arange(counts.max())).tolist()
    ):
        positions = text_starts[:n_active] + step
        active_scores = path_scores[:n_active]
        active_starts = last_switch[:n_active]
        active_starts[active_scores < -penalty] = step
        np.maximum(active_scores, -penalty, out=active_scores)
        active_scores += scores.take(word_ids[positions], axis=0)
        best_idx = row_idx[:n_active], active_scores.argmax(axis=1)
        active_scores -= active_scores[best_idx][:, None]
        best_labels[positions], best_starts[positions] = (
            best_idx[1],
            active_starts[best_idx],
        )

    span_starts, labels = [], []
    text_starts = offsets[:-1][counts > 0]
    span_ends = offsets[1:][counts > 0] - 1
    while len(span_ends):
        span_starts.append(text_starts + best_starts[span_ends])
        labels.append(best_labels[span_ends])
        has_more = span_starts[-1] > text_starts
        text_starts = text_starts[has_more]
        span_ends = span_starts[-1][has_more] - 1
    sort_idx = np.argsort(np.concatenate(span_starts))
    return np.concatenate(span_starts)[sort_idx], np.concatenate(labels)[sort_idx]


def _predict_batch(
    words: ScriptWords, model: LanguageModel, penalty: float
) -> list[pa.Array]:
    """Return the `lang_pred`, `score` and `spans` arrays for a batch of texts."""
    n_texts = len(words.bounds) - 1
    span_starts = labels = candidates = np.empty(0, np.int64)
    if model.languages and len(words.spelling):
        candidates, scores = model.word_scores(words)
        span_starts, labels = viterbi_spans(
            scores, words.spelling, words.bounds, penalty
        )
    languages = pa.array(
        [*(model.languages[lang_id] for lang_id in candidates), UNDETERMINED]
    )
    predictions = np.full(n_texts, len(candidates))
    confidences = np.zeros(n_texts)
    if len(span_starts):
        text_idx = words.text_no[span_starts]
        letter_counts = np.add.reduceat(words.lengths, span_starts)
        votes = np.zeros((n_texts, len(candidates)), np.int64)
        np.add.at(votes, (text_idx, labels), letter_counts)
        predictions[text_idx] = votes.argmax(axis=1)[text_idx]
        span_scores = np.column_stack(
            [
                np.add.reduceat(column[words.spelling], span_starts)
                for column in scores.T
            ]
        )
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        posteriors = likelihoods[
            np.arange(len(span_starts)), predictions[text_idx]
        ] / likelihoods.sum(axis=1)
        confidences = np.bincount(
            text_idx, letter_counts * posteriors, n_texts
        ) / np.maximum(votes.sum(axis=1), 1)

    span_ends = np.append(span_starts, len(words.spelling))[1:] - 1
    char_offsets = (
        positions.astype(np.int32)
        for positions in (
            words.starts[span_starts],
            (words.starts + words.lengths)[span_ends],
        )
    )
    spans = pa.StructArray.from_arrays(
        [*char_offsets, languages.take(labels)], ["start", "stop", "lang"]
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.bounds).astype(np.int32), spans
    )
    return [languages.take(predictions), pa.array(confidences), spans_by_text]


def label_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict each document's language `spans`, dominant language `lang_pred` and `score` from its text alone.

    A span runs from the `start` of its first word to the `stop` of its last, as zero-based code point offsets.
    `lang_pred` is the language whose spans contain the most letters, with ties going to the one with the most training
    data. `score` is the expected fraction of letters in that language, so both uncertainty and mixed-language text
    lower it.

    Text that is null or has no letters is labelled `und`, with a score of 0 and no spans. The same applies to all text
    if the model has no languages.
    """
    sc = docs_df.sparkSession.sparkContext
    broadcast_model = sc.broadcast(
        (character_table(), model.languages, model.weights, model.writes)
    )
    # Memory for a chunk's scores grows with the number of languages, so scale the chunk size down to match.
    chunk_bytes = _BATCH_BYTES * 8 // max(len(model.languages), 8)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_table, *model_params = broadcast_model.value
        for chunk in chunks(batches, chunk_bytes):
            predictions = _predict_batch(
                ScriptWords(chunk["text"].to_pylist(), char_table),
                LanguageModel(*model_params),
                switch_penalty,
            )
            yield pa.record_batch(
                [chunk["doc_id"], *predictions],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return map_batches(
        prepare_arrow_input(deduplicate_documents(docs_df), "doc_id"),
        predict_partition,
        _RESULT_SCHEMA,
    )
