"""Quality filters for documents that are too short, too repetitive, or perplexity outliers for their language.

Perplexity is normalized per word: the negative log probability of a text's bytes is divided by its word count plus
one for the end of the text. Punctuation-only words are not counted, so separators and markup increase the numerator
but not the denominator.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.corpus import deduplicate_documents, prepare_arrow_input
from haulcast.llm.frames import map_batches, broadcast_if_small
from haulcast.llm.kneser_ney import NGramModel, fit_model, compute_log_probabilities
from haulcast.llm.words import (
    Words,
    chunks,
    interval_mask,
    counts_to_offsets,
    hash_pairs,
    reduce_sliding_windows,
)
from haulcast.operators.skew import null_safe_join
from haulcast.session import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_proper_words",
)
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class PerplexityBand:
    """Allowed range of log perplexity `below` and `above` the language median, in multiples of the spread.

    The spread is the interquartile range, so the defaults match Tukey's outer fences. It is at least `min_spread`
    times the median, so that many tied scores cannot collapse the band. A text shorter than its language's median
    length is a noisier sample, so its band widens with the square root of the length ratio.
    """

    below: float = 3.5
    above: float = 3.5
    min_spread: float = 0.05


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by windows that occur more than once in that text."""
    starts, text_indices = words.windows(REPEAT_WINDOW)
    keys = hash_pairs(
        text_indices.view(np.uint64),
        reduce_sliding_windows(words.hashes(), REPEAT_WINDOW)[starts],
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = starts[counts[inverse] > 1]
    return np.diff(
        counts_to_offsets(
            interval_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, words.bounds[-1]
            )
        )[words.bounds]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's `lang` and the following counts, all 0 for a null or empty text.

    - `n_words`: all words.
    - `word_chars`: code points in words.
    - `n_symbols`: characters listed in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in five-word windows that occur more than once.
    - `n_proper_words`: words that are not entirely ASCII punctuation.
    """

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts = chunk["text"].to_pylist()
            words = Words(texts)
            metrics = (
                words.counts,
                [len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in texts],
                [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
                [_count_duplicate_lines(text) for text in texts],
                _count_repeated_words(words),
                Words([text.translate(None, _PUNCTUATION) for text in texts]).counts,
            )
            yield pa.record_batch(
                [chunk["doc_id"], chunk["lang"], *metrics],
                ["doc_id", "lang", *_METRIC_COLUMNS],
            )

    texts = prepare_arrow_input(
        deduplicate_documents(docs, "lang"), "doc_id", F.col("lang").cast("string")
    )
    return map_batches(
        texts,
        compute_batch_metrics,
        "doc_id long, lang string, "
        + ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
    )


def evaluate_quality(
    docs: DataFrame,
    model: NGramModel | None = None,
    band: PerplexityBand = PerplexityBand(),
) -> DataFrame:
    """Evaluate each document against the base rules and its language's perplexity band.

    Returns the columns of `compute_text_metrics`, plus `base_failed`, `kept`, and `log_perplexity` with its `lower`
    and `upper` bounds.

    A document fails the base rules if it has fewer than ten words (including null and empty texts) or if more than
    20% of its words are in repeated windows. It is kept if it passes these rules and its perplexity is within the
    bounds, inclusive. Low outliers are filler and templates, including any text whose duplicates make up several
    percent of its language. High outliers are noise, markup and other languages.

    The bounds are computed from all documents in the language that pass the base rules, and are null if there are
    none. If no `model` is given, one is fitted on `docs`.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = compute_text_metrics(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    scored = metrics.join(
        compute_log_probabilities(docs, model or fit_model(docs)), "doc_id"
    )
    log_perplexity = -F.col("log_probability") / (F.col("n_proper_words") + 1)
    scored = materialize(scored.withColumn("log_perplexity", log_perplexity))

    # Rounded logarithms have low cardinality, so these percentiles merge small histograms even for large languages.
    log_length = F.log1p("word_chars")
    quartiles = F.percentile(
        F.exp(F.round(F.log("log_perplexity"), 3)), [0.25, 0.5, 0.75]
    )
    lang_stats = scored.filter(~F.col("base_failed")).groupBy("lang")
    lang_stats = lang_stats.agg(
        quartiles[1].alias("median"),
        F.greatest(quartiles[2] - quartiles[0], band.min_spread * quartiles[1]).alias(
            "spread"
        ),
        F.percentile(F.round(log_length, 2), 0.5).alias("usual_length"),
    )

    spread = F.col("spread") * F.exp(
        F.greatest(F.col("usual_length") - log_length, F.lit(0.0)) / 2
    )
    lower = F.col("median") - band.below * spread
    upper = F.col("median") + band.above * spread
    return null_safe_join(
        scored,
        broadcast_if_small(lang_stats, F.coalesce(F.octet_length("lang"), F.lit(0))),
        ["lang"],
        "left",
    ).select(
        *metrics.columns,
        (~F.col("base_failed") & F.col("log_perplexity").between(lower, upper)).alias(
            "kept"
        ),
        "log_perplexity",
        lower.alias("lower"),
        upper.alias("upper"),
    )
