import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from haulcast.llm import queries
from haulcast.llm.kneser_ney import BEGIN, END, fit_model, compute_log_probabilities
from haulcast.llm.quality import evaluate_quality
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    distinct,
    create_docs_df,
    make_docs,
    generate_text,
    split_words,
)


class ReferenceKneserNey:
    """Recursive reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        self.frequency = Counter(
            ngram[pos:] for ngram in counts[order].elements() for pos in range(order)
        )
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.seen = {
            n: Counter(ngram_counts.values()) for n, ngram_counts in counts.items()
        }
        self.followers = defaultdict(dict)
        for ngram_counts in counts.values():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def grams(self, text: str | None) -> list[bytes]:
        padded = BEGIN * (self.order - 1) + (text or "").encode() + END
        return [
            padded[pos : pos + self.order]
            for pos in range(len(padded) - self.order + 1)
        ]

    def discount(self, ngram: bytes, count: int) -> float:
        k = min(count, 3)
        count_of_counts = self.seen[len(ngram)]
        if self.frequency[ngram] <= 1:
            return count
        if not (count_of_counts[k] and count_of_counts[1] + count_of_counts[2]):
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_of_counts[1]
            / (count_of_counts[1] + 2 * count_of_counts[2])
            * count_of_counts[k + 1]
            / count_of_counts[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(
            self.discount(ngram[:-1] + bytes([byte]), count)
            for byte, count in counts.items()
        )
        return (
            ngram_count
            - self.discount(ngram, ngram_count)
            + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text: str | None) -> float:
        return sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(
    "order, max_broadcast", [(5, 10**6), (3, 150)], ids=["broadcast", "sharded"]
)
def test_log_probabilities_match_reference(spark, order, max_broadcast):
    texts = {
        "en": [generate_text(80, i) for i in range(6)],
        None: ["añb añc", "añb", ""],
        "fr": [],
    }
    corpus = [
        Doc(hash((lang, text)), text, lang) for lang in texts for text in texts[lang]
    ]
    model = fit_model(create_docs_df(spark, corpus), order, max_broadcast)
    shards = model.shards.collect()
    assert all(shard.keys == sorted(set(shard.keys)) for shard in shards)
    assert (
        0 < sum(len(shard.keys) for shard in shards if shard.frequent) <= max_broadcast
    )
    assert all(shard.frequent for shard in shards) == (max_broadcast > 150)

    unseen = [
        Doc(1, generate_text(30, "new") + " Qz!"),
        Doc(2, "añb x", None),
        Doc(3, "mot", "fr"),
        Doc(4, None),
    ]
    reference_models = {
        lang: ReferenceKneserNey(lang_texts, order)
        for lang, lang_texts in texts.items()
    }
    expected = {
        doc.doc_id: reference_models[doc.lang].log_probability(doc.text)
        for doc in corpus + unseen
    }
    assert dict(
        rows_of(
            compute_log_probabilities(create_docs_df(spark, corpus + unseen), model)
        )
    ) == pytest.approx(expected, rel=1e-9)
    context = b"o ka"[1 - order :]
    assert sum(
        reference_models["en"].probability(context + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)


def test_rare_ngram_lookups_are_deduplicated_and_skip_most_missing_keys(spark, written):
    texts = [generate_text(80, i) for i in range(6)]
    model = fit_model(create_docs_df(spark, make_docs(texts)), 3, max_broadcast=0)
    docs = [Doc(1, " ".join([texts[0]] * 40)), Doc(2, texts[0], "never seen")]
    scores = dict(
        rows_of(compute_log_probabilities(create_docs_df(spark, docs), model))
    )
    expected = [
        ReferenceKneserNey(lang_texts, 3).log_probability(doc.text)
        for lang_texts, doc in zip((texts, []), docs, strict=True)
    ]
    assert [scores[1], scores[2]] == pytest.approx(expected, rel=1e-9)
    lookup_keys = {
        doc_id: [lookup["keys"] for lookup in lookups]
        for doc_id, lookups in rows_of(written[-1], "doc_id", "rest")
    }
    assert len(lookup_keys[1]) == len(set(lookup_keys[1])) > 20 * len(lookup_keys[2])


def measures(text: str | None) -> tuple:
    words = split_words(text)
    windows = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated = {
        pos + offset
        for pos, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_rules_at_thresholds_and_on_edge_case_docs(spark):
    def make_text_with_repeat(n_words: int) -> str:
        return (
            "a b c d e " + " ".join(f"w{i}" for i in range(n_words - 10)) + " a b c d e"
        )

    boundary_texts = [
        generate_text(9, 1),
        generate_text(10, 1),
        make_text_with_repeat(50),
        make_text_with_repeat(49),
        "a\n \na\n \na \n<b> #\na",
        "a " * 6,
    ]
    docs = make_docs(boundary_texts) + EDGE_CASE_DOCS
    verdicts_df = evaluate_quality(create_docs_df(spark, docs))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    actual = rows_of(verdicts_df, "doc_id", *columns)
    assert [row[:-1] for row in actual] == [
        (doc.doc_id, *measures(doc.text)) for doc in distinct(docs)
    ]
    assert [row[-2] for row in actual[1:5]] == [True, False, False, True]
    assert all(
        kept is not None and not (failed and kept) for *_, failed, kept in actual
    )


def test_perplexity_bounds_are_two_sided_and_per_language(spark):
    rng = random.Random(1)

    def generate_noise() -> str:
        return " ".join("".join(rng.choices("bcdfghjqwxyz", k=9)) for _ in range(200))

    common_words = ["ka", "to", "mi", "ra", "lu", "do", "pe", "ni"]
    clean_docs = [Doc(i, generate_text(200, i)) for i in range(60)] + [
        Doc(100 + i, generate_noise(), "xx") for i in range(20)
    ]
    duplicates = [Doc(200 + i, generate_text(200, 0)) for i in range(3)]
    atypical_docs = [
        Doc(300, generate_noise()),
        Doc(301, " ".join(rng.choices(common_words, k=600))),
        Doc(302, generate_text(50, "short")),
    ]
    verdicts = (
        evaluate_quality(create_docs_df(spark, clean_docs + duplicates + atypical_docs))
        .toPandas()
        .set_index("doc_id")
    )
    assert not verdicts.base_failed.any() and sorted(
        verdicts.index[~verdicts.kept]
    ) == [300, 301]
    assert (
        verdicts.log_perplexity[300] > verdicts.upper[300]
        and verdicts.log_perplexity[301] < verdicts.lower[301]
    )
    for _, group in verdicts.groupby("lang"):
        q1, median, q3 = group.log_perplexity.quantile([0.25, 0.5, 0.75])
        length_factor = np.sqrt(
            (group.word_chars.median() + 1) / (group.word_chars + 1)
        ).clip(lower=1)
        margin = 3.5 * max(q3 - q1, 0.05 * median) * length_factor
        np.testing.assert_allclose(
            [group.lower, group.upper], [median - margin, median + margin], rtol=0.01
        )


def test_verdicts_agree_with_held_out_labels(spark, small):
    verdicts = (
        queries.quality_verdicts(spark, small)
        .toPandas()
        .merge(pd.read_parquet(f"{small}/labels.parquet"))
    )
    keep_rate = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rate[1] > 0.99
        and keep_rate[0] < 0.25
        and np.isfinite(verdicts.log_perplexity).all()
    )


def test_empty_input_returns_no_verdicts(spark):
    assert rows_of(evaluate_quality(create_docs_df(spark, [])), "doc_id", "kept") == []
