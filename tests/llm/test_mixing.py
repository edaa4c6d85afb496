import random
from collections import Counter

import pytest

from haulcast.llm import queries
from haulcast.llm.mixing import MixConfig, apportion_blocks, mix_sources
from haulcast.session import create_local_df
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    distinct,
    create_docs_df,
    generate_text,
    count_text_shuffles,
    split_words,
)
from tests.plan_shapes import plan_operators


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap targets and redistribute the excess until no target exceeds three times its source size."""
    targets, uncapped_weights = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in over_cap
        }


@pytest.mark.parametrize(
    "targets, n_blocks",
    [
        ([53.0, 24.0, 23.0], 7),
        ([1.0] * 6, 9),
        ([1000.0, *(random.Random(seed).uniform(0.1, 4) for seed in range(80))], 300),
    ],
    ids=["textbook", "ties", "one large source"],
)
def test_quotas_match_sequential_sainte_lague_apportionment(spark, targets, n_blocks):
    allocated = [0] * len(targets)
    expected = Counter()
    for shard in range(4):
        for _ in range(n_blocks * (shard + 1) // 4 - n_blocks * shard // 4):
            winner = max(
                range(len(targets)), key=lambda i: targets[i] / (2 * allocated[i] + 1)
            )
            allocated[winner] += 1
            expected[winner, shard] += 1
    quotas_df = apportion_blocks(
        create_local_df(spark, enumerate(targets), "source_no int, target double"),
        n_blocks,
        4,
    )
    assert (
        Counter(
            {
                (source_no, shard): quota
                for source_no, shard, _, quota in rows_of(quotas_df)
            }
        )
        == expected
    )


def test_targets_are_capped_and_redistributed_with_edge_case_docs(spark):
    docs = [
        Doc(i, generate_text(i % 50, i), source=["Z", "a", "é", "web", "web"][i % 5])
        for i in range(400)
    ]
    docs += [Doc(500, None, source="blank"), *EDGE_CASE_DOCS]
    sizes = Counter()
    for doc in distinct(docs):
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_capped_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )

    actual = rows_of(mix_sources(create_docs_df(spark, docs)).by_document())
    taken_by_source = Counter()
    for doc, (doc_id, size, source_size, target, taken, _) in zip(
        distinct(docs), actual, strict=True
    ):
        assert (doc_id, size, source_size) == (
            doc.doc_id,
            len(split_words(doc.text)),
            sizes[doc.source],
        )
        assert target == pytest.approx(targets[doc.source]) and 0 <= taken <= 3 * size
        taken_by_source[doc.source] += taken
    assert dict(taken_by_source) == pytest.approx(
        targets, abs=2 * MixConfig.block_words
    )
    assert actual == rows_of(
        mix_sources(create_docs_df(spark, docs[::-1])).by_document()
    )


def test_shards_match_quotas_and_sampling_depends_on_seed(spark):
    docs_df = create_docs_df(
        spark,
        [
            Doc(i, generate_text(10 + i % 30, i), source=["web", None, "spam"][i % 3])
            for i in range(300)
        ],
    )
    mix = mix_sources(
        docs_df, MixConfig({"web": 1, None: 3}, budget=0.8, block_words=100, n_shards=3)
    )
    spans = mix.spans.join(mix.sizes, "doc_id").toPandas().fillna({"source": "none"})
    source_numbers = {"spam": 0, "web": 1, "none": 2}
    word_counts = (
        spans.groupby([spans.source.map(source_numbers), "shard"])
        .n_words.sum()
        .to_dict()
    )
    assert word_counts == {
        (source_no, shard): 100 * quota
        for source_no, shard, _, quota in rows_of(mix.quotas)
    }
    assert [
        word_counts[2, shard] / word_counts[1, shard] for shard in range(3)
    ] == pytest.approx([3] * 3, rel=0.25)
    assert (spans.first_word + spans.n_words <= spans["size"]).all()
    assert spans.groupby("source").epoch.max().to_dict() == {"web": 0, "none": 1}

    reseeded_mix = mix_sources(
        docs_df,
        MixConfig({"web": 1, None: 3}, budget=0.8, block_words=100, n_shards=3, seed=1),
    )
    assert {doc_id for (doc_id,) in rows_of(reseeded_mix.spans, "doc_id")} != set(
        spans.doc_id
    )


def test_whole_documents_match_planned_copy_counts_without_shuffling_text(spark):
    docs = [
        Doc(
            i,
            generate_text(i % 50, i),
            source=["a", None, "c", "c", "d", "d", "d"][i % 7],
        )
        for i in range(400)
    ]
    docs_df = create_docs_df(
        spark, docs + [doc for doc in EDGE_CASE_DOCS if len(doc.text or "") < 1000]
    )
    mix = mix_sources(docs_df)
    planned = rows_of(mix.by_document(), "doc_id", "size", "taken")
    expected = Counter(
        {
            doc_id: (2 * taken + size) // (2 * size)
            for doc_id, size, taken in planned
            if size
        }
    )
    mixed_df = mix.whole_documents(docs_df, carry=["lang"])
    assert (
        mixed_df.columns == ["doc_id", "text", "source", "lang"]
        and count_text_shuffles(mixed_df) == 0
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected and set(
        expected.values()
    ) == {0, 1, 2, 3}


def test_source_mix_meets_targets_without_python_udfs(spark, small, written):
    result_df = queries.source_mix(spark, small)
    assert not [
        name
        for df in (*written, result_df)
        for name in plan_operators(df)
        if "Python" in name or "Arrow" in name
    ]
    source_totals = (
        result_df.toPandas()
        .groupby("source")
        .agg({"taken": "sum", "target": "first", "size": "sum"})
    )
    assert (
        source_totals.taken - source_totals.target
    ).abs().max() <= MixConfig.block_words
    assert source_totals.target.sum() == pytest.approx(source_totals["size"].sum())


@pytest.mark.parametrize(
    "docs, expected", [([], []), ([Doc(1, None)], [(1, 0, 0, 0.0, 0, "web")])]
)
def test_corpus_without_words_returns_empty_mix(spark, docs, expected):
    assert rows_of(mix_sources(create_docs_df(spark, docs)).by_document()) == expected
