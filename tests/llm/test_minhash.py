import random
from itertools import combinations

import numpy as np
import pytest

from haulcast.llm import queries, queries_sql
from haulcast.llm.components import connected_components, large_star
from haulcast.llm.minhash import SimilarityConfig, near_duplicates, compute_signatures
from haulcast.session import create_local_df
from tests.comparison import assert_matches_sql, rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    distinct,
    create_docs_df,
    make_docs,
    split_words,
)
from tests.plan_shapes import explain_plan


def roots_of(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_deduplicate(docs: list[Doc], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc in distinct(docs):
        words = [word.encode().lower() for word in split_words(doc.text)]
        shingles[doc.doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (node, len(shingles[node]), root, root == node)
        for node, root in roots_of(shingles, edges).items()
    ]


def span(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_near_duplicate_classes_matches_reference_sql(spark, small):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, small),
        queries_sql.NEAR_DUPLICATE_CLASSES,
        small,
    )


def test_handles_threshold_boundary_transitive_matches_short_texts_and_edge_cases(
    spark,
):
    at_threshold = [span(0, 104, "a"), span(0, 84, "A")]
    below_threshold = [span(0, 104, "b"), span(0, 83, "b")]
    chain = [span(9 * i, 9 * i + 104) for i in random.Random(3).sample(range(20), 20)]
    docs = (
        make_docs(
            [*at_threshold, *below_threshold, "a b", "b a", "A\tB", "É", "é", *chain]
        )
        + EDGE_CASE_DOCS
    )
    actual = rows_of(near_duplicates(create_docs_df(spark, docs)))
    assert actual == brute_force_deduplicate(docs, 5)
    assert [component for _, _, component, _ in actual[1:30]] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
        7,
        8,
    ] + [9] * 20


def test_skewed_lsh_buckets_lose_no_matches_near_threshold(spark, nothing_broadcast):
    rng = random.Random(4)

    def mutate(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.random()}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    # The variants share LSH buckets but are not near-duplicates of each other; each matches only texts derived from it.
    original = span(0, 200).split()
    variants = [mutate(original, 9) for _ in range(50)]
    texts = [
        *variants,
        *(mutate(variant, 10) for variant in variants),
        *(mutate(variants[0], 1) for _ in range(60)),
    ]
    rng.shuffle(texts)
    docs = make_docs(" ".join(words) for words in texts + [variants[1]] * 80)
    expected = brute_force_deduplicate(docs, 2)
    assert 30 < sum(is_canonical for *_, is_canonical in expected) <= 50
    assert (
        rows_of(
            near_duplicates(
                create_docs_df(spark, docs),
                SimilarityConfig(shingle_words=2),
                tile_documents=8,
            )
        )
        == expected
    )


def test_signature_agreement_estimates_jaccard_similarity():
    hashes = np.random.default_rng(5).integers(0, 2**63, (300, 100), np.uint64)
    agreement = (
        compute_signatures(hashes[:, :90], SimilarityConfig())
        == compute_signatures(hashes[:, 10:], SimilarityConfig())
    ).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / SimilarityConfig().n_hashes) ** 0.5, rel=0.15
    )


def test_connected_components_handles_long_path_hub_and_degenerate_edges(spark):
    path = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((700, leaf) for leaf in range(500, 900)),
        (1000, 1001),
        (1001, 1000),
    ]
    components_df = connected_components(
        create_local_df(
            spark, [*edges, (5, None), (2000, 2000)], "a long, b long"
        ).coalesce(2)
    )
    roots = roots_of({node for edge in edges for node in edge}, edges)
    assert dict(rows_of(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_large_star_uses_skew_join_for_hub_edges(spark):
    session = spark.newSession()
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges_df = large_star(
        session.range(2, 50_000).selectExpr(
            "id AS node", "if(id % 50 = 0, id - 1, 1) AS parent"
        )
    )
    assert {parent for _, parent in edges_df.collect()} == {
        1
    } and "skew=true" in explain_plan(edges_df)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(near_duplicates(create_docs_df(spark, []))) == []
