import random
import time

from pyspark.sql import functions as F

from haulcast.llm import passages, queries, queries_sql
from haulcast.llm.corpus import prepare_arrow_input
from haulcast.llm.passages import remove_repeated_passages
from tests.comparison import assert_matches_sql, rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    distinct,
    create_docs_df,
    make_docs,
    split_words,
)


def assert_equals_brute_force(spark, docs: list[Doc], window_size: int) -> dict:
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            create_docs_df(spark, docs), window_size
        ).collect()
    }
    assert sorted(rows_by_id) == [doc.doc_id for doc in distinct(docs)]
    seen = set()
    for doc in distinct(docs):
        words, row = split_words(doc.text), rows_by_id[doc.doc_id]
        windows = [
            " ".join(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]
        removed = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {
            pos for start, stop in row.spans for pos in range(start, stop)
        } == removed
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == doc.text
    return rows_by_id


def span(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_deduplicated_passages_matches_sql(spark, tiny):
    assert_matches_sql(
        queries.deduplicated_passages(spark, tiny),
        queries_sql.DEDUPLICATED_PASSAGES,
        tiny,
    )


def test_window_boundaries_and_edge_case_docs(spark):
    texts = [
        span(0, 3000),
        f" new\nline\t{span(10, 60)}\n\nend ",
        f"x {span(10, 59)} x",
        f"x{span(10, 60)} x {span(100, 150)}x",
        f"{span(5000, 5060)} x {span(5000, 5060)}",
        f"{span(5000, 5050)} y {span(5000, 5050)}",
        f"{span(2950, 3020)}",
        f"{span(2970, 3020)}",
        span(0, 3000),
        "a " * 70,
        "a " * 5000,
    ]
    rows_by_id = assert_equals_brute_force(spark, make_docs(texts) + EDGE_CASE_DOCS, 50)
    assert [rows_by_id[i].n_removed for i in range(len(texts))] == [
        0,
        50,
        0,
        0,
        0,
        100,
        50,
        50,
        3000,
        0,
        5000,
    ]
    assert rows_by_id[1].text == " new\nline\tend "


def test_removes_truncated_or_diverging_second_copy_in_same_document(spark):
    texts = []
    for start in range(0, 20_000, 1000):
        passage = span(start, start + 120)
        prefix = span(start + 200, start + 240)
        filler = span(start + 300, start + 360)
        suffix = span(start + 400, start + 460) if start % 2000 else ""
        texts += [
            passage,
            f"{prefix} {passage} {filler} {prefix} {span(start, start + 80)} {suffix}",
        ]
    rows_by_id = assert_equals_brute_force(spark, make_docs(texts), 50)
    assert [rows_by_id[i].n_removed for i in range(len(texts))] == [0, 200] * 20


def test_skewed_passages_from_multiple_documents_with_many_automata(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(passages, "AUTOMATON_BYTES", 1000)
    rng = random.Random(7)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(300)]
    hot_passages = (span(rng.randrange(5), 30 - rng.randrange(5)) for _ in range(150))
    texts += [
        f"{rng.choice(texts)} {passage} {rng.choice(texts)}" for passage in hot_passages
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(spark, make_docs(texts), 15)


def test_passage_length_is_bounded_for_periodic_texts(spark):
    patterns = ["a ", "b c d ", f"{span(0, 33)} "]
    variants = [("", 6000), ("", 6000), ("x ", 7013), ("y ", 90)]
    docs = make_docs(
        prefix + pattern * (size // len(pattern.split()))
        for pattern in patterns
        for prefix, size in variants
    )
    passages_df = passages._find_repeated_passages(
        prepare_arrow_input(create_docs_df(spark, docs), "doc_id"), 50
    )
    assert (
        passages_df.agg(F.max("n_windows")).first()[0] < passages.PASSAGE_WINDOWS + 50
    )
    assert_equals_brute_force(spark, docs, 50)


def test_long_repetitive_duplicates_avoid_quadratic_runtime(spark):
    start_time = time.monotonic()
    cleaned_df = remove_repeated_passages(
        create_docs_df(spark, make_docs(["a " * 1_000_000] * 2))
    )
    assert rows_of(cleaned_df, "doc_id", "n_removed") == [(0, 0), (1, 1_000_000)]
    assert time.monotonic() - start_time < 300


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(create_docs_df(spark, []))) == []
