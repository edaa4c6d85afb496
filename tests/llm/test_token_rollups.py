import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from haulcast.llm import queries, token_rollups
from haulcast.llm.token_rollups import TokenRollup, count_tokens
from haulcast.llm.tokens import Vocabulary, tokenizer_file
from haulcast.session import create_local_df
from haulcast.sources.folders import Folder
from haulcast.sources.store import CommitLog
from tests.comparison import rows_of
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, distinct, create_docs_df
from tests.plan_shapes import list_scratch_tables


def counts(spark, *rows):
    return create_local_df(
        spark,
        rows,
        "doc_id long, source string, lang string, tokenizer string, n_tokens long",
    )


def ids(spark, *doc_ids):
    return create_local_df(spark, zip(doc_ids), "doc_id long")


def test_totals_match_direct_count_on_edge_case_docs(spark, store):
    paths = [
        tokenizer_file(name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    ]
    rollup = TokenRollup(spark, store)
    assert (
        rollup.apply("nothing", count_tokens(create_docs_df(spark, []), paths))
        and rows_of(rollup.totals()) == []
    )
    rollup.apply("all", count_tokens(create_docs_df(spark, EDGE_CASE_DOCS), paths))
    n_docs, n_tokens = Counter(), Counter()
    for path in paths:
        tokenizer = Tokenizer.from_file(path)
        version = Vocabulary(spark, path).version
        for doc in distinct(EDGE_CASE_DOCS):
            n_docs[doc.source, doc.lang, version] += 1
            n_tokens[doc.source, doc.lang, version] += len(
                tokenizer.encode(doc.text or "", add_special_tokens=False)
            )
    assert set(rows_of(rollup.totals())) == {
        (*key, n_docs[key], n_tokens[key]) for key in n_docs
    }


def test_totals_reflect_inserts_updates_and_deletes(spark, store):
    rollup = TokenRollup(spark, store)
    initial_rows = [
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 7),
        (2, "web", "en", "v1", 5),
        (3, None, "de", "v1", 4),
    ]
    rollup.apply(
        "first",
        counts(
            spark,
            *initial_rows,
            (2, "web", "en", "v1", 3),
            (None, "web", "en", "v1", 99),
        ),
    )
    assert rows_of(rollup.totals()) == [
        ("web", "en", "v1", 2, 15),
        ("web", "en", "v2", 1, 7),
        (None, "de", "v1", 1, 4),
    ]

    updates_df = counts(
        spark,
        (1, "web", "en", "v1", 12),
        (2, "web", "fr", "v1", None),
        (3, "web", "de", "v1", 8),
    )
    rollup.apply("second", updates_df, deleted=ids(spark, 3, 3, 404, None))
    expected = [
        ("web", "en", "v1", 1, 12),
        ("web", "en", "v2", 1, 7),
        ("web", "fr", "v1", 1, 0),
    ]
    assert rows_of(rollup.totals()) == expected

    rollup.compact()
    rollup.apply(
        "third", counts(spark, (3, "web", "fr", "v1", 6)), deleted=ids(spark, 1)
    )
    assert not rollup.apply("first", counts(spark, *initial_rows))
    assert rows_of(TokenRollup(spark, store).totals()) == [("web", "fr", "v1", 2, 6)]


def test_token_totals_reflect_corpus_changes(spark, tmp_path, store):
    def compute_totals(subdir: str, *docs: Doc) -> list[tuple]:
        create_docs_df(spark, docs).write.parquet(
            f"{tmp_path}/{subdir}/documents.parquet"
        )
        return rows_of(
            queries.token_totals(spark, f"{tmp_path}/{subdir}", store),
            "lang",
            "n_docs",
            "n_tokens",
        )

    assert (
        compute_totals(
            "before", Doc(1, "one two"), Doc(2, "one"), Doc(3, "one two three")
        )
        == [("en", 3, 6)] * 2
    )
    updated_totals = compute_totals(
        "after", Doc(1, "one two", "de"), Doc(3, "one"), Doc(4, None)
    )
    assert updated_totals == [("de", 1, 2)] * 2 + [("en", 2, 1)] * 2


def test_journal_commits_and_scratch_tables_stay_bounded_across_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr(token_rollups, "MAX_JOURNAL_FOLDERS", 3)
    rollup, rng, live_counts, tables_before = (
        TokenRollup(spark, store),
        random.Random(4),
        {},
        list_scratch_tables(spark),
    )
    known_ids = [-(2**63), -5, 0, 1, 70, 10**6, 2**63 - 1]
    for batch_no in range(50):
        upserts, deleted_id = {
            doc_id: rng.randrange(99) for doc_id in rng.sample(known_ids, 3)
        }, rng.choice(known_ids)
        batch_df = counts(
            spark,
            *(
                (doc_id, "web", "en", "v1", n_tokens)
                for doc_id, n_tokens in upserts.items()
            ),
        )
        assert rollup.apply(f"batch/{batch_no}", batch_df, ids(spark, deleted_id))
        live_counts = {
            doc_id: n_tokens
            for doc_id, n_tokens in (live_counts | upserts).items()
            if doc_id != deleted_id
        }
        commit = CommitLog(Folder(spark, store)).latest()
        assert len(commit["journal"]) <= 3 and len(commit["batches"]) == 1
    assert not any(
        rollup.apply(f"batch/{batch_no}", batch_df) for batch_no in range(50)
    )
    assert rows_of(rollup.totals(), "n_docs", "n_tokens") == [
        (len(live_counts), sum(live_counts.values()))
    ]
    assert list_scratch_tables(spark) == tables_before


def test_batch_retried_after_failed_commit_is_applied_exactly_once(
    spark, store, monkeypatch
):
    def fail_commit(*_, **__):
        raise InterruptedError

    rollup = TokenRollup(spark, store)
    batch_df = counts(spark, (1, "web", "en", "v1", 10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", fail_commit)
        rollup.apply("first", batch_df)
    assert rows_of(rollup.totals()) == []
    assert rollup.apply("first", batch_df) and not rollup.apply("first", batch_df)
    assert rows_of(rollup.totals()) == [("web", "en", "v1", 1, 10)]
