from haulcast.llm.corpus import deduplicate_documents
from haulcast.session import scratch_scope
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    distinct,
    create_docs_df,
    make_docs,
    generate_text,
    count_text_shuffles,
)

DOCS = (
    make_docs(generate_text(5, i) for i in range(200))
    + [Doc(7, generate_text(5, -i)) for i in range(100)]
    + EDGE_CASE_DOCS
)


def test_deduplicates_ids_without_text_shuffle_in_result_plan(spark):
    deduplicated_df = deduplicate_documents(
        create_docs_df(spark, DOCS), "lang", "source"
    )
    assert count_text_shuffles(deduplicated_df) == 0 and rows_of(
        deduplicated_df
    ) == distinct(DOCS)


def test_deduplicates_when_duplicate_ids_exceed_broadcast_limit(
    spark, nothing_broadcast
):
    assert rows_of(
        deduplicate_documents(create_docs_df(spark, DOCS), "lang", "source")
    ) == distinct(DOCS)


def test_duplicate_ids_are_recomputed_after_scratch_scope_exits(spark):
    docs_df = create_docs_df(spark, [Doc(1, "a"), Doc(1, "b")])
    for _ in range(2):
        with scratch_scope():
            assert deduplicate_documents(docs_df).collect() == [(1, "b")]
