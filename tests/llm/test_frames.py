import pytest

from haulcast.llm import frames
from haulcast.llm.frames import join_decisions, split_by_bitmap_filter
from tests.comparison import rows_of
from tests.llm.corpora import count_text_shuffles


def texts(spark, n_rows: int):
    """Create documents with negative and positive ids that share the same low bits, as generated ids can."""
    return spark.range(n_rows).selectExpr(
        "(id - 50) * 8589934592 AS doc_id", "concat('text ', id) AS text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "n_decided, sieve_bits",
    [(0, 1 << 20), (4000, 1 << 15), (4000, 0)],
    ids=["no decisions", "leaky", "clogged"],
)
def test_non_broadcast_join_matches_plain_join(
    spark, nothing_broadcast, monkeypatch, how, n_decided, sieve_bits
):
    monkeypatch.setattr(frames, "MAX_SIEVE_BITS", sieve_bits)
    docs_df = texts(spark, 3000).union(spark.sql("VALUES (NULL, 'no id'), (0, NULL)"))
    decisions_df = (
        texts(spark, n_decided)
        .filter("doc_id % 3 = 0")
        .selectExpr("doc_id", "explode(array(1, 2)) AS verdict")
    )
    actual = join_decisions(docs_df, decisions_df, how)
    expected = docs_df.join(decisions_df, "doc_id", how)
    assert actual.dtypes == expected.dtypes and sorted(
        actual.collect(), key=str
    ) == sorted(expected.collect(), key=str)


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df, unmatched_df = split_by_bitmap_filter(
        texts(spark, 100_000), texts(spark, 2048), "doc_id", 64 * 2048
    )
    matches = set(rows_of(matched_df))
    assert (
        set(rows_of(texts(spark, 2048))) <= matches
        and len(matches) < 2048 + 100_000 / 50
    )
    assert (
        unmatched_df.count() == 100_000 - len(matches)
        and count_text_shuffles(matched_df) == count_text_shuffles(unmatched_df) == 0
    )


def test_bucketed_text_is_not_shuffled_when_bitmap_filter_is_saturated(
    spark, nothing_broadcast, monkeypatch, tmp_path
):
    monkeypatch.setattr(frames, "MAX_SIEVE_BITS", 0)
    texts(spark, 300).coalesce(1).write.bucketBy(3, "doc_id").saveAsTable(
        "bucketed", path=str(tmp_path / "table")
    )
    unmatched_df = join_decisions(
        spark.table("bucketed"), texts(spark, 100).select("doc_id"), "left_anti"
    )
    assert count_text_shuffles(unmatched_df) == 0 and unmatched_df.count() == 200
    assert (
        count_text_shuffles(
            join_decisions(
                texts(spark, 300), texts(spark, 100).select("doc_id"), "left"
            )
        )
        == 1
    )
