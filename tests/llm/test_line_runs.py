import random
from os.path import commonprefix

from haulcast.llm import queries, suffix_array
from haulcast.llm.line_runs import delete_repeated_runs, find_repeated_runs
from haulcast.llm.suffix_array import compute_prefix_ranks, with_lcp
from haulcast.session import create_local_df
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    distinct,
    create_docs_df,
    make_docs,
    split_words,
)


def brute_force_runs(docs: list[Doc], min_lines: int, min_chars: int) -> list[tuple]:
    """Find repeated line runs by comparing each suffix with every earlier one that starts with the same line."""
    suffixes_by_line, runs = {}, []
    for doc in distinct(docs):
        numbered = [
            (line_no, line)
            for line_no, line in enumerate((doc.text or "").split("\n"))
            if split_words(line)
        ]
        lines, max_end = [line for _, line in numbered], 0
        for pos, line in enumerate(lines):
            candidates = suffixes_by_line.setdefault(line, [])
            run = max(
                (
                    commonprefix([lines[pos:], other[start:]])
                    for other, start in candidates
                ),
                key=len,
                default=[],
            )
            candidates.append((lines, pos))
            if (
                run
                and pos + len(run) > max_end
                and len(run) >= min_lines
                and sum(map(len, run)) >= min_chars
            ):
                runs.append(
                    (
                        doc.doc_id,
                        numbered[pos][0],
                        numbered[pos + len(run) - 1][0],
                        len(run),
                        sum(map(len, run)),
                    )
                )
            max_end = max(max_end, pos + len(run))
    return runs


def brute_force_texts(docs: list[Doc], min_chars: int = 0) -> list[tuple]:
    runs = brute_force_runs(docs, 1, min_chars)
    deleted = {
        (doc_id, line_no)
        for doc_id, first, last, *_ in runs
        for line_no in range(first, last + 1)
    }
    rows = []
    for doc in distinct(docs):
        lines = [] if doc.text is None else doc.text.split("\n")
        remaining = [
            line
            for line_no, line in enumerate(lines)
            if (doc.doc_id, line_no) not in deleted
        ]
        rows.append(
            (
                doc.doc_id,
                doc.text and "\n".join(remaining),
                len(lines),
                len(lines) - len(remaining),
            )
        )
    return rows


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    sequences = [b"banana", b"bandana", b"ana", b"aaaaaaab"]
    rows = [
        (doc_id, pos, len(seq), symbol)
        for doc_id, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    levels = compute_prefix_ranks(
        create_local_df(
            spark, rows, "doc_id long, pos int, end int, symbol long"
        ).coalesce(2)
    )
    suffix_df, size = suffix_array.build_suffix_array(levels)

    first_occurrence = {
        sequences[doc_id][pos:]: (doc_id, pos) for doc_id, pos, _, _ in reversed(rows)
    }
    suffixes = sorted(first_occurrence)
    lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    expected = [
        (index, *first_occurrence[suffix], lcp[index])
        for index, suffix in enumerate(suffixes)
    ]
    assert (
        size == len(suffixes)
        and rows_of(with_lcp(suffix_df, levels), "index", "doc_id", "pos", "lcp")
        == expected
    )


def test_finds_maximal_runs_across_many_small_blocks(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(suffix_array, "_BLOCKS_PER_MERGE", 20)
    rng = random.Random(8)
    doc_lines = [
        rng.choices(
            ["a", "bb", "ccc", "", f"u{i}"], [9, 5, 1, 1, 1], k=rng.randrange(25)
        )
        for i in range(150)
    ]
    docs = make_docs(
        "\n".join(lines) for lines in [*doc_lines, ["a"] * 30, *[doc_lines[3]] * 70]
    )
    runs = rows_of(
        find_repeated_runs(
            create_docs_df(spark, docs), min_lines=3, min_chars=5, block_suffixes=5
        )
    )
    assert [run[:-1] for run in runs] == brute_force_runs(docs, 3, 5)
    for doc_id, first, last, _, _, source_id in runs:
        run = " ".join(
            split_words(" ".join(docs[doc_id].text.split("\n")[first : last + 1]))
        )
        assert (
            source_id <= doc_id
            and f" {run} " in f" {' '.join(split_words(docs[source_id].text))} "
        )


def test_min_chars_deletes_short_lines_only_in_long_runs_and_handles_edge_cases(spark):
    long_line, short_line = "x" * 50, "é" * 49
    texts = [
        f"{long_line}\n}}\n{short_line}",
        f"new\n}}\nnewer\n{short_line}",
        f"\n{long_line}\n \n}}\n\nend",
        f"{long_line}y\n" * 3,
    ]
    docs = make_docs(texts) + EDGE_CASE_DOCS
    actual = rows_of(
        delete_repeated_runs(create_docs_df(spark, docs), min_chars=50),
        "doc_id",
        "text",
        "n_lines",
        "n_deleted",
    )
    assert actual == brute_force_texts(docs, min_chars=50)
    assert [text for _, text, _, _ in actual[1:5]] == [
        *texts[:2],
        "\n\nend",
        f"{long_line}y\n",
    ]


def test_default_deletes_later_duplicates_regardless_of_length_or_frequency(spark):
    # The licence line is synthetic test data.
    texts = [
        "one\nAll rights reserved.\n}",
        "two\nAll rights reserved.",
        "All rights reserved.\nthree\n}",
    ]
    docs = make_docs(texts) + EDGE_CASE_DOCS
    actual = rows_of(
        delete_repeated_runs(create_docs_df(spark, docs)),
        "doc_id",
        "text",
        "n_lines",
        "n_deleted",
    )
    assert [text for _, text, _, _ in actual[1:4]] == [texts[0], "two", "three"]
    assert actual == brute_force_texts(docs)


def test_deduplicated_lines_matches_brute_force(spark, tiny):
    docs = [
        Doc(*row)
        for row in rows_of(
            spark.read.parquet(f"{tiny}/documents.parquet"), "doc_id", "text"
        )
    ]
    actual = rows_of(
        queries.deduplicated_lines(spark, tiny),
        "doc_id",
        "text",
        "n_lines",
        "n_deleted",
    )
    assert actual == brute_force_texts(docs) and any(
        n_deleted for *_, n_deleted in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(delete_repeated_runs(create_docs_df(spark, []))) == []
