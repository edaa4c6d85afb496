from collections import Counter

import corpus_pipeline
from haulcast.llm.corpus import DOCUMENT_COLUMNS
from haulcast.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    generate_text,
    split_words,
)
from tests.plan_shapes import list_scratch_tables


def run_and_capture_stages(
    spark, docs: list[Doc], source_dir, monkeypatch
) -> list[list]:
    """Run the pipeline and return the collected output rows of each stage."""
    docs_df = create_docs_df(spark, docs)
    outputs = []
    original_distilled = corpus_pipeline.distilled

    def capture_stage(build, replacing=None):
        df = original_distilled(build, replacing)
        if replacing is not None:
            outputs.append((df, df.collect()))
        return df

    monkeypatch.setattr(corpus_pipeline, "distilled", capture_stage)
    docs_df.write.parquet(str(source_dir / "documents.parquet"))
    tables_before = list_scratch_tables(spark)
    assert corpus_pipeline.run(spark, str(source_dir)) is outputs[-1][0]
    assert all(
        df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes for df, _ in outputs[:-1]
    )
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1
        and (source_dir / "documents.parquet").exists()
    )
    return [rows for _, rows in outputs]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    footer = " ".join(split_words(generate_text(15, "footer")))
    single_line = " ".join(split_words(generate_text(200, "near")))
    clean_docs = [
        Doc(i, f"{generate_text(200, i)}\n{footer}", source="abc"[i % 3])
        for i in range(60)
    ]
    injected_docs = [
        Doc(100, clean_docs[0].text),
        Doc(101, single_line),
        Doc(102, single_line + " ka"),
        Doc(103, "ka to " * 99),
    ]
    injected_docs.append(Doc(104, " ".join(f"{hash((i, 1)):x}" for i in range(200))))
    filtered, line_deduped, near_deduped, mixed, pieces = run_and_capture_stages(
        spark, clean_docs + injected_docs + EDGE_CASE_DOCS, tmp_path, monkeypatch
    )

    assert {row.doc_id for row in filtered if 0 <= row.doc_id <= 9006} == {
        *range(60),
        100,
        101,
        102,
    }
    assert [row.doc_id for row in line_deduped if footer in row.text] == [0]
    assert {row.doc_id for row in filtered} - {row.doc_id for row in line_deduped} == {
        100,
        9007,
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert {row.doc_id for row in set(line_deduped) - set(near_deduped)} == {102}

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(near_deduped) and max(copy_counts.values()) == 3
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts
    assert all(
        len(piece.ids) == 4 * piece.length and piece.offset + piece.length <= 4096
        for piece in pieces
    )


def test_footers_of_one_to_four_lines_are_kept_only_in_first_document(spark):
    footers = [
        "\n".join(
            " ".join(split_words(generate_text(30, (n_lines, i))))
            for i in range(n_lines)
        )
        for n_lines in range(1, 5)
    ]
    bodies = [
        " ".join(f"w{i}.{pos}" for pos in range({8: 10, 12: 9}.get(i, 40)))
        for i in range(13)
    ]
    docs = [Doc(i, f"{body}\n{footers[i % 4]}") for i, body in enumerate(bodies)]
    deduped = sorted(
        corpus_pipeline.dedup_lines(spark, create_docs_df(spark, docs), "").collect()
    )
    assert [row.text for row in deduped] == [doc.text for doc in docs[:4]] + bodies[
        4:12
    ]


def test_multiline_near_duplicates_are_removed_entirely(spark):
    def make_line(n_words: int, seed: object) -> str:
        return " ".join(split_words(generate_text(n_words, seed)))

    footer = make_line(150, "footer")
    original = [make_line(20, i) for i in range(20)]
    edited = [
        f"{text} edited" if i % 4 == 0 else text for i, text in enumerate(original)
    ]
    edited_again = [
        f"{text} again" if i % 4 == 2 else text for i, text in enumerate(edited)
    ]
    partial_overlap = [original[0], make_line(300, "own")]
    texts = [
        [make_line(50, "first")],
        original,
        edited,
        edited_again,
        original,
        partial_overlap,
    ]
    docs_df = create_docs_df(
        spark, [Doc(i, "\n".join([*lines, footer])) for i, lines in enumerate(texts)]
    )
    deduped_df = corpus_pipeline.dedup_near_copies(
        spark, materialize(corpus_pipeline.dedup_lines(spark, docs_df, "")), ""
    )
    expected = {0: [*texts[0], footer], 1: original, 5: partial_overlap[1:]}
    assert {
        row.doc_id: row.text.split("\n") for row in deduped_df.collect()
    } == expected


def test_downstream_stages_handle_unfiltered_edge_case_docs(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    near_deduped_ids = sorted(
        row.doc_id
        for row in corpus_pipeline.dedup_near_copies(spark, docs_df, "").collect()
    )
    assert near_deduped_ids == [
        -7,
        9001,
        9002,
        9003,
        9004,
        9005,
        9008,
        9009,
        9010,
        9011,
        2**62,
    ]
    line_deduped_ids = sorted(
        row.doc_id for row in corpus_pipeline.dedup_lines(spark, docs_df, "").collect()
    )
    assert line_deduped_ids == sorted([*near_deduped_ids, 9006])
    mixed = corpus_pipeline.mix_to_weights(spark, docs_df, "").collect()
    assert mixed and all(
        split_words(row.text) and row.doc_id is not None for row in mixed
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, monkeypatch):
    assert run_and_capture_stages(spark, [], tmp_path, monkeypatch) == [[]] * 5
