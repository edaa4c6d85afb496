import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from haulcast.llm import packing, queries
from haulcast.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    first_fit,
    pack_pieces,
)
from haulcast.llm.tokens import tokenizer_file
from haulcast.llm.words import chunks
from haulcast.session import create_local_df
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    make_docs,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_file(queries.PACKING_TOKENIZER)


def encode_texts(tokenizer_path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, 20)) == expected


def test_edge_case_docs_round_trip_through_packed_sequences(spark, vocabulary):
    docs = make_docs(generate_text(i, i) for i in range(100)) + EDGE_CASE_DOCS
    packed_df = pack_pieces(
        tokenize_into_pieces(create_docs_df(spark, docs), vocabulary, capacity=200),
        capacity=200,
        group_pieces=500,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, capacity=200, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    restored = defaultdict(list)
    token_counts = Counter()
    for piece in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id, piece.text_hash, piece.copy] += ids[piece.offset :][
            : piece.length
        ].tolist()
        token_counts[piece.sequence_id] += piece.length
    encoded = encode_texts(vocabulary, (doc.text for doc in docs))
    expected = [
        (doc.doc_id, tuple(ids)) for doc, ids in zip(docs, encoded, strict=True)
    ]
    assert Counter((key[0], tuple(ids)) for key, ids in restored.items()) == Counter(
        expected
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert row.n_tokens == token_counts[row.sequence_id]
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (200 - row.n_tokens)
        )


def test_placement_depends_on_seed_but_not_input_order_group_limit_or_retries(
    spark, vocabulary, limit_groups, monkeypatch
):
    def fail_first_attempt(*args):
        yield from chunks(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is lost")

    def get_placements(docs: list[Doc], seed: int) -> list[tuple]:
        packed_df = pack_pieces(
            tokenize_into_pieces(create_docs_df(spark, docs), vocabulary, 64),
            64,
            group_pieces=20,
            seed=seed,
        )
        return rows_of(packed_df, "doc_id", "copy", "start", "sequence_id", "offset")

    docs = (
        make_docs(generate_text(5 + i % 3, i) for i in range(60))
        + [Doc(99, "ka to")] * 30
    )
    baseline = get_placements(docs, 1)
    assert baseline != get_placements(docs, 2)
    limit_groups(7)
    monkeypatch.setattr(packing, "chunks", fail_first_attempt)
    assert baseline == get_placements(docs[::-1], 1)


def test_packed_pieces_have_high_utilization_and_correct_checksums(
    spark, small, vocabulary
):
    pieces = (
        queries.packed_pieces(spark, small)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    docs = pd.read_parquet(f"{small}/documents.parquet")
    ids_by_doc = dict(
        zip(docs.doc_id, encode_texts(vocabulary, docs.text), strict=True)
    )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets.equals(pieces.offset + pieces.length) and end_offsets.max() <= 4096
    )
    assert pieces.length.sum() > 0.99 * 4096 * pieces.sequence_id.nunique()


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        rows_of(
            assemble_sequences(
                pack_pieces(tokenize_into_pieces(create_docs_df(spark, []), vocabulary))
            )
        )
        == []
    )


def test_packs_first_fit_decreasing_and_overwrites_conflicting_columns(spark):
    lengths = [i * 37 % 101 for i in range(1, 60)]
    rows = [
        (i, i, 0, length, "old", "old", "old", -i) for i, length in enumerate(lengths)
    ]
    conflicting_columns = "copy string, sequence_id string, offset string, row long"
    pieces_df = create_local_df(
        spark,
        rows,
        f"doc_id long, text_hash long, start long, length long, {conflicting_columns}",
    )
    bin_loads, expected = [0] * len(lengths), []
    for length in sorted(lengths, reverse=True):
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 128)
        expected.append((-lengths.index(length), 0, bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert rows_of(
        pack_pieces(pieces_df, capacity=128), "row", "copy", "sequence_id", "offset"
    ) == sorted(expected)
