"""Token alignment between two tokenizers, A and B, applied to the same texts.

Model distillation and embedding transfer to a new vocabulary need to know which tokens cover the same bytes.
A *group* ends at each token boundary shared by both tokenizers. A *link* pairs an A token and a B token whose byte
ranges overlap. The corpus-wide link count of each id pair measures how typical a document's alignment is.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.llm.corpus import deduplicate_documents, prepare_arrow_input
from haulcast.llm.frames import map_batches
from haulcast.llm.spill_counts import (
    FAN_IN,
    RUN_COLUMNS,
    RUN_SCHEMA,
    SPILL_RECORDS,
    SpillBuffer,
    aggregate_pair_counts_by_document,
)
from haulcast.llm.token_bytes import SharedTokenizer
from haulcast.llm.tokens import BATCH_BYTES
from haulcast.llm.words import chunks, counts_to_offsets
from haulcast.session import materialize

# Sized so that a chunk's alignment arrays fit in the CPU cache.
_ALIGNMENT_CHUNK_BYTES = 1 << 16
_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
)
# Separator after a token id: within one side of a group, at the end of its A side, and at the end of its B side.
_SEPARATORS = ",|;"


def _binary_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets buffer of a large binary array: the start of each value, then the end of the last."""
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def _concat_binary_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive `bounds`, without copying the data."""
    buffers = [None, pa.py_buffer(_binary_offsets(values)[bounds]), values.buffers()[2]]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class TokenizedTexts:
    """One tokenizer's flattened token `ids` for a batch of texts, with each token's end byte offset in `ends`."""

    def __init__(self, encoded: Sequence[np.ndarray], vocab: pa.Array):
        self.ids = np.concatenate(encoded)
        self.bounds = counts_to_offsets([len(ids) for ids in encoded])
        token_bytes = vocab.take(self.ids)
        self.ends, self.texts = _binary_offsets(token_bytes)[1:], _concat_binary_ranges(
            token_bytes, self.bounds
        )


class Alignment:
    """Groups and links for a batch of texts. A text that fails to round-trip through either tokenizer has no tokens."""

    def __init__(
        self,
        texts: Sequence[bytes],
        encoded: Sequence[Sequence[np.ndarray]],
        vocabs: Sequence[pa.Array],
    ):
        a, b = map(TokenizedTexts, encoded, vocabs)
        expected = pa.array(texts, pa.large_binary())
        round_trips = pc.and_(
            pc.equal(a.texts, expected), pc.equal(b.texts, expected)
        ).to_pylist()
        if not all(round_trips):
            filtered = [
                [
                    ids if ok else ids[:0]
                    for ids, ok in zip(side, round_trips, strict=True)
                ]
                for side in encoded
            ]
            a, b = map(TokenizedTexts, filtered, vocabs)
        # Boundary flags per byte offset: 1 where an A token ends, 2 where a B token ends, and 3 where both do.
        self._marks = np.zeros(sum(map(len, texts)) + 1, np.uint8)
        self._marks[a.ends] = 1
        self._marks[b.ends] += 2
        self._a, self._b = a, b
        self._closes_a, self._closes_b = (
            np.flatnonzero(self._marks[side.ends] == 3) for side in (a, b)
        )
        self.n_a = np.diff(a.bounds)
        self.n_b = np.diff(b.bounds)
        self.n_groups = np.diff(np.searchsorted(self._closes_a, a.bounds))
        self.n_links = self.n_a + self.n_b - self.n_groups

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token ids of every link. Exactly one link ends at each token boundary."""
        end_flags = self._marks[np.flatnonzero(self._marks > 0)]
        return (
            self._a.ids[counts_to_offsets(end_flags & 1)[:-1]],
            self._b.ids[counts_to_offsets(end_flags >> 1)[:-1]],
        )

    def written_groups(self, id_strings: pa.Array) -> list[bytes]:
        """Serialize each text's groups, e.g. `a1,a2|b1;a3|b2,b3`. `id_strings` holds each id with each separator."""
        a = self._a
        b = self._b
        n_separators = len(_SEPARATORS)
        indices_a = a.ids * n_separators
        indices_b = b.ids * n_separators
        indices_a[self._closes_a] += 1
        indices_b[self._closes_b] += 2
        # The output switches sides after a group's last A or B token. Positions count preceding tokens on both sides.
        is_switch = np.zeros(len(indices_a) + len(indices_b) + 1, bool)
        is_switch[self._closes_a + np.append(-1, self._closes_b)[:-1] + 2] = True
        is_switch[self._closes_a + self._closes_b + 2] = True
        is_b = np.logical_xor.accumulate(is_switch[:-1])
        merged = np.empty(len(is_switch) - 1, np.uint32)
        merged[np.flatnonzero(~is_b)], merged[np.flatnonzero(is_b)] = (
            indices_a,
            indices_b,
        )
        return [
            text[:-1]
            for text in _concat_binary_ranges(
                id_strings.take(merged), a.bounds + b.bounds
            ).to_pylist()
        ]


def _iter_alignments(
    batches: Iterator[pa.RecordBatch], tokenizers: Sequence
) -> Iterator[tuple[np.ndarray, Alignment]]:
    """Yield document ids with their alignment. Texts are encoded in large batches and aligned in small chunks."""
    vocabs = [tokenizer.spellings for tokenizer in tokenizers]
    for batch in chunks(batches, BATCH_BYTES):
        doc_ids, texts = batch["doc_id"].to_numpy(), [
            text and b" " + text for text in batch["text"].to_pylist()
        ]
        encoded = [tokenizer.encode(texts) for tokenizer in tokenizers]
        for start, stop in pairwise(
            counts_to_offsets(
                [len(chunk) for chunk in chunks([batch], _ALIGNMENT_CHUNK_BYTES)]
            )
        ):
            yield doc_ids[start:stop], Alignment(
                texts[start:stop], [ids[start:stop] for ids in encoded], vocabs
            )


def align_tokenizers(
    docs: DataFrame,
    path_a: str,
    path_b: str,
    keep: Callable[[bytes], str] = bytes.decode,
    spill_records: int = SPILL_RECORDS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Align each text, prefixed with a space, across two tokenizers (byte-level `.json` or SentencePiece models).

    Returns one row per document with token counts `n_a` and `n_b`, `n_groups`, `n_links`, and two link aggregates:
    `count_sum` sums the corpus-wide count of each link's id pair, and `n_best` counts the links whose pair is the most
    frequent for their B id, including ties. `groups` lists the ids, e.g. `a1,a2|b1;a3|b2,b3`. It is about four times
    the size of the text, so `keep` can be used to reduce it before it is stored.

    Texts that are null, empty or fail to round-trip through either tokenizer have no tokens: all counts are 0 and
    `groups` is empty. Duplicate texts are counted separately. `spill_records` and `fan_in` control task size and
    do not affect the result.
    """
    shared_tokenizers = [
        SharedTokenizer(docs.sparkSession, path) for path in (path_a, path_b)
    ]
    # Document rows and spill runs share one table so that texts are encoded only once.
    schema = StructType.fromDDL(f"{_ALIGNMENT_SCHEMA}, {RUN_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = [shared.get() for shared in shared_tokenizers]
        buffer = SpillBuffer(spill_records)
        vocab_size = max(len(tokenizer.spellings) for tokenizer in tokenizers)
        id_strings = pa.array(
            [f"{i}{sep}" for i in range(vocab_size) for sep in _SEPARATORS],
            pa.large_binary(),
        )
        for doc_ids, alignment in _iter_alignments(batches, tokenizers):
            groups = [
                keep(serialized) for serialized in alignment.written_groups(id_strings)
            ]
            columns = [
                doc_ids,
                alignment.n_a,
                alignment.n_b,
                alignment.n_groups,
                alignment.n_links,
                groups,
            ]
            yield pa.record_batch(
                [*columns, *[[None] * len(doc_ids)] * len(RUN_COLUMNS)], arrow_schema
            )
            buffer.add(doc_ids, alignment.n_links, *alignment.links())
            if buffer.is_full:
                yield pa.RecordBatch.from_pylist(list(buffer.spill()), arrow_schema)
        yield pa.RecordBatch.from_pylist(list(buffer.spill()), arrow_schema)

    combined = materialize(
        map_batches(
            prepare_arrow_input(deduplicate_documents(docs), "doc_id"),
            align_partition,
            schema,
        )
    )
    link_stats = aggregate_pair_counts_by_document(
        combined.where(F.col("radix").isNotNull()).select(*RUN_COLUMNS), fan_in
    )
    aligned = (
        combined.where(F.col("doc_id").isNotNull())
        .drop(*RUN_COLUMNS)
        .join(link_stats, "doc_id", "left")
        .fillna(0)
    )
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )
