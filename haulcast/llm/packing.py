"""Pack tokenized documents into fixed-length training sequences using first-fit decreasing bin packing.

There are three steps: `tokenize_into_pieces` tokenizes and splits documents, `pack_pieces` assigns the pieces to
sequences, and `assemble_sequences` concatenates their token ids. Token ids are stored as little-endian unsigned
32-bit integers in a binary column.

Unlike the other operators, packing does not deduplicate its input, since a training mix repeats documents on
purpose. Rows with a null `doc_id` are packed as well.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED
from haulcast.llm.corpus import prepare_arrow_input, text_bytes
from haulcast.llm.frames import (
    map_batches,
    map_small_groups,
    running_total,
    broadcast_if_small,
)
from haulcast.llm.tokens import BATCH_BYTES, Vocabulary
from haulcast.llm.words import chunks, concat_ranges
from haulcast.operators.ordered import with_group_row_number
from haulcast.session import materialize

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
PIECES_PER_GROUP = 4096


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result every `capacity` tokens.

    Returns `doc_id`, `text_hash`, `start`, `length`, `doc_tokens` and `ids` per piece. A null or empty text produces
    one piece containing only `eos_id`.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    eos_bytes = eos_id.to_bytes(4, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, BATCH_BYTES):
            encoded = [
                ids.tobytes() + eos_bytes
                for ids in vocabulary.encoder().encode(chunk["text"].to_pylist())
            ]
            token_counts = np.array([len(ids) // 4 for ids in encoded])
            n_pieces = -(-token_counts // capacity)
            rows, starts = np.repeat(
                np.arange(len(chunk)), n_pieces
            ), capacity * concat_ranges(0, n_pieces)
            pieces = [
                encoded[row][4 * start : 4 * (start + capacity)]
                for row, start in zip(rows, starts, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "text_hash": chunk["text_hash"].take(rows),
                    "start": starts,
                    "length": np.minimum(token_counts[rows] - starts, capacity),
                    "doc_tokens": token_counts[rows],
                    "ids": pa.array(pieces, pa.binary()),
                }
            )

    texts = prepare_arrow_input(
        docs, F.col("doc_id").cast("long"), F.xxhash64(text_bytes()).alias("text_hash")
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, text_hash long, start long, length long, doc_tokens long, ids binary",
    )


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to the first bin with enough free space, yielding its bin index and offset.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    finding and updating a bin takes logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        yield node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = SEED,
) -> DataFrame:
    """Add `copy`, `sequence_id` and `offset` to the output of `tokenize_into_pieces`, each zero-based with no gaps.

    Documents are randomly assigned to groups of about `group_pieces` pieces. Each group is packed independently,
    longest piece first with ties broken randomly. Packing uses only the lengths, not the token ids. `copy`
    distinguishes duplicate rows so they can go to different groups. The result depends on the seed but not on the
    partitioning.

    Other columns are passed through, except that any with one of the three new names are overwritten.
    """
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        )
    )
    n_groups = max(math.ceil(indexed_pieces.count() / group_pieces), 1)
    lengths = indexed_pieces.select(
        "row", "piece.doc_id", "piece.text_hash", "piece.start", "piece.length"
    )
    numbered = with_group_row_number(
        lengths, ["doc_id", "text_hash", "start"], "row", "copy"
    )
    seeded_hash = F.xxhash64(F.lit(f"packing:{seed}"), "doc_id", "text_hash", "copy")
    bucketed = numbered.select(
        "row",
        "copy",
        "start",
        "length",
        seeded_hash.alias("draw"),
        F.pmod(seeded_hash, n_groups).alias("group"),
    )

    def pack_group(group: list[dict]) -> Iterator[dict]:
        group.sort(key=lambda piece: (-piece["length"], piece["draw"], piece["start"]))
        positions = first_fit([piece["length"] for piece in group], capacity)
        for piece, (bin_index, offset) in zip(group, positions, strict=True):
            yield piece | {"bin": bin_index, "offset": offset}

    assignments = map_small_groups(
        bucketed,
        ["group"],
        pack_group,
        "row long, copy long, group long, bin long, offset long",
    )
    assignments = materialize(assignments)
    bin_counts = (
        assignments.groupBy("group")
        .agg((F.max("bin") + 1).alias("bins"))
        .withColumn("draw", F.xxhash64("group"))
    )
    group_offsets = running_total(
        bin_counts, [], ["draw", "group"], F.col("bins"), "first"
    ).select("group", "first")
    new_columns = {
        "copy": F.col("copy"),
        "sequence_id": F.col("first") + F.col("bin"),
        "offset": F.col("offset"),
    }
    passthrough_columns = [
        F.col("piece")[name].alias(name)
        for name in pieces.columns
        if name not in new_columns
    ]
    joined = indexed_pieces.join(
        assignments.join(broadcast_if_small(group_offsets), "group"), "row"
    )
    return joined.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, padded `ids`, and its pieces' `doc_ids` and `offsets`.

    A sequence is padded to `capacity`, unless its length is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    n_pad_tokens = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pad_tokens.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
