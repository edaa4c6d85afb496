"""Tokenizers whose tokens map to the bytes of a text: byte-level BPE, and SentencePiece with byte fallback.

Both expect texts with a leading space, and treat special-token strings in the input as plain text.
"""

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from haulcast.llm.tokens import PROBE_TEXT, Encoder, FragmentCache

# Bytes that a byte-level vocabulary stores as their own Latin-1 character. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# SentencePiece does not distinguish this character from a space.
_SPACE_MARKER = "▁".encode()


class ByteLevelTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizers` JSON definition. `spellings` maps token ids to bytes."""

    def __init__(self, definition: bytes):
        config = json.loads(definition) | {"added_tokens": []}
        self._encoder = Encoder(json.dumps(config))
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens = (
            id_to_token.get(token_id, "").translate(codepoint_to_byte)
            for token_id in range(max(id_to_token) + 1)
        )
        self.spellings = pa.array(
            (token.encode("latin-1", "replace") for token in tokens), pa.large_binary()
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        return self._encoder.encode(texts)


class PieceTokenizer:
    """Tokenizer for a SentencePiece model, which adds its own leading space. `spellings` maps token ids to bytes.

    No token can span two bytes that are never adjacent in any piece, so texts are split there and encoded as fragments.
    If splitting nevertheless changes a model's token ids, it falls back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition, num_threads=1)
        pieces = [
            self._bytes_of(token_id) for token_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(pieces, pa.large_binary())
        byte_adjacency = np.zeros((256, 256), bool)
        for piece in pieces:
            byte_adjacency[list(piece[:-1]), list(piece[1:])] = True
        self._fragments = FragmentCache(self._encode_each, byte_adjacency)
        self._lead = len(self._model.encode("\n"))
        splits_at_newlines = not (
            byte_adjacency[ord("\n")].any() or byte_adjacency[:, ord("\n")].any()
        )
        (probe_ids,) = self._fragments.encode([f" {PROBE_TEXT}".encode()])
        self._may_cut = splits_at_newlines and probe_ids.tolist() == self._model.encode(
            PROBE_TEXT
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.encode().replace(_SPACE_MARKER, b" ")
        )

    def _encode_each(self, fragments: Sequence[str]) -> list[bytes]:
        """Encode each fragment with a temporary newline prefix, so the model's leading space does not attach to it."""
        encoded = self._model.encode([f"\n{fragment}" for fragment in fragments])
        return [np.array(ids[self._lead :], "<u4").tobytes() for ids in encoded]

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        if self._may_cut:
            return self._fragments.encode(
                [text.replace(_SPACE_MARKER, b" ") for text in texts]
            )
        return [
            np.array(self._model.encode(text[1:].decode(errors="replace")), "<u4")
            for text in texts
        ]


class SharedTokenizer:
    """A `.json` or SentencePiece tokenizer file, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._kind = (
            ByteLevelTokenizer if Path(path).suffix == ".json" else PieceTokenizer
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_bytes()}
        )

    def get(self) -> ByteLevelTokenizer | PieceTokenizer:
        """Return this worker's tokenizer. It is stored in the broadcast value, so later tasks reuse its cache."""
        broadcast_value = self._shared.value
        if "tokenizer" not in broadcast_value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_value["tokenizer"] = self._kind(broadcast_value["definition"])
        return broadcast_value["tokenizer"]
