"""Cached tokenization with a `tokenizers` vocabulary, several times faster than calling the library directly.

Typical BPE tokenizers never merge across the start of a whitespace run, or merge a letter with a following comma or
full stop. Texts are split into *fragments* at those boundaries, each distinct fragment is tokenized once, and the
fragments' token IDs are concatenated to encode each text.
"""

import hashlib
import os
from collections.abc import Callable, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from haulcast.llm.words import is_space, counts_to_offsets

# Bytes of text encoded per batch, and each worker's cache size limit per vocabulary.
BATCH_BYTES = 2 << 20
MEMORY_BYTES = 64 << 20
# Used to check that fragment-based encoding matches whole-text encoding.
PROBE_TEXT = " It's 3.14,  or.\tso,:\n\nÉté   中文 a\N{NO-BREAK SPACE}  b \r\n  Σ x \n"

_CACHE_SCHEMA = pa.schema([("fragment", pa.large_binary()), ("ids", pa.large_binary())])
_MAX_CACHE_CHUNKS = 256
_FRAGMENTS_PER_CALL = 200
_SEPARATOR = " \x01"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def _fragments(
    texts: Sequence[bytes], no_split_pairs: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of fragments and return it with each text's offsets into that array."""
    data = b"".join(texts)
    text_offsets = counts_to_offsets([len(text) for text in texts])
    values = np.frombuffer(data, np.uint8)
    space_mask = is_space(values)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = space_mask[2:] & ~space_mask[1:-1]
    for value in _WIDE_SPACE_BYTES:
        is_boundary[2:-1] &= values[:-2] != value
    after_letter = (values[:-1] >= ord("a")) & (values[:-1] <= ord("z"))
    is_boundary[1:-1] |= after_letter & (
        (values[1:] == ord(",")) | (values[1:] == ord("."))
    )
    if no_split_pairs is not None:
        candidates = np.flatnonzero(is_boundary)
        is_boundary[candidates] = ~no_split_pairs[
            values[candidates - 1], values[candidates]
        ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, text_offsets)


class FragmentCache:
    """Encodes texts fragment by fragment, caching the token IDs of each fragment.

    `encode_fragments` returns the token IDs of uncached fragments as bytes. Texts are never split between bytes
    x and y where `no_split_pairs[x, y]` is true.
    """

    def __init__(
        self,
        encode_fragments: Callable[[Sequence[str]], list[bytes]],
        no_split_pairs: np.ndarray | None = None,
    ):
        self._encode_each = encode_fragments
        self._joined = no_split_pairs
        self._memory = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        fragments, text_offsets = _fragments(texts, self._joined)
        dict_array = fragments.dictionary_encode()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        token_offsets = (
            counts_to_offsets(pc.binary_length(encoded).to_numpy())[text_offsets] // 4
        )
        ids = np.frombuffer(encoded.buffers()[2], "<u4", token_offsets[-1])
        return [ids[start:stop] for start, stop in pairwise(token_offsets)]

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        """Return each fragment's token IDs as bytes. The cache grows in Arrow chunks to avoid a full copy per batch."""
        match_indices = pc.index_in(self._memory["fragment"], unique_fragments)
        cached_ids = self._memory["ids"].filter(match_indices.is_valid())
        positions = np.full(len(unique_fragments), -1)
        positions[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        cache_misses = unique_fragments.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(cache_misses))

        batches = batched(
            (
                fragment.decode(errors="replace")
                for fragment in cache_misses.to_pylist()
            ),
            _FRAGMENTS_PER_CALL,
        )
        new_ids = pa.array(
            (ids for batch in batches for ids in self._encode_each(batch)),
            pa.large_binary(),
        )
        if (
            len(cache_misses)
            and self._memory.nbytes + cache_misses.nbytes + new_ids.nbytes
            <= MEMORY_BYTES
        ):
            new_cache = pa.concat_tables(
                [self._memory, pa.table([cache_misses, new_ids], schema=_CACHE_SCHEMA)]
            )
            self._memory = (
                new_cache.combine_chunks()
                if new_cache["ids"].num_chunks > _MAX_CACHE_CHUNKS
                else new_cache
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)


class Encoder:
    """Encodes texts by fragments, without adding special tokens.

    Falls back to whole-text encoding if splitting would change the tokenizer's output.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fragments = FragmentCache(self._encode_each)
        self._separator = self._encode_whole(_SEPARATOR)
        self._may_cut = self._ignores_cuts()

    def _ignores_cuts(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("so, it ends.")) == 5
            and all(
                len(_fragments([token.content.encode()])[0]) == 1
                for token in added_tokens
            )
            and len(self._separator) > 0
            and np.array_equal(
                self._fragments.encode([PROBE_TEXT.encode()])[0],
                self._encode_whole(PROBE_TEXT),
            )
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text as little-endian unsigned 32-bit integers."""
        if self._may_cut:
            return self._fragments.encode(texts)
        return [self._encode_whole(text.decode(errors="replace")) for text in texts]

    def _encode_each(self, fragments: Sequence[str]) -> list[bytes]:
        """Encode fragments, using one tokenizer call for all that can be safely joined with the separator."""
        batchable = [
            text
            for text in fragments
            if text[0] in " \n" and not text[-1].isspace() and "\x01" not in text
        ]
        ids = self._encode_whole(_SEPARATOR.join([*batchable, ""]))
        end_offsets = 4 * (np.flatnonzero(ids == self._separator[-1]) + 1)
        data = ids.tobytes()
        separator_size = self._separator.nbytes
        parts = [
            data[start : stop - separator_size]
            for start, stop in pairwise([0, *end_offsets.tolist()])
        ]
        ids_by_fragment = (
            dict(zip(batchable, parts, strict=True))
            if len(parts) == len(batchable)
            else {}
        )
        return [
            ids_by_fragment.get(text) or self._encode_whole(text).tobytes()
            for text in fragments
        ]

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


class Vocabulary:
    """A tokenizer's JSON file, read on the driver and broadcast to the executors.

    `version` combines the file name with a content hash, so editing the vocabulary produces a new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_bytes()
        self.version = f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:8]}"
        self._shared = spark.sparkContext.broadcast({"definition": definition.decode()})

    def encoder(self) -> Encoder:
        """Return this worker's encoder. It is stored in the broadcast value so later tasks can reuse its cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark allocates one core per task, so disable tokenizer parallelism by default.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]
