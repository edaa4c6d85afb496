"""Unicode script detection by code point range, and script-based word segmentation."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from haulcast.llm.words import counts_to_offsets, find_run_starts

# Unicode blocks for each script. Only letters are assigned a script; letters outside these blocks get OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": "0041-02FF 1D00-1DBF 1E00-1EFF 2C60-2C7F A720-A7FF FB00-FB06 FF21-FF5A",
    "Greek": "0370-03FF 1F00-1FFF",
    "Cyrillic": "0400-052F 1C80-1C8F A640-A69F",
    "Armenian": "0530-058F",
    "Hebrew": "0590-05FF FB1D-FB4F",
    "Arabic": "0600-06FF 0750-077F 0870-08FF FB50-FDFF FE70-FEFF",
    "Thaana": "0780-07BF",
    "Devanagari": "0900-097F",
    "Bengali": "0980-09FF",
    "Gurmukhi": "0A00-0A7F",
    "Gujarati": "0A80-0AFF",
    "Oriya": "0B00-0B7F",
    "Tamil": "0B80-0BFF",
    "Telugu": "0C00-0C7F",
    "Kannada": "0C80-0CFF",
    "Malayalam": "0D00-0D7F",
    "Sinhala": "0D80-0DFF",
    "Thai": "0E00-0E7F",
    "Lao": "0E80-0EFF",
    "Tibetan": "0F00-0FFF",
    "Myanmar": "1000-109F",
    "Georgian": "10A0-10FF 1C90-1CBF",
    "Hangul": "1100-11FF 3130-318F AC00-D7FF",
    "Ethiopic": "1200-139F",
    "Khmer": "1780-17FF",
    "Mongolian": "1800-18AF",
    "Kana": "3040-30FF 31F0-31FF FF66-FF9F",
    "Han": "3005-3007 3400-4DBF 4E00-9FFF F900-FAFF 20000-323AF",
}
# Script ids start at 1 and follow the order of SCRIPT_RANGES.
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1
_COMBINING_MARK = N_SCRIPTS


@cache
def character_table() -> np.ndarray:
    """Build a lookup table mapping each code point to `(lowercase code point << 8) | script id`."""
    characters = list(map(chr, range(sys.maxunicode + 1)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    scripts = np.full(len(characters), OTHER_SCRIPT, np.uint32)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in (block.split("-") for block in blocks.split()):
            scripts[int(first, 16) : int(last, 16) + 1] = script_id
    scripts[categories != "L"] = NO_LETTER
    scripts[categories == "M"] = _COMBINING_MARK
    return (
        np.array([ord(character.lower()[0]) for character in characters], np.uint32)
        << 8
        | scripts
    )


class ScriptWords:
    """A batch of UTF-8 texts split into words: runs of same-script letters and the combining marks that follow them.

    The words of text `i` are at indices `bounds[i]` to `bounds[i + 1]`. `starts` and `lengths` are measured in code
    points within that text. Words are lowercased and dictionary-encoded, and `spelling` holds each word's dictionary
    index. The dictionary entries are concatenated in `letters`, with their lengths in `sizes` and script ids in
    `scripts`.
    """

    def __init__(self, texts: Sequence[bytes], table: np.ndarray):
        decoded = [text.decode(errors="replace") for text in texts]
        entries = table[
            np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
        ]
        scripts = entries.astype(np.uint8)
        marks = np.flatnonzero(scripts == _COMBINING_MARK)
        scripts[marks] = scripts[
            np.maximum.accumulate(
                np.where(scripts[marks - 1] == _COMBINING_MARK, 0, marks - 1)
            )
        ]

        run_starts = find_run_starts(scripts)
        text_starts = counts_to_offsets([len(text) + 1 for text in decoded]) + 1
        is_word = scripts[run_starts[:-1]] != NO_LETTER
        starts = run_starts[:-1][is_word]
        self.lengths = np.diff(run_starts)[is_word]
        self.bounds = np.searchsorted(starts, text_starts)
        self.text_no = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.starts = starts - text_starts[self.text_no]

        buffers = [None, pa.py_buffer(4 * run_starts), pa.py_buffer(entries)]
        encoded = (
            pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
            .filter(is_word)
            .dictionary_encode()
        )
        dict_offsets = (
            np.frombuffer(
                encoded.dictionary.buffers()[1], np.int64, len(encoded.dictionary) + 1
            )
            // 4
        )
        dict_values = np.frombuffer(
            encoded.dictionary.buffers()[2], np.uint32, dict_offsets[-1]
        )
        self.spelling = encoded.indices.to_numpy()
        self.sizes = np.diff(dict_offsets)
        self.letters = dict_values >> 8
        self.scripts = dict_values[dict_offsets[:-1]].astype(np.uint8)
