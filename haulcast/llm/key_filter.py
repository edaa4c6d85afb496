"""A blocked Bloom filter for 64-bit hashes (Putze et al., 2007), built with Spark and queried with NumPy.

Each key sets a few bits in one 64-bit word, so a lookup takes one memory access and the build takes one aggregation.
"""

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
# Cap the filter at 16 MB. Exceeding its capacity raises the false positive rate but never causes false negatives.
MAX_WORDS = 1 << 21

# The low bits of a key select the bit positions, six bits each. The remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def build_bloom_filter(keys_df: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """Build the filter's word array from the `key` column, which must hold hashes. An empty filter matches nothing."""
    n_keys = keys_df.count()
    words = np.zeros(min(n_keys // KEYS_PER_WORD + 1, max_words), np.int64)
    if n_keys:
        word_index = F.shiftrightunsigned("key", _WORD_SHIFT) % len(words)
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        indices, values = (
            keys_df.groupBy(word_index).agg(F.bit_or(mask)).toArrow().columns
        )
        words[indices.to_numpy()] = values.to_numpy()
    return words.view(np.uint64)


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    keys = keys.view(np.uint64)
    masks = reduce(
        or_, (np.uint64(1) << ((keys >> shift) & 63) for shift in _BIT_SHIFTS)
    )
    return words[(keys >> _WORD_SHIFT) % len(words)] & masks == masks
