"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand`, they are stable across repartitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 20


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample in the open interval (0, 1). Different salts give independent samples."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 12)
    return (bits + 0.5) / float(2**52)


def normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(seed, f"{salt} radius", *keys)))
    return radius * F.cos(math.tau * uniform(seed, f"{salt} angle", *keys))
