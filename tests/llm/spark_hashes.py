"""Spark's `xxhash64` in plain Python, for reference implementations that must make the same hash-based choices."""

import xxhash


def int32_bytes(number: int) -> bytes:
    return number.to_bytes(4, "little", signed=True)


def xxhash64(*values: int | bytes) -> int:
    """Hash the values as Spark does. Integers are treated as longs unless encoded with `int32_bytes`."""
    state = 42
    for value in values:
        encoded = (
            value.to_bytes(8, "little", signed=True)
            if isinstance(value, int)
            else value
        )
        state = xxhash.xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)
