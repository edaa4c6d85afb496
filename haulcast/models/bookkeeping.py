"""Helpers for fingerprinting jobs and batching models within a size limit."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame

from haulcast.functions.values import quote_identifier


def fingerprint(*inputs: object) -> str:
    """Return a short hash of `inputs`, so a checkpoint is only resumed by a job with the same inputs."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]


def content_digest(df: DataFrame) -> str:
    """Fingerprint the contents of a DataFrame. Row hashes are summed exactly, so row order does not matter."""
    hash_args = ", ".join(
        f"{quote_identifier(name)}, isnull({quote_identifier(name)})"
        for name in df.columns
    )
    return fingerprint(
        df.columns,
        *df.selectExpr("count(*)", f"sum(xxhash64({hash_args})::decimal(20))").first(),
    )


def batch_by_weight_budget[Item](
    sized_items: Iterable[tuple[Item, int]], max_weights: int
) -> list[list[Item]]:
    """Group models into batches of at most `max_weights` weights, preserving their order."""
    batches, remaining = [], 0
    for item, size in sized_items:
        if size > max_weights:
            raise ValueError(
                f"A model has {size} weights, but at most {max_weights} may be sent to the executors at once"
            )
        if size > remaining:
            batches.append([])
            remaining = max_weights
        batches[-1].append(item)
        remaining -= size
    return batches
