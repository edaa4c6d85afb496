"""Property-based tests for invariants that distributed computations must satisfy under any partitioning."""

from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulcast.models.bookkeeping import batch_by_weight_budget
from haulcast.operators.scaling import Spread

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
float_lists = st.lists(st.floats(-1e6, 1e6), max_size=20)


def compute_summary_stats(values: list[float]) -> Spread:
    return (
        Spread(len(values), min(values), max(values), np.mean(values), np.std(values))
        if values
        else Spread()
    )


@deterministic_settings
@given(float_lists, float_lists)
def test_pooled_stats_match_stats_of_combined_values(left, right):
    assert vars(
        compute_summary_stats(left).pooled(compute_summary_stats(right))
    ) == pytest.approx(vars(compute_summary_stats(left + right)), abs=1e-6)


@deterministic_settings
@given(st.lists(st.integers(1, 100)))
def test_model_batches_preserve_order_and_stay_within_budget(sizes):
    batches = batch_by_weight_budget(((size, size) for size in sizes), 100)
    assert [size for batch in batches for size in batch] == sizes and all(
        sum(batch) <= 100 for batch in batches
    )
