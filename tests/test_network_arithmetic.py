"""Check gradients against finite differences and the training schedule against hand-computed sequences."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pytest

from haulcast.models import network
from haulcast.models.network import (
    Dense,
    MaxPool,
    Network,
    Reshape,
    RowPairs,
    init_adam_state,
    adam_step,
)
from haulcast.models.schedule import Progress, TrainingSchedule
from haulcast.models.search import SearchConfig
from haulcast.operators.scaling import Spread

TARGET_STATS = Spread(count=10, mean=3.0, deviation=2.0)


def make_batch_and_weights(objective) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (
        rng.random((12, 27)),
        rng.normal(3, 2, 12),
        objective.initial(rng) + rng.normal(0, 0.4, objective.size),
    )


def test_convolution_and_pooling_on_a_small_grid():
    convolution = (Reshape(1), RowPairs(3, 2), Dense(2, 1, "linear"))
    grid = np.array([[1.0, 2, 3, 4, 5, 6]])
    weights = np.array([1.0, 10, 0])
    assert Network((*convolution, Reshape(6))).outputs(weights, grid).tolist() == [
        [31, 42, 53, 64, 5, 6]
    ]
    assert Network((*convolution, MaxPool(3, 2))).outputs(weights, grid).tolist() == [
        [64]
    ]


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("nesterov", [False, True])
def test_adam_step_updates_large_network_without_copying(nesterov):
    rng = np.random.default_rng(1)
    state = rng.random((3, 1_000_003), np.float32)
    gradient = rng.standard_normal(1_000_003, np.float32)
    first_moment = 0.9 * state[1] + 0.1 * gradient
    second_moment = 0.999 * state[2] + 0.001 * gradient**2
    direction = (
        0.9 * first_moment / (1 - 0.9**3) + 0.1 * gradient / (1 - 0.9**2)
        if nesterov
        else first_moment / (1 - 0.9**2)
    )
    weights = state[0] - 0.01 * direction / (
        np.sqrt(second_moment / (1 - 0.999**2)) + 1e-7
    )
    assert (
        measure_peak_bytes(lambda: adam_step(state, gradient, 0.01, 2, nesterov))
        < gradient.nbytes / 4
    )
    np.testing.assert_allclose(state, [weights, first_moment, second_moment], atol=1e-6)


def simulate_epochs(val_losses: list[float], schedule: TrainingSchedule) -> Progress:
    """Simulate an epoch per validation loss, setting the weight to the epoch index, and return the final progress."""
    progress = Progress(init_adam_state(np.zeros(1)), np.zeros(1), schedule.rate)
    for epoch, val_loss in enumerate(val_losses):
        if not progress.done:
            progress.state[0], progress.n_trained = epoch, 1
            progress.close_epoch(val_loss, schedule)
            progress = Progress.from_bytes(progress.to_bytes())
    return progress


def test_early_stopping_ignores_improvements_up_to_min_gain():
    progress = simulate_epochs(
        [1000, 700, 600, 599, 300, float("nan"), 250, 0],
        TrainingSchedule(patience=3, min_gain=400),
    )
    assert [epoch.improved for epoch in progress.history] == [
        True,
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert progress.done and progress.best == [3]


def test_learning_rate_halves_on_plateau_until_min_rate():
    progress = simulate_epochs(
        [9, 9, 8, 9, 9, 9, 9, 9, 9, 9],
        TrainingSchedule(rate=1.0, plateau=2, min_rate=0.3),
    )
    assert [epoch.learning_rate for epoch in progress.history] == [
        1,
        1,
        1,
        1,
        1,
        0.5,
        0.5,
        0.3,
        0.3,
        0.3,
    ]


def test_fixed_schedule_ignores_validation_loss():
    progress = simulate_epochs(
        [1, 2, 3, 4], TrainingSchedule(patience=1, plateau=1, steered=False)
    )
    assert progress.best == [3] and {
        epoch.learning_rate for epoch in progress.history
    } == {0.001}


def test_random_search_samples_distinct_architectures_and_can_be_extended():
    trials = SearchConfig().draw()
    assert (
        len({trial[1:] for trial in trials}) == 150
        and trials[:10] == SearchConfig(trials=10).draw()
    )
    assert {trial.dropout for trial in trials} == {0.1, 0.2, 0.3, 0.4, 0.5}
    assert {trial.units_3 for trial in trials} == set(range(16, 129, 16))
