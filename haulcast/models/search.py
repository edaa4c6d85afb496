"""Random hyperparameter search over three-layer architectures."""

import math
import random
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from statistics import fmean
from typing import NamedTuple

from haulcast.functions.draws import SEED
from haulcast.models.architectures import DROPOUT, normalised
from haulcast.models.network import Network
from haulcast.models.objectives import Regression
from haulcast.models.schedule import TrainingSchedule
from haulcast.models.shards import Fit
from haulcast.models.training import Trained, Trainer
from haulcast.operators.scaling import Scaler, Spread

# Search space: units per layer, activations, and the first layer's dropout rate.
UNITS = (range(64, 513, 16), range(32, 257, 16), range(16, 129, 16))
ACTIVATIONS = ("relu", "linear")
FIRST_DROPOUTS = (0.1, 0.2, 0.3, 0.4, 0.5)


class Trial(NamedTuple):
    """A candidate architecture. `activations` is a comma-separated list for the three hidden layers and the output."""

    trial_no: int
    units_1: int
    units_2: int
    units_3: int
    activations: str
    dropout: float

    @property
    def units(self) -> tuple[int, int, int]:
        return self.units_1, self.units_2, self.units_3

    def network(self, n_inputs: int) -> Network:
        return normalised(
            n_inputs,
            self.units,
            self.activations.split(","),
            (self.dropout, DROPOUT, DROPOUT),
        )


def _lowest_val_loss(fit: Trained) -> float:
    """Return the lowest finite validation loss, or infinity if the fit was never validated or diverged immediately."""
    losses = (epoch.val_loss for epoch in fit.progress.history)
    return min(
        (loss for loss in losses if loss is not None and math.isfinite(loss)),
        default=math.inf,
    )


def _summarise_fits(fits: Sequence[Trained]) -> tuple[float | None, Trained]:
    scores = list(filter(math.isfinite, map(_lowest_val_loss, fits)))
    return fmean(scores) if scores else None, min(fits, key=_lowest_val_loss)


@dataclass(frozen=True)
class SearchConfig:
    """Random search settings: sample `trials` architectures and train each one `fits` times."""

    trials: int = 150
    fits: int = 3
    schedule: TrainingSchedule = TrainingSchedule(
        epochs=150, batch_size=60, patience=25, min_gain=500.0, sync_steps=20
    )
    seed: int = SEED

    def draw(self) -> list[Trial]:
        """Sample distinct architectures. A longer search with the same seed starts with the same trials."""
        space_size = (
            math.prod(map(len, UNITS))
            * len(ACTIVATIONS) ** (len(UNITS) + 1)
            * len(FIRST_DROPOUTS)
        )
        if not 0 < self.trials <= space_size:
            raise ValueError(
                f"The number of trials must lie between 1 and {space_size}"
            )
        rng, sampled = random.Random(self.seed), {}
        while len(sampled) < self.trials:
            activations = ",".join(rng.choices(ACTIVATIONS, k=len(UNITS) + 1))
            params = (*map(rng.choice, UNITS), activations, rng.choice(FIRST_DROPOUTS))
            sampled.setdefault(params, Trial(len(sampled), *params))
        return list(sampled.values())

    def _fits_of(self, trial: Trial, scaler: Scaler, target: Spread) -> list[Fit]:
        objective = Regression(trial.network(len(scaler.features)), target)
        return [
            Fit(f"trial_{trial.trial_no}_{i}", objective, scaler, self.seed + i)
            for i in range(self.fits)
        ]

    def run(
        self, trials: Sequence[Trial], trainer: Trainer, scaler: Scaler, target: Spread
    ) -> Iterator[dict[Trial, tuple[float | None, Trained]]]:
        """Train the trials and yield their results as they complete.

        Each result is the mean of the fits' lowest validation losses (None if none is finite) and the best fit.
        """
        fits_by_name = {
            fit.name: (trial, fit)
            for trial in trials
            for fit in self._fits_of(trial, scaler, target)
        }
        pending = defaultdict(list)
        for finished_runs in trainer.train_as_they_end(
            [fit for _, fit in fits_by_name.values()]
        ):
            for run in finished_runs:
                pending[fits_by_name[run.fit.name][0]].append(run)
            if completed_trials := [
                trial for trial, runs in pending.items() if len(runs) == self.fits
            ]:
                yield {
                    trial: _summarise_fits(pending.pop(trial))
                    for trial in completed_trials
                }


QUICK_SEARCH = SearchConfig(
    trials=10, fits=1, schedule=replace(SearchConfig.schedule, epochs=10)
)
