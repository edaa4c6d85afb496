"""Training hyperparameters and resumable training state."""

import io
import json
import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters of a training run; the defaults are those of the production networks.

    An epoch *improves* if its validation loss is more than `min_gain` below that of the last improving one. Training
    stops early `patience` epochs after the last improvement and keeps that epoch's weights. After `plateau` epochs
    without a new lowest validation loss, the learning rate is halved, down to `min_rate`. If `steered` is false, the
    validation loss is only reported: all epochs run at a constant learning rate and the final weights are kept.

    Up to `shards` replicas of the network each take `sync_steps` steps of `batch_size` rows, and are then averaged.
    None of these settings is adjusted for the size of the table or the cluster.
    """

    epochs: int = 800
    batch_size: int = 4096
    patience: int = 70
    min_gain: float = 400.0
    rate: float = 0.001
    plateau: int = 25
    min_rate: float = 0.0005
    nesterov: bool = False
    steered: bool = True
    shards: int = 256
    sync_steps: int = 3

    def __post_init__(self):
        if min(self.epochs, self.batch_size, self.shards, self.sync_steps) < 1:
            raise ValueError(
                "Epochs, batch size, shards and steps between averages must all be at least 1"
            )

    @property
    def hand_rows(self) -> int:
        """The chunk size: the number of rows that one shard trains on between averaging rounds."""
        return self.sync_steps * self.batch_size


class Epoch(NamedTuple):
    epoch_no: int
    loss: float
    val_loss: float | None
    learning_rate: float
    improved: bool


EPOCH_SCHEMA = (
    "epoch_no int, loss double, val_loss double, learning_rate double, improved boolean"
)


@dataclass
class Progress:
    """The state needed to resume one network's training exactly where it stopped.

    `state` holds the weights and the optimiser's moments after `steps` steps. The current epoch is at pass `pass_no`
    and has accumulated `loss_sum` over `n_trained` rows; once it wraps to pass 0, validation is pending. `mark` is the
    last improving validation loss, and `flat` counts the epochs since the `lowest` loss or the last learning rate
    reduction.
    """

    state: np.ndarray
    best: np.ndarray
    rate: float
    steps: int = 0
    pass_no: int = 0
    loss_sum: float = 0.0
    n_trained: int = 0
    mark: float = math.inf
    lowest: float = math.inf
    flat: int = 0
    done: bool = False
    history: list[Epoch] = field(default_factory=list)

    @property
    def best_epoch(self) -> Epoch | None:
        return next((epoch for epoch in reversed(self.history) if epoch.improved), None)

    @property
    def awaits_validation(self) -> bool:
        return self.pass_no == 0 and self.n_trained > 0

    def close_epoch(self, val_loss: float | None, schedule: TrainingSchedule) -> None:
        """Record the completed epoch and apply the schedule. Without validation rows, monitor the training loss."""
        loss, self.loss_sum, self.n_trained = self.loss_sum / self.n_trained, 0.0, 0
        monitored_loss = loss if val_loss is None else val_loss
        improved = not self.history or self.mark - monitored_loss > schedule.min_gain
        self.history.append(
            Epoch(len(self.history), loss, val_loss, self.rate, improved)
        )
        self.done = len(self.history) >= schedule.epochs
        if improved:
            self.mark = min(self.mark, monitored_loss)
        if improved or not schedule.steered:
            self.best = self.state[0].copy()
        if schedule.steered:
            self.done |= (
                self.history[-1].epoch_no - self.best_epoch.epoch_no
                >= schedule.patience
            )
            self.lowest, self.flat = (
                (monitored_loss, 0)
                if monitored_loss < self.lowest
                else (self.lowest, self.flat + 1)
            )
            if self.flat >= schedule.plateau:
                self.rate, self.flat = (
                    min(self.rate, max(self.rate / 2, schedule.min_rate)),
                    0,
                )

    def to_bytes(self) -> bytes:
        """Serialise to an `.npz` archive of plain arrays."""
        metadata = {
            name: value
            for name, value in vars(self).items()
            if name not in ("state", "best")
        }
        archive = io.BytesIO()
        np.savez(
            archive, figures=json.dumps(metadata), state=self.state, best=self.best
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Progress":
        archive = np.load(io.BytesIO(content))
        metadata = json.loads(archive["figures"].item())
        metadata["history"] = [Epoch(*epoch) for epoch in metadata["history"]]
        return cls(archive["state"], archive["best"], **metadata)
