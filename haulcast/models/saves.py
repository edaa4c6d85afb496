"""Training checkpoints for a single model."""

import logging
import time

from haulcast.sources.folders import Folder

log = logging.getLogger(__name__)

CHECKPOINT_INTERVAL_SECONDS = 30


class CheckpointStore:
    """Stores numbered checkpoint files in the subfolder `name`. The highest number is the latest.

    Each checkpoint is written atomically, and only then is this instance's previous one deleted. A run of any length
    therefore keeps one file, and can resume after an interruption at any point. Checkpoints from earlier runs are kept.
    """

    def __init__(self, parent: Folder, name: str):
        self.name, self._folder = name, parent / name
        self._own: str | None = None
        self._saved_at = time.monotonic()

    @property
    def is_due(self) -> bool:
        return time.monotonic() - self._saved_at >= CHECKPOINT_INTERVAL_SECONDS

    def latest(self) -> bytes | None:
        if not (filenames := self._folder.names()):
            return None
        log.info("Resuming from %s/%s", self._folder.path, filenames[-1])
        return self._folder.read_bytes(filenames[-1])

    def add(self, state: bytes) -> None:
        sequence_no = (
            max(
                (int(name.removesuffix(".npz")) for name in self._folder.names()),
                default=0,
            )
            + 1
        )
        previous_filename = self._own
        filename = f"{sequence_no:09d}.npz"
        self._folder.publish(filename, state)
        self._own, self._saved_at = filename, time.monotonic()
        if previous_filename:
            (self._folder / previous_filename).remove()
