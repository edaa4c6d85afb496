"""History tables loaded incrementally from the feeds, with one row per cycle or snapshot."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from haulcast.clock import RunClock
from haulcast.operators.merge import upsert
from haulcast.schema import HISTORY_KEYS
from haulcast.sources.feeds import CYCLES, SNAPSHOTS, Feed
from haulcast.sources.store import PartitionSpec, Run, StoredTable
from haulcast.sources.versions import precedence_order
from haulcast.sources.workspace import Workspace


@dataclass(frozen=True)
class History:
    """A history table keyed by truck and timestamp, and its source feed."""

    table: str
    feed: Feed

    @property
    def key(self) -> tuple[str, ...]:
        return HISTORY_KEYS[self.table]

    def stored(self, workspace: Workspace) -> StoredTable:
        return workspace.table(self.table, PartitionSpec(self.key[-1], self.key))

    def arrivals(self, workspace: Workspace, clock: RunClock) -> DataFrame:
        """Read the rows of the finalized files in the run's lookback window."""
        return workspace.arrivals(self.feed, clock.file_slots(self.feed.step)).drop(
            "file_path"
        )

    def merged(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return upsert(new_df, existing_df, self.key, precedence_order(self.table))

    def update(
        self,
        workspace: Workspace,
        new_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        run: Run | None = None,
        initial_df: DataFrame | None = None,
    ) -> DataFrame:
        """Write `merge(new_df, history)` and return the updated table.

        The first update starts from `initial_df`, which defaults to the source history. Later updates read and rewrite
        only the monthly partitions affected by `new_df`.
        """
        table = self.stored(workspace)
        if not table.exists():
            return table.replace(
                merge(
                    new_df,
                    workspace.source(self.table) if initial_df is None else initial_df,
                ),
                run,
            )
        affected_partitions = table.parts_of(new_df)
        return table.replace(
            merge(new_df, table.read(affected_partitions)), run, affected_partitions
        )

    def collect(self, workspace: Workspace, clock: RunClock) -> DataFrame:
        """Upsert the rows of the run's files into the stored history."""
        return self.update(
            workspace,
            self.arrivals(workspace, clock),
            self.merged,
            workspace.run_on(clock, ()),
        )


CYCLE_HISTORY = History("cycle_history", CYCLES)
SNAPSHOT_HISTORY = History("snapshot_history", SNAPSHOTS)
