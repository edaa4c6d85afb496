"""Build the clean tables and the training set from history tables and labels."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.operators.labelling import without_later_labels
from haulcast.operators.merge import union_tagged
from haulcast.operators.rules import (
    TRAINING_BOUNDED_COLUMNS,
    filter_valid_rows,
    cycle_training_rules,
    compute_rule_funnel,
    training_rules,
)
from haulcast.plans.common import with_measure_list
from haulcast.plans.labelling import HISTORY_TABLES, store_labels
from haulcast.schema import CYCLE_KEY, FEATURES, FLAGS, LABEL_KEY, MEASURES, TARGET
from haulcast.session import run_concurrently
from haulcast.sources.histories import CYCLE_HISTORY, SNAPSHOT_HISTORY
from haulcast.sources.workspace import Workspace

_VALUE_COLUMNS = (TARGET, "prev_quantity", *FLAGS, *MEASURES)

# The upstream tables that each table depends on.
_STAGE_INPUTS = {
    "cycle_history": (),
    "snapshot_history": (),
    "clean_cycles": ("cycle_history",),
    "labelled_snapshots": HISTORY_TABLES,
    "clean_snapshots": ("labelled_snapshots",),
    "training_set": ("clean_cycles", "clean_snapshots"),
}


def _store_stage(
    workspace: Workspace, clock: RunClock, name: str, df: DataFrame
) -> DataFrame:
    return workspace.table(name).replace(
        df, workspace.run_on(clock, _STAGE_INPUTS[name])
    )


def _store_clean_cycles(workspace: Workspace, clock: RunClock) -> DataFrame:
    cycles = workspace.read(
        "cycle_history", *CYCLE_KEY, *_VALUE_COLUMNS, required=TRAINING_BOUNDED_COLUMNS
    )
    return _store_stage(
        workspace,
        clock,
        "clean_cycles",
        filter_valid_rows(cycles, cycle_training_rules(clock.cycles_since)),
    )


def _store_clean_snapshots(workspace: Workspace, clock: RunClock) -> DataFrame:
    labels = without_later_labels(
        workspace.read("labelled_snapshots", *LABEL_KEY, *_VALUE_COLUMNS)
    )
    return _store_stage(
        workspace, clock, "clean_snapshots", filter_valid_rows(labels, training_rules())
    )


def _union_clean_rows(workspace: Workspace, features: Sequence[str]) -> DataFrame:
    def read_examples(table: str, ts_column: str) -> DataFrame:
        cast_exprs = (f"double({name}) AS {name}" for name in (TARGET, *features))
        return (
            workspace.table(table)
            .read()
            .selectExpr("entity", f"{ts_column} AS row_ts", "end_ts", *cast_exprs)
        )

    dfs_by_origin = {
        "cycle": read_examples("clean_cycles", "end_ts"),
        "snapshot": read_examples("clean_snapshots", "snap_ts"),
    }
    return union_tagged(dfs_by_origin, "origin")


def _store_training_set(workspace: Workspace, clock: RunClock) -> DataFrame:
    return _store_stage(
        workspace, clock, "training_set", _union_clean_rows(workspace, FEATURES)
    )


# Pipeline stages in dependency order, mapping each table to its writer. Stages within a group are independent.
_STAGES: tuple[dict[str, Callable[[Workspace, RunClock], DataFrame]], ...] = (
    {
        "cycle_history": CYCLE_HISTORY.collect,
        "snapshot_history": SNAPSHOT_HISTORY.collect,
    },
    {"clean_cycles": _store_clean_cycles, "labelled_snapshots": store_labels},
    {"clean_snapshots": _store_clean_snapshots},
    {"training_set": _store_training_set},
)


def _refresh_if_stale(
    workspace: Workspace,
    clock: RunClock,
    name: str,
    store: Callable[[Workspace, RunClock], DataFrame],
):
    if not workspace.table(name).written_by(
        workspace.run_on(clock, _STAGE_INPUTS[name])
    ):
        store(workspace, clock)


def _refresh_stale_stages(
    workspace: Workspace, clock: RunClock, stages: Sequence[dict]
) -> None:
    for group in stages:
        run_concurrently(
            workspace.spark,
            *(
                partial(_refresh_if_stale, workspace, clock, *stage)
                for stage in group.items()
            ),
        )


def get_current_training_set(
    workspace: Workspace, clock: RunClock, collect: bool = False
) -> DataFrame:
    """Refresh stale stages and return `training_set`. If `collect` is set, ingest the run's files first."""
    _refresh_stale_stages(workspace, clock, _STAGES if collect else _STAGES[1:])
    return workspace.table("training_set").read()


def get_current_clean_rows(
    workspace: Workspace, clock: RunClock, features: Sequence[str]
) -> DataFrame:
    """Refresh the clean tables if stale and return the training set's rows with the requested `features`."""
    _refresh_stale_stages(workspace, clock, _STAGES[1:-1])
    return _union_clean_rows(workspace, features)


def _report_table_sizes(workspace: Workspace, report_name: str, *names: str) -> None:
    """Report the row count and columns of stored tables. Counting reads only the file footers."""
    tables = {name: workspace.table(name).read() for name in names}
    sizes = {
        name: df.agg(
            F.count("*").alias("n_rows"), F.lit(" ".join(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    }
    workspace.report(report_name, union_tagged(sizes, "table_name").coalesce(1))


def clean_cycles(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Overwrite `clean_cycles` with recent, complete refuellings within the training bounds, with numeric flags."""
    workspace = Workspace(spark, source_dir, store_dir)
    clean_df = _store_clean_cycles(workspace, clock)
    _report_table_sizes(workspace, "clean_cycles", "clean_cycles")
    return with_measure_list(clean_df)


def clean_snapshots(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Overwrite `clean_snapshots` with complete snapshots within the training bounds, with numeric flags.

    Keeps one label per snapshot. The stored labels are rebuilt first unless this run already built them from the
    current history tables.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    _refresh_if_stale(workspace, clock, "labelled_snapshots", store_labels)
    clean_df = _store_clean_snapshots(workspace, clock)
    _report_table_sizes(workspace, "clean_snapshots", "clean_snapshots")
    return with_measure_list(clean_df)


def cleaning_funnel(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Count the cycles dropped by each validation rule of `clean_cycles`."""
    cycles = Workspace(spark, source_dir, store_dir).read("cycle_history")
    return compute_rule_funnel(cycles, cycle_training_rules(clock.cycles_since))


def refresh_training_set(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Build `training_set` from raw files: merge, label, clean, then union real cycles with labelled snapshots.

    Every stage's output is stored, so a rerun with the same clock and store resumes after the last completed stage.
    A stage counts as complete only while its upstream tables are unchanged.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    training_df = get_current_training_set(workspace, clock, collect=True)
    _report_table_sizes(workspace, "training_set_stages", *_STAGE_INPUTS)
    return training_df
