"""Ingestion jobs for data in legacy formats or with legacy column names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulcast.clock import SEASON_END, RunClock
from haulcast.functions.values import to_double_array
from haulcast.operators.merge import union_tagged
from haulcast.plans.common import with_measure_list
from haulcast.schema import FEATURES, FLAGS, MEASURES, TABLE_SCHEMAS, TARGET
from haulcast.session import run_concurrently, materialize
from haulcast.sources.feeds import filter_by_slots
from haulcast.sources.folders import Folder
from haulcast.sources.histories import CYCLE_HISTORY, SNAPSHOT_HISTORY, History
from haulcast.sources.legacy_text import find_parse_errors, parse_exports
from haulcast.sources.pickled_frames import SUFFIX, read_pickled_frames
from haulcast.sources.spellings import COLUMN_ALIASES
from haulcast.sources.tables import read_table
from haulcast.sources.workspace import Workspace


def _schema_without(table: str, name: str) -> StructType:
    return StructType([field for field in TABLE_SCHEMAS[table] if field.name != name])


def _select_corrupt_files(df: DataFrame) -> DataFrame:
    return df.filter(F.col("error").isNotNull()).select("file_path", "error")


def _filter_readable_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("error").isNull()).drop("error")


def import_legacy_exports(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Parse the legacy text exports into the typed `legacy_cycles` table.

    Unreadable files and malformed lines are written to the `legacy_problems` report instead of failing the job.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    files = workspace.read("legacy_exports")
    workspace.report("legacy_problems", find_parse_errors(files))
    return workspace.table("legacy_cycles").replace(parse_exports(files, clock.zone))


def import_serialized_frames(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    trusted: bool = False,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Load a directory of pickled cycle DataFrames into the typed `imported_cycles` table.

    The directory must be marked `trusted`. With `skip_corrupt`, files that cannot be deserialised are listed in the
    `corrupt_frames` report instead of failing the job.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    schema = _schema_without("cycle_files", "file_path")
    df = read_pickled_frames(
        Folder(spark, source_dir),
        schema,
        trusted=trusted,
        skip_corrupt=skip_corrupt,
        aliases=COLUMN_ALIASES,
    )
    if skip_corrupt:
        df = materialize(df)
        workspace.report("corrupt_frames", _select_corrupt_files(df))
    valid_df = _filter_readable_rows(df).select(*TABLE_SCHEMAS["cycle_files"].names)
    return with_measure_list(workspace.table("imported_cycles").replace(valid_df))


def collect_pickled_feeds(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
    trusted: bool = False,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Merge pickled feeds into the cycle and snapshot histories, and return the union of both.

    Equivalent to `collect_cycles` and `collect_snapshots` for pickled DataFrames with any known column aliases.
    The source must be marked `trusted` and holds the date-partitioned directories `cycle_files` and `snapshot_files`.
    Missing history tables are bootstrapped from the source's `cycle_history` and `snapshot_history`, each a pickle
    or a directory of pickles. A corrupt file fails the job before anything is written; with `skip_corrupt`, it is
    listed in the `corrupt_frames` report instead.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    source = Folder(spark, source_dir)
    read = partial(
        read_pickled_frames,
        trusted=trusted,
        skip_corrupt=skip_corrupt,
        aliases=COLUMN_ALIASES,
    )
    histories = (CYCLE_HISTORY, SNAPSHOT_HISTORY)
    raw_dfs = {}
    for history in histories:
        feed, schema, pickle_file = (
            history.feed,
            TABLE_SCHEMAS[history.table],
            source / f"{history.table}{SUFFIX}",
        )
        file_names = [feed.file_name(slot) for slot in clock.file_slots(feed.step)]
        raw_dfs[feed.table] = read(source / feed.table, schema, names=file_names)
        if not history.stored(workspace).exists():
            raw_dfs[history.table] = read(
                pickle_file if pickle_file.exists() else source / history.table, schema
            )
    dfs = run_concurrently(
        spark, *(partial(materialize, df) for df in raw_dfs.values())
    )
    dfs = dict(zip(raw_dfs, dfs, strict=True))
    if skip_corrupt:
        corrupt_files = {name: _select_corrupt_files(df) for name, df in dfs.items()}
        workspace.report("corrupt_frames", union_tagged(corrupt_files, "folder"))

    def merge_feed(history: History) -> DataFrame:
        feed = history.feed
        history_df = dfs.get(history.table)
        updates = filter_by_slots(
            _filter_readable_rows(dfs[feed.table]), feed, clock.file_slots(feed.step)
        )
        updates = updates.withColumnRenamed("row_no", "line_id").drop("file_path")
        initial_df = (
            None
            if history_df is None
            else _filter_readable_rows(history_df).drop("file_path", "row_no")
        )
        merged_df = history.update(
            workspace, updates, history.merged, workspace.run_on(clock, ()), initial_df
        )
        return merged_df.withColumnRenamed(history.key[-1], "row_ts")

    merged_dfs = run_concurrently(
        spark, *(partial(merge_feed, history) for history in histories)
    )
    combined_df = union_tagged(
        {
            history.feed.name: df
            for history, df in zip(histories, merged_dfs, strict=True)
        },
        "feed",
    )
    columns = (
        "feed",
        "entity",
        "row_ts",
        "start_ts",
        "ref_ts",
        TARGET,
        "prev_quantity",
        *FLAGS,
        "prediction",
    )
    return with_measure_list(combined_df.select(*columns, *MEASURES))


def unite_legacy_training_tables(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    cycles: str = "prepared_cycles.parquet",
    snapshots: str = "prepared_snapshots.parquet",
) -> DataFrame:
    """Union the source's prepared tables of real `cycles` and labelled `snapshots`, and save them as `feature_rows`.

    Each table may use legacy or current column names, in any order. A missing column fails the job before it writes.
    The `feature_rows` report lists the columns and row count for each origin.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    schema = _schema_without("feature_rows", "origin")
    paths = {"cycle": cycles, "snapshot": snapshots}
    tables = {
        origin: read_table(spark, f"{source_dir}/{path}", schema, COLUMN_ALIASES)
        for origin, path in paths.items()
    }
    df = workspace.table("feature_rows").replace(
        union_tagged(tables, "origin").select(*TABLE_SCHEMAS["feature_rows"].names)
    )
    summary = df.groupBy("origin").agg(
        F.count("*").alias("n_rows"), F.lit(" ".join(df.columns)).alias("columns")
    )
    workspace.report("feature_rows", summary)
    return df.select(
        "row_id",
        "cycle_id",
        "origin",
        TARGET,
        to_double_array(FEATURES).alias("features"),
    )
