"""Partition pruning and predicate pushdown for reading the snapshots of a set of cycles."""

from datetime import UTC, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.operators.skew import join_lookup
from haulcast.sources.workspace import Workspace

# A cycle exceeds this duration only if its start timestamp is invalid.
MAX_CYCLE_DAYS = 62
# Limits on the time ranges pushed down for Parquet row group skipping, and on the trucks in an IN filter.
_MAX_RANGES = 32
_MAX_LISTED_TRUCKS = 1000

_DAY_MICROS = timedelta(days=1) // timedelta(microseconds=1)


def _epoch_day_to_datetime(day: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=day)


def _build_day_filter(days: list[int]) -> Column:
    """Build a `snap_ts` filter for ascending UTC days, merging the closest ranges if there are too many."""
    largest_gap_indices = sorted(
        range(1, len(days)), key=lambda i: days[i - 1] - days[i]
    )[: _MAX_RANGES - 1]
    split_indices = [i for i in largest_gap_indices if days[i] - days[i - 1] > 1]
    condition = F.lit(False)
    for _, indices in groupby(
        range(len(days)),
        lambda i: sum(split_index <= i for split_index in split_indices),
    ):
        range_days = [days[i] for i in indices]
        condition |= (F.col("snap_ts") >= _epoch_day_to_datetime(range_days[0])) & (
            F.col("snap_ts") < _epoch_day_to_datetime(range_days[-1] + 1)
        )
    return condition


def read_snapshots_for_cycles(workspace: Workspace, cycles: DataFrame) -> DataFrame:
    """Read all snapshots that fall within the given cycles. The result may include some other snapshots.

    Cycles of valid duration are expanded to days, and only the matching monthly partitions are read. An invalid start
    timestamp would widen that to the full history, so the remaining days are scanned only for the affected trucks.
    """
    start_day, end_day = (
        F.floor(F.unix_micros(name) / _DAY_MICROS) for name in ("start_ts", "end_ts")
    )
    valid_df = cycles.filter((end_day - start_day).between(0, MAX_CYCLE_DAYS))
    days = sorted(
        day
        for (day,) in valid_df.select(F.explode(F.sequence(start_day, end_day)))
        .distinct()
        .collect()
    )
    months = {f"{_epoch_day_to_datetime(day):%Y-%m}" for day in days}
    day_filter = _build_day_filter(days)
    snapshots_df = workspace.read("snapshot_history", parts=months).filter(day_filter)

    outlier_trucks_df = (
        cycles.filter(end_day - start_day > MAX_CYCLE_DAYS)
        .select("entity")
        .dropna()
        .distinct()
    )
    truck_ids = [entity for (entity,) in outlier_trucks_df.take(_MAX_LISTED_TRUCKS + 1)]
    if not truck_ids:
        return snapshots_df
    remaining_df = workspace.read("snapshot_history").filter(~day_filter)
    if len(truck_ids) <= _MAX_LISTED_TRUCKS:
        return snapshots_df.unionByName(
            remaining_df.filter(f"entity IN ({', '.join(map(str, truck_ids))})")
        )
    return snapshots_df.unionByName(
        join_lookup(remaining_df, outlier_trucks_df, ["entity"], ["snap_ts"])
    )
