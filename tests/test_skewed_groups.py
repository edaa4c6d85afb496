"""Check skew-handling operators against brute-force results, on data where one hot key has a third of the rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulcast.operators import ordered, skew
from haulcast.operators.intervals import BinnedTimeline
from haulcast.session import create_local_df
from tests.comparison import rows_of
from tests.plan_shapes import explain_plan
from tests.sample_data import timestamp_at_hour

RNG = np.random.default_rng(1)
KEYS = ["hot"] * 60 + [None] * 20 + [f"key{i % 25}" for i in range(100)]
# Each row has a key, a sort position (null once per skewed group) and a value (often null).
ROWS = [
    (
        key,
        None if i in (5, 65) else int(position) - 90,
        None if RNG.random() < 0.4 else int(RNG.integers(-50, 50)),
    )
    for i, (key, position) in enumerate(zip(KEYS, RNG.permutation(180), strict=True))
]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "key string, place bigint, value bigint")


def preceding_values(key, position) -> list:
    group = sorted(
        (row for row in ROWS if row[0] == key), key=lambda row: (row[1] is None, row[1])
    )
    return [value for _, _, value in group[: [row[1] for row in group].index(position)]]


def ignoring_nulls(agg_func):
    return lambda values: (
        agg_func(non_null)
        if (non_null := [value for value in values if value is not None])
        else None
    )


@pytest.mark.parametrize(
    ("running", "brute_force"),
    [
        (lambda: ordered.preceding_max(F.col("value")), ignoring_nulls(max)),
        (lambda: ordered.preceding_min(F.col("value")), ignoring_nulls(min)),
        (lambda: ordered.preceding_sum(F.col("value")), ignoring_nulls(sum)),
        (
            lambda: ordered.previous_row("value"),
            lambda values: {"value": values[-1]} if values else None,
        ),
    ],
    ids=["max", "min", "sum", "previous"],
)
def test_running_aggregates_match_brute_force(rows, either_plan, running, brute_force):
    actual = rows_of(
        ordered.with_running_aggregate(rows, ["key"], "place", "result", running()),
        "key",
        "place",
        "result",
    )
    assert len(actual) == len(ROWS)
    for key, position, result in actual:
        assert result == brute_force(preceding_values(key, position))


def test_skewed_group_is_split_across_window_partitions(spark, limit_groups):
    limit_groups(500)
    df = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("key"), "id"
    )
    # Discard the carry-over from earlier slices so the count measures the size of a single window partition.
    slice_row_count = ordered.Running(F.lit(1), F.sum, lambda acc, current: current)
    assert (
        ordered.with_running_aggregate(df, ["key"], "id", "seen", slice_row_count)
        .agg(F.max("seen"))
        .first()[0]
        < 800
    )


def test_global_row_numbers_are_consecutive(rows):
    numbered_df, row_count = ordered.with_global_row_number(
        rows, ["key", "place"], "row_no"
    )
    assert row_count == len(ROWS)
    assert [
        row_no for *_, row_no in rows_of(numbered_df, "key", "place", "row_no")
    ] == list(range(row_count))


def test_fold_in_order_stops_at_terminal_state(rows, either_plan):
    def append_position(acc, row):
        return F.when(F.size(acc) < 17, F.array_append(acc, row["place"])).otherwise(
            acc
        )

    non_null_df = rows.filter(F.col("place").isNotNull())
    initial_state = F.array().cast("array<bigint>")
    folded_df = ordered.fold_in_order(
        non_null_df,
        ["key"],
        "place",
        initial_state,
        append_position,
        lambda acc: F.size(acc) == 17,
    )
    expected = {
        key: sorted(row[1] for row in ROWS if row[0] == key and row[1] is not None)[:17]
        for key in KEYS
    }
    assert dict(rows_of(folded_df)) == expected


@pytest.mark.parametrize("bound", [1000, 3], ids=["broadcast", "salted"])
def test_lookup_join_is_correct_when_broadcast_or_salted(
    rows, limit_groups, monkeypatch, bound
):
    limit_groups(7)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", bound)
    counts_df = rows.groupBy("key").count().filter(~F.col("key").eqNullSafe("key0"))
    joined = rows_of(
        skew.join_lookup(rows, counts_df, ["key"], ["place"], "left"), "key", "count"
    )
    assert len(joined) == len(ROWS)
    assert all(
        count == (None if key == "key0" else KEYS.count(key)) for key, count in joined
    )


@pytest.mark.parametrize(
    "stray_point", [[], [(1, -440_000.5)]], ids=["one season", "decades"]
)
def test_interval_join_returns_each_match_exactly_once(spark, either_plan, stray_point):
    rng = np.random.default_rng(2)
    points = [(1, i / 8) for i in range(200)] + [
        (2 + hour % 4, hour) for hour in range(-100, 300)
    ]
    points += [(None, 5), *stray_point]
    intervals = [
        (int(rng.integers(1, 7)), start, start + int(rng.integers(-3, 60)))
        for start in range(-150, 350, 7)
    ]
    intervals += [
        (1, -500_000, 12),
        (2, -500_000, 500_000),
        (1, 24, 24),
        (None, 0, 10),
        (3, 9000, 9010),
    ]
    point_rows = [(entity, timestamp_at_hour(hour)) for entity, hour in points] + [
        (1, None)
    ]
    interval_rows = [
        (entity, timestamp_at_hour(start), timestamp_at_hour(end))
        for entity, start, end in intervals
    ] + [(1, None, timestamp_at_hour(9))]

    timeline = BinnedTimeline(
        create_local_df(spark, point_rows, "entity int, time timestamp"),
        "entity",
        "time",
    )
    pairs_df = timeline.within(
        create_local_df(
            spark, interval_rows, "entity int, start timestamp, end timestamp"
        ),
        "start",
        "end",
    )
    assert rows_of(pairs_df, "entity", "time", "start", "end") == sorted(
        (
            entity,
            timestamp_at_hour(hour),
            timestamp_at_hour(start),
            timestamp_at_hour(end),
        )
        for entity, hour in points
        for interval_entity, start, end in intervals
        if entity is not None and entity == interval_entity and start <= hour <= end
    )


def test_interval_join_salts_long_intervals_for_hot_key(spark):
    points_df = create_local_df(
        spark,
        [("hot", timestamp_at_hour(-20_000)), ("hot", timestamp_at_hour(0))],
        "key string, time timestamp",
    )
    intervals = [
        ("hot", timestamp_at_hour(-400_000), timestamp_at_hour(end))
        for end in range(-50, 50)
    ]
    intervals = create_local_df(
        spark, intervals, "key string, start timestamp, stop timestamp"
    )
    pairs_df = BinnedTimeline(points_df, "key", "time").within(
        intervals, "start", "stop"
    )
    assert pairs_df.count() == 150 and re.search(
        r"Left keys \[2\]: \[key#\d+, _salt#", explain_plan(pairs_df)
    )
