import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.functions import draws, losses, wallclock
from haulcast.functions.values import (
    parse_boolean,
    nullify_non_finite,
    sql_double_literal,
)
from haulcast.session import create_local_df
from tests.comparison import rows_of

ZONE = "America/Santiago"


def values(spark, *columns) -> tuple:
    return rows_of(
        spark.range(1).select(
            *(column.alias(f"c{i}") for i, column in enumerate(columns))
        )
    )[0]


def test_lookback_windows_cover_only_finalized_days():
    daily_slots = SEASON_END.file_slots(timedelta(days=1))
    half_hour_slots = SEASON_END.file_slots(timedelta(minutes=30))
    assert (daily_slots.first, daily_slots.last) == (
        datetime(2020, 2, 7),
        datetime(2020, 5, 7),
    )
    assert (len(daily_slots), len(half_hour_slots)) == (91, 4321)
    assert SEASON_END.label_period.first == datetime(2019, 11, 4, 3, tzinfo=UTC)
    assert SEASON_END.label_period.last == datetime(2020, 5, 7, 13, tzinfo=UTC)


def test_last_file_date_uses_site_time_zone():
    assert RunClock(datetime(2020, 5, 10, 2, tzinfo=UTC)).file_slots(
        timedelta(days=1)
    ).last == datetime(2020, 5, 6)
    with pytest.raises(ValueError, match="time zone"):
        RunClock(datetime(2020, 5, 10))


def test_dst_overlaps_and_gaps_resolve_to_standard_time(spark):
    hours_behind_utc = {
        datetime(2020, 4, 4, 22, 59, 59): 3,
        datetime(2020, 4, 4, 23, 0): 4,
        datetime(2020, 4, 4, 23, 30): 4,
        datetime(2019, 9, 7, 23, 30): 4,
        datetime(2019, 9, 8, 0, 30): 4,
        datetime(2019, 9, 8, 1, 0): 3,
        # 02:30 on this date is in the session time zone's DST gap. The second value converts to that time in UTC.
        datetime(2020, 3, 29, 2, 30): 3,
        datetime(2020, 3, 28, 23, 30, 0, 1): 3,
    }
    actual = values(
        spark,
        *(
            wallclock.to_instant(wallclock.wall_clock_literal(local_ts), ZONE)
            for local_ts in hours_behind_utc
        ),
    )
    assert actual == tuple(
        local_ts.replace(tzinfo=UTC) + timedelta(hours=hours)
        for local_ts, hours in hours_behind_utc.items()
    )


def test_format_wall_clock_ignores_session_time_zone(spark):
    instants = [
        datetime(2020, 3, 29, 5, 30, 7, 999_999, tzinfo=UTC),
        datetime(2019, 10, 27, 1, 30, tzinfo=UTC),
    ]
    formatted = (
        wallclock.format_wall_clock(wallclock.to_wall_clock(F.lit(instant), ZONE))
        for instant in instants
    )
    assert values(spark, *formatted) == ("29-03-2020 02:30:07", "26-10-2019 22:30:00")


def test_parse_wall_clock_accepts_only_valid_timestamps_in_supported_formats(spark):
    valid = {
        "29-02-2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "2019-09-08": datetime(2019, 9, 8),
    }
    invalid = [
        "29-02-2019 00:00:00",
        "01-01-2019 24:00:00",
        "01-01-2019 00:00:60",
        "1-1-2019 0:0:0",
        "2019-09-08\n",
        "NaT",
    ]
    parsed = values(
        spark, *(wallclock.parse_wall_clock(F.lit(text)) for text in [*valid, *invalid])
    )
    assert parsed == (*valid.values(), *[None] * len(invalid))


def test_non_finite_values_are_nullified_or_dropped(spark):
    numbers = [-1.5, 1e308, math.nan, math.inf, -math.inf, None]
    df = create_local_df(
        spark,
        zip(range(6), numbers, reversed(numbers), strict=True),
        "no int, `x y` double, z double",
    )
    assert rows_of(nullify_non_finite(df), "x y") == [(-1.5,), (1e308,), *[(None,)] * 4]
    assert rows_of(nullify_non_finite(df, ["x y"])) == [
        (0, -1.5, None),
        (1, 1e308, None),
    ]


def test_sql_double_literal_round_trips(spark):
    numbers = (0.1, -1e-300, 1e22, 1 / 3, -math.inf)
    assert (
        values(spark, *(F.expr(sql_double_literal(number)) for number in numbers))
        == numbers
    )


def test_parse_boolean_requires_exact_match(spark):
    texts = ["True", "False", "true", "True ", "1", "nan", ""]
    assert values(spark, *(parse_boolean(F.lit(text)) for text in texts)) == (
        True,
        False,
        *[None] * 5,
    )


def test_random_draws_match_distribution_and_are_partition_independent(spark):
    columns = [
        draws.uniform(20, "a", "id").alias("u"),
        *(draws.normal(20, name, "id").alias(name) for name in "xy"),
    ]
    samples, partitioned_samples = (
        spark.range(0, 20_000, 1, n_partitions).select(*columns).toPandas()
        for n_partitions in (1, 7)
    )
    assert samples.equals(partitioned_samples)
    np.testing.assert_allclose(samples.mean(), [0.5, 0, 0], atol=0.03)
    np.testing.assert_allclose(samples.cov(), np.diag([1 / 12, 1, 1]), atol=0.04)
    assert (samples.x.abs() > 1.96).mean() == pytest.approx(0.05, abs=0.006)


def test_autoencoder_loss_terms(spark):
    one_hot = F.lit([1.0, 0.0])
    zeros = F.lit([0.0, 0.0])
    actual = values(
        spark,
        losses.gaussian_kl(one_hot, zeros),
        losses.bernoulli_nll(one_hot, F.lit([0.5, 0.5])),
        losses.bernoulli_nll(one_hot, zeros),
        losses.reparameterize(F.lit(1.0), F.lit(math.log(4)), F.lit(-3.0)),
    )
    assert actual == pytest.approx((0.5, 2 * math.log(2), -math.log(1e-7), -5))
