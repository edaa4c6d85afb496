"""Conversions between instants and wall-clock times, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_TIMESTAMP_PATTERN = r"^\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d:[0-5]\d\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def wall_clock_literal(dt: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def _epoch() -> Column:
    return wall_clock_literal(datetime(1970, 1, 1))


def wall_clock_epoch_seconds(local_ts: Column) -> Column:
    """Return exact wall-clock seconds since 1970-01-01. Avoids `timestamp_diff`, which uses the session time zone."""
    return (local_ts - _epoch()).cast("decimal(18, 6)")


def to_wall_clock(instant: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time in `zone`."""
    utc_ts = F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)


def to_local_date(instant: Column, zone: str) -> Column:
    return to_wall_clock(instant, zone).cast("date")


def to_instant(local_ts: Column, zone: str) -> Column:
    """Convert a wall-clock time to an instant. Times in a DST overlap or gap are interpreted as standard time."""

    def to_epoch_seconds(ts: Column) -> Column:
        return wall_clock_epoch_seconds(
            F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
        )

    # Spark resolves ambiguous times to DST. Converting the next hour and subtracting an hour gives the later instant.
    from_next_hour = to_epoch_seconds(local_ts + F.expr("INTERVAL 1 HOUR")) - 3600
    return F.timestamp_seconds(F.greatest(to_epoch_seconds(local_ts), from_next_hour))


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_wall_clock(text: Column) -> Column:
    """Parse 'dd-MM-yyyy HH:mm:ss', or 'yyyy-MM-dd' as midnight. Other formats and invalid dates return null."""

    def parse_int(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    zero = F.lit(0)
    day_first = F.try_make_timestamp_ntz(
        parse_int(7, 4),
        parse_int(4),
        parse_int(1),
        parse_int(12),
        parse_int(15),
        parse_int(18),
    )
    year_first = F.try_make_timestamp_ntz(
        parse_int(1, 4), parse_int(6), parse_int(9), zero, zero, zero
    )
    return F.when(text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN), day_first).when(
        text.rlike(_ISO_DATE_PATTERN), year_first
    )


def format_wall_clock(local_ts: Column) -> Column:
    """Format as 'dd-MM-yyyy HH:mm:ss'. Avoids `date_format`, which shifts times in the session time zone's DST gap."""
    return F.regexp_replace(
        local_ts.cast("string"), r"^(.+)-(\d\d)-(\d\d) (.{8}).*", "$3-$2-$1 $4"
    )
