"""Logical run time and derived time ranges. Jobs never read the system clock, so runs are reproducible."""

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# The site's time zone, and the earliest local dates with usable cycle and snapshot data.
SITE_ZONE = "America/Santiago"
FIRST_CYCLE_DAY = datetime(2019, 11, 1)
FIRST_SNAPSHOT_DAY = datetime(2019, 11, 4)


@dataclass(frozen=True)
class Period:
    """Time range from `first` to `last`, inclusive. Open-ended if `last` is None."""

    first: datetime
    last: datetime | None = None

    def contains(self, column: str) -> Column:
        on_or_after_start = F.col(column) >= F.lit(self.first)
        return (
            on_or_after_start
            if self.last is None
            else on_or_after_start & (F.col(column) <= F.lit(self.last))
        )


@dataclass(frozen=True)
class SlotGrid:
    """Evenly spaced wall-clock times from `first` to `last`, inclusive. Ignores DST changes, as file names do."""

    first: datetime
    last: datetime
    step: timedelta

    def __post_init__(self):
        if self.step <= timedelta(0):
            raise ValueError(
                f"The step between slots must be positive, not {self.step}"
            )

    def __len__(self) -> int:
        return max(0, (self.last - self.first) // self.step + 1)

    def __iter__(self):
        return (self.first + i * self.step for i in range(len(self)))


@dataclass(frozen=True)
class RunClock:
    """Logical time and time zone of a run.

    Records receive corrections for a few days, so a run only trusts data that is at least `settling` old. It re-reads
    the files in the `lookback` window to pick up late arrivals.
    """

    run_time: datetime
    zone: str = SITE_ZONE
    settling: timedelta = timedelta(days=3)
    lookback: timedelta = timedelta(days=90)

    def __post_init__(self):
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def run_id(self) -> str:
        """Deterministic run identifier, used to detect completed stages on restart."""
        return f"{self.run_time.astimezone(UTC):%Y%m%dT%H%M%SZ}"

    @property
    def settled_until(self) -> datetime:
        return self.run_time.astimezone(UTC) - self.settling

    @property
    def cycles_since(self) -> datetime:
        return FIRST_CYCLE_DAY.replace(tzinfo=ZoneInfo(self.zone))

    @property
    def label_period(self) -> Period:
        return Period(
            FIRST_SNAPSHOT_DAY.replace(tzinfo=ZoneInfo(self.zone)), self.settled_until
        )

    def file_slots(self, step: timedelta) -> SlotGrid:
        """Return the time slots to collect files for, ending at local midnight on the settling cutoff date."""
        cutoff_date = (
            self.run_time.astimezone(ZoneInfo(self.zone)) - self.settling
        ).date()
        last_slot = datetime.combine(cutoff_date, time.min)
        return SlotGrid(last_slot - self.lookback, last_slot, step)


# Default clock for jobs: the final run of the 2019-20 season.
SEASON_END = RunClock(datetime(2020, 5, 10, 13, tzinfo=UTC))
