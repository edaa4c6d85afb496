"""Sensor sources and their combinations. Any source can be unavailable, so each combination has its own model."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import all_not_null

# Sensor sources, in the order used in model names and feature lists.
SENSORS = ("gps", "loads", "mems", "specto")
ALL_SOURCES = ",".join(SENSORS)


def model_name(sensors: Iterable[str]) -> str:
    return "_".join(("modelo", *sensors))


FULL_MODEL = model_name(SENSORS)
MODEL_NAMES = tuple(
    model_name(subset)
    for size in range(len(SENSORS))
    for subset in combinations(SENSORS, size + 1)
)


@dataclass(frozen=True)
class SensorCombination:
    """A subset of sensors, with its model name, input features and a bitmask with one bit per sensor."""

    name: str
    features: tuple[str, ...]
    mask: int

    def is_covered_by(self, mask: int) -> bool:
        return mask & self.mask == self.mask


class SensorFeatures:
    """Maps each sensor to the features it provides."""

    def __init__(self, features: Mapping[str, Sequence[str]]):
        self._features = {sensor: tuple(features[sensor]) for sensor in SENSORS}

    @classmethod
    def from_table(cls, sensor_columns: DataFrame) -> "SensorFeatures":
        return cls(
            dict(
                sensor_columns.filter(F.col("sensor").isin(*SENSORS))
                .select("sensor", "features")
                .collect()
            )
        )

    def _combination(self, mask: int) -> SensorCombination:
        sensors = [sensor for bit, sensor in enumerate(SENSORS) if mask >> bit & 1]
        features = dict.fromkeys(
            name for sensor in sensors for name in self._features[sensor]
        )
        return SensorCombination(model_name(sensors), tuple(features), mask)

    def combination(self, sources: str = ALL_SOURCES) -> SensorCombination:
        """Return the combination of sensors in the comma-separated `sources`, ignoring unknown names."""
        source_names = sources.split(",")
        mask = sum(
            1 << bit for bit, sensor in enumerate(SENSORS) if sensor in source_names
        )
        if not mask:
            raise ValueError(f"'{sources}' names none of the sensors {ALL_SOURCES}")
        return self._combination(mask)

    def combinations(self, sources: str = ALL_SOURCES) -> list[SensorCombination]:
        """Return every non-empty subset of the known sensors in `sources`."""
        available_mask = self.combination(sources).mask
        return [
            self._combination(mask)
            for mask in range(1, available_mask + 1)
            if mask & available_mask == mask
        ]

    def mask(self, sources: str = ALL_SOURCES) -> Column:
        """Return a per-row bitmask of the `sources` whose features are all non-null."""
        available_mask = self.combination(sources).mask
        bits = [
            F.when(all_not_null(self._features[sensor]), 1 << bit).otherwise(0)
            for bit, sensor in enumerate(SENSORS)
            if available_mask >> bit & 1
        ]
        return reduce(add, bits)
