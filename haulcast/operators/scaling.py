"""Column statistics, and the min-max and standard scalers built from them.

MLlib's scalers differ in ways that affect stored models: they map a constant column to 0.5, use the sample standard
deviation, and let one missing value invalidate the row's entire feature vector.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.values import quote_identifier, sql_double_literal
from haulcast.operators.profiles import melt
from haulcast.session import create_local_df


@dataclass(frozen=True)
class Scaler:
    """Maps each feature's `lo` to 0 and `hi` to 1, without clipping. If they are equal, the feature is only shifted."""

    features: tuple[str, ...]
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    @property
    def span(self) -> tuple[float, ...]:
        return tuple(hi - lo or 1.0 for lo, hi in zip(self.lo, self.hi, strict=True))

    def scale(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.lo) / self.span

    def _project(self, df: DataFrame, expr_template: str) -> DataFrame:
        feature_exprs = {
            name: expr_template.format(
                x=quote_identifier(name),
                lo=sql_double_literal(lo),
                span=sql_double_literal(span),
            )
            for name, lo, span in zip(self.features, self.lo, self.span, strict=True)
        }
        output_cols = dict.fromkeys((*df.columns, *self.features))
        return df.selectExpr(
            *(
                f"{feature_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
                for name in output_cols
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values, preserving nulls."""
        return self._project(df, "({x} - {lo}) / {span}")

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        return self._project(df, "{lo} + {x} * {span}")


def rescale(df: DataFrame, source: Scaler, target: Scaler) -> DataFrame:
    """Convert features from one model's scaling to another's. Features are matched by name."""
    return target.transform(source.inverse_transform(df))


@dataclass(frozen=True)
class Spread:
    """Count, range, mean and population standard deviation of a column's values."""

    count: int = 0
    lo: float = 0.0
    hi: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0

    def pooled(self, other: "Spread") -> "Spread":
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / count
        variance = (
            (1 - weight) * self.deviation**2
            + weight * other.deviation**2
            + weight * (1 - weight) * delta**2
        )
        return Spread(
            count,
            min(self.lo, other.lo),
            max(self.hi, other.hi),
            self.mean + weight * delta,
            variance**0.5,
        )


class Statistics(dict[str, Spread]):
    """Summary statistics keyed by column name. A column with no values maps to an empty `Spread`."""

    SCHEMA = "feature string, n_values bigint, lo double, hi double, mean double, deviation double"

    def __missing__(self, name: str) -> Spread:
        return Spread()

    @classmethod
    def pooled(cls, groups: Iterable["Statistics"]) -> "Statistics":
        """Merge per-group statistics into overall statistics."""
        groups = list(groups)
        names = dict.fromkeys(name for group in groups for name in group)
        return cls(
            {
                name: reduce(Spread.pooled, (group[name] for group in groups))
                for name in names
            }
        )

    def minmax_scaler(self, features: Sequence[str]) -> Scaler:
        feature_stats = [self[name] for name in features]
        return Scaler(
            tuple(features),
            tuple(stats.lo for stats in feature_stats),
            tuple(stats.hi for stats in feature_stats),
        )

    def standard_scaler(self, features: Sequence[str]) -> Scaler:
        """Build a z-score scaler using the population standard deviation. Constant features map to 0."""
        feature_stats = [self[name] for name in features]
        means = tuple(stats.mean for stats in feature_stats)
        return Scaler(
            tuple(features),
            means,
            tuple(stats.mean + stats.deviation for stats in feature_stats),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, stats.count, stats.lo, stats.hi, stats.mean, stats.deviation)
            for name, stats in self.items()
        ]
        return create_local_df(spark, rows, self.SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Statistics":
        return cls({name: Spread(*stat_values) for name, *stat_values in df.collect()})


def compute_statistics_by(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> dict[tuple, Statistics]:
    """Compute per-group statistics in one pass. Results are collected, so `group_cols` must have low cardinality."""
    lo, hi = F.min("value"), F.max("value")
    # Special-case constant columns, where summation would introduce rounding error into the mean.
    mean = F.when(lo == hi, lo).otherwise(F.avg("value"))
    stddev = F.when(lo == hi, 0.0).otherwise(F.stddev_pop("value"))
    melted = melt(df, columns, *group_cols).filter(F.col("value").isNotNull())
    stats_by_group = {}
    for row in sorted(
        melted.groupBy(*group_cols, "column_no")
        .agg(F.count("*"), lo, hi, mean, stddev)
        .collect()
    ):
        group_key, (column_no, *stat_values) = (
            row[: len(group_cols)],
            row[len(group_cols) :],
        )
        stats_by_group.setdefault(group_key, Statistics())[columns[column_no]] = Spread(
            *stat_values
        )
    return stats_by_group


def compute_statistics(df: DataFrame, columns: Sequence[str]) -> Statistics:
    return compute_statistics_by(df, columns, ()).get((), Statistics())
