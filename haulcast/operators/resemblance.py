"""Fidelity metrics that compare the distributions and correlations of synthetic data with its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.operators.correlation import compute_correlations
from haulcast.operators.drift import compute_drift
from haulcast.operators.scaling import Spread, compute_statistics
from haulcast.session import create_local_df

_MOMENTS_SCHEMA = (
    "column_no int, column_name string, n_source bigint, n_synthetic bigint, "
    "source_mean double, source_std double, synthetic_mean double, synthetic_std double"
)
_PAIR_KEY = ["column_name", "other"]


def _mean_and_std(stats: Spread) -> tuple[float | None, float | None]:
    return (stats.mean, stats.deviation) if stats.count else (None, None)


def compare_distributions(
    source: DataFrame, synthetic: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return per-column counts, means and population standard deviations of both datasets, plus two fidelity metrics.

    `distance` is the exact Kolmogorov-Smirnov distance, or null if either dataset is empty. `correlation_gap` is the
    exact maximum absolute difference in the column's correlation with any other column. Pairs whose correlation is
    undefined in either dataset are ignored; it is null if no pairs remain.
    """
    source_stats = compute_statistics(source, columns)
    synthetic_stats = compute_statistics(synthetic, columns)
    moments = [
        (
            i,
            name,
            source_stats[name].count,
            synthetic_stats[name].count,
            *_mean_and_std(source_stats[name]),
            *_mean_and_std(synthetic_stats[name]),
        )
        for i, name in enumerate(columns)
    ]
    distances = compute_drift(
        synthetic.select(*columns, F.lit(0).alias("_all")), source, columns, "_all"
    )
    source_corr, synthetic_corr = (
        compute_correlations(df, columns).filter("var1 != var2").drop("n_rows")
        for df in (source, synthetic)
    )
    pairs = source_corr.toDF(*_PAIR_KEY, "before").join(
        synthetic_corr.toDF(*_PAIR_KEY, "after"), _PAIR_KEY
    )
    correlation_gaps = pairs.groupBy("column_name").agg(
        F.expr("max(abs(after - before)) AS correlation_gap")
    )
    summary = create_local_df(source.sparkSession, moments, _MOMENTS_SCHEMA)
    summary = summary.join(
        distances.select("column_no", "distance"), "column_no", "left"
    ).drop("column_no")
    return summary.join(correlation_gaps, "column_name", "left")
