"""Data drift between live model inputs and the training distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.operators.ordered import preceding_sum, with_running_aggregate
from haulcast.operators.profiles import melt
from haulcast.operators.skew import join_lookup, null_safe_join
from haulcast.session import materialize


def compute_drift(
    live_df: DataFrame, training_df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compare the live and training distributions for each live period and `column_no`.

    Returns `n_rows`, `n_missing`, both means, `n_outside` (live values outside the training range), and the exact
    Kolmogorov-Smirnov `distance`. Rows are first aggregated into value counts, and the cumulative counts over the
    distinct values are computed in slices.
    """
    combined_df = melt(
        live_df, columns, period_col, F.lit(True).alias("is_live")
    ).unionByName(
        melt(training_df, columns, F.lit(False).alias("is_live")),
        allowMissingColumns=True,
    )
    counts_df = materialize(
        combined_df.groupBy("is_live", period_col, "column_no", "value").count()
    )
    keys = [period_col, "column_no"]
    n_non_null = F.when(F.col("value").isNotNull(), F.col("count"))
    mean = F.sum(F.col("value") * F.col("count")) / F.sum(n_non_null)
    live_stats = counts_df.filter("is_live").groupBy(*keys)
    live_stats = live_stats.agg(
        F.sum("count").alias("n_rows"),
        F.sum(n_non_null).alias("n_live"),
        mean.alias("live_mean"),
    )
    training_stats = counts_df.filter("NOT is_live").groupBy("column_no")
    training_stats = training_stats.agg(
        F.sum(n_non_null).alias("n_training"), mean.alias("training_mean")
    )
    totals_df = materialize(live_stats.join(training_stats, "column_no", "left"))

    value_counts = counts_df.filter(F.col("value").isNotNull()).groupBy(
        "column_no", "value"
    )
    value_counts = value_counts.agg(
        F.sum(F.when(F.col("is_live"), 0).otherwise(F.col("count"))).alias(
            "training_here"
        ),
        F.collect_list(
            F.when(
                F.col("is_live"),
                F.struct(period_col, F.col("count").alias("live_here")),
            )
        ).alias("periods"),
    )
    value_counts = materialize(value_counts)
    value_counts = with_running_aggregate(
        value_counts,
        ["column_no"],
        "value",
        "training_below",
        preceding_sum(F.col("training_here")),
    )
    ecdf_df = materialize(value_counts.select("*", F.inline("periods")).drop("periods"))
    ecdf_df = with_running_aggregate(
        ecdf_df, keys, "value", "live_below", preceding_sum(F.col("live_here"))
    )
    ecdf_df = ecdf_df.fillna(0, ["training_below", "live_below"])
    ecdf_df = join_lookup(
        ecdf_df, totals_df.dropna(subset="n_training"), keys, ["value"]
    )

    # The live empirical CDF only changes at live values, so the maximum distance occurs at or just before one of them.
    distances_df = ecdf_df.groupBy(*keys).agg(
        F.expr(
            "sum(if(training_below + training_here = 0 OR training_below = n_training, live_here, 0)) AS n_outside"
        ),
        F.expr(
            """max(greatest(
                abs(live_below / n_live - training_below / n_training),
                abs((live_below + live_here) / n_live - (training_below + training_here) / n_training))) AS distance"""
        ),
    )
    n_missing = (F.col("n_rows") - F.coalesce("n_live", F.lit(0))).alias("n_missing")
    drift_df = null_safe_join(totals_df, distances_df, keys, "left")
    return drift_df.select(
        *keys,
        "n_rows",
        n_missing,
        "live_mean",
        "training_mean",
        "n_outside",
        "distance"
    )
