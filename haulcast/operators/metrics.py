"""Prediction error metrics. Every operator reads the `actual` and `predicted` columns and groups by `keys`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.bins import bin_number
from haulcast.functions.losses import underestimate_penalty_factor
from haulcast.functions.values import all_not_null
from haulcast.operators.histograms import compute_histogram
from haulcast.operators.ordered import with_group_row_number
from haulcast.operators.quantiles import aggregate_with_quantile


def is_real_cycle() -> Column:
    """Return a predicate for rows with measured fuel consumption, as opposed to pro-rated snapshots."""
    return F.col("origin") == "cycle"


def absolute_error() -> Column:
    return F.abs(F.col("predicted") - F.col("actual"))


def _mse() -> Column:
    return F.avg(F.col("abs_error") * F.col("abs_error")).alias("mse")


def _n_under() -> Column:
    return F.count_if(F.col("predicted") < F.col("actual")).alias("n_under")


def with_errors(scores_df: DataFrame) -> DataFrame:
    """Drop rows where `actual` or `predicted` is null, and add `abs_error`."""
    return scores_df.filter(all_not_null(("actual", "predicted"))).withColumn(
        "abs_error", absolute_error()
    )


def with_row_sets(scores_df: DataFrame) -> DataFrame:
    """Tag every row with `row_set` 'all', and add a copy of each real cycle tagged 'cycle'."""
    row_sets = F.when(is_real_cycle(), F.lit(["all", "cycle"])).otherwise(
        F.lit(["all"])
    )
    return scores_df.withColumn("row_set", F.explode(row_sets))


def summarise_errors(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise the absolute error and count the underestimates per group.

    Includes MAE, MSE, the population and sample standard deviations, and the exact 0.95 quantile.
    """
    aggregates = [
        F.count("*").alias("n_rows"),
        _n_under(),
        F.avg("abs_error").alias("mae"),
        _mse(),
        F.stddev_pop("abs_error").alias("std_pop"),
        F.stddev_samp("abs_error").alias("std_sample"),
    ]
    return aggregate_with_quantile(
        with_errors(scores_df), keys, aggregates, "abs_error", 0.95, "q95"
    )


def with_direction_percentages(counts_df: DataFrame) -> DataFrame:
    """Add the percentages of under- and overestimates to a DataFrame with `n_under` and `n_rows`."""
    under_pct = 100.0 * F.col("n_under") / F.col("n_rows")
    return counts_df.withColumns({"under_pct": under_pct, "over_pct": 100 - under_pct})


def summarise_error_direction(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the percentages of under- and overestimates per group.

    The `legacy_` columns stay comparable with the old reports, which truncated the percentage and then added one.
    """
    counts_df = (
        with_errors(scores_df)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), _n_under())
    )
    legacy_pct = (F.floor(F.col("n_under") / F.col("n_rows") * 100) + 1).cast("int")
    return with_direction_percentages(counts_df).withColumns(
        {"legacy_under": legacy_pct, "legacy_over": 100 - legacy_pct}
    )


def compute_error_histogram(
    scores_df: DataFrame, keys: Sequence[str], row_key: Sequence[str], bins: int = 15
) -> DataFrame:
    """Compute a histogram of the absolute error, with each bin's percentage of its group."""
    histogram_df = compute_histogram(
        with_errors(scores_df), keys, "abs_error", bins, row_key
    )
    return histogram_df.withColumn(
        "pct", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*keys)) * 100
    )


def compute_batch_losses(
    scores_df: DataFrame, keys: Sequence[str], order_by: str, batch_size: int
) -> DataFrame:
    """Split each group into consecutive batches and compute each batch's loss, penalising underestimates."""
    numbered_df = with_group_row_number(
        with_errors(scores_df), keys, order_by, "_position"
    )
    batches_df = numbered_df.groupBy(
        *keys, F.expr(f"_position div {batch_size}").alias("batch_no")
    ).agg(F.count("*").alias("n_rows"), _n_under(), _mse())
    return batches_df.withColumn(
        "loss",
        F.col("mse") * underestimate_penalty_factor(F.col("n_under"), batch_size),
    )


def compute_calibration(
    scores_df: DataFrame, keys: Sequence[str], max_actual: float, bins: int
) -> DataFrame:
    """Bin `actual` from 0 to `max_actual` and return the mean actual and predicted values of each non-empty bin."""
    in_range_df = with_errors(scores_df).filter(F.col("actual").between(0, max_actual))
    bin_no = bin_number(F.col("actual"), F.lit(0.0), F.lit(max_actual / bins), bins)
    return in_range_df.groupBy(*keys, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_rows"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg("abs_error").alias("mae"),
    )
