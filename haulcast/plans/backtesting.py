"""Backtest periodic retraining on historical data to measure how it would have performed."""

from datetime import UTC, date, datetime, time
from functools import partial, reduce
from itertools import batched
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.clock import SEASON_END, RunClock
from haulcast.functions.values import all_not_null
from haulcast.functions.wallclock import to_local_date
from haulcast.models.recipes import QUICK_FUEL_NETWORK, FuelRecipe, Recipe
from haulcast.models.training import Trainer
from haulcast.operators.metrics import summarise_errors, is_real_cycle
from haulcast.operators.scaling import Statistics, compute_statistics_by
from haulcast.operators.sensors import SensorFeatures
from haulcast.operators.splits import SplitFractions, with_split
from haulcast.plans.cleaning import get_current_training_set
from haulcast.plans.common import get_rehearsal_dir
from haulcast.plans.retraining import TRAINING_SET
from haulcast.schema import CYCLE_KEY, TARGET
from haulcast.session import run_concurrently, create_local_df, materialize
from haulcast.sources.workspace import Workspace

_MAX_CONCURRENT_MONTHS = 6
_SCHEMA = "entity long, end_ts timestamp, month_start date, n_known long, baseline double, actual double, predicted double"


def _backtest_month(
    rows: DataFrame,
    features: tuple[str, ...],
    clock: RunClock,
    recipe: Recipe,
    month: date,
) -> DataFrame:
    """Predict the month's cycles with a network trained on earlier data. Empty if fewer than two cycles had settled."""
    cutoff_ts = (
        datetime.combine(month, time.min, ZoneInfo(clock.zone)).astimezone(UTC)
        - clock.settling
    )
    history_df = with_split(
        rows.filter(F.col("end_ts") <= cutoff_ts),
        SplitFractions(test=0.0, validation=0.2),
        CYCLE_KEY,
    )
    if len(history_df.select(*CYCLE_KEY).distinct().take(2)) < 2:
        return create_local_df(rows.sparkSession, [], _SCHEMA)
    stats_by_split = compute_statistics_by(history_df, (TARGET, *features), ["split"])
    pooled_stats = Statistics.pooled(stats_by_split.values())
    if ("train",) not in stats_by_split:
        history_df = history_df.withColumn("split", F.lit("train"))
    train_stats = stats_by_split.get(("train",), pooled_stats)
    fit = recipe.fit(
        f"{month:%Y-%m}", train_stats.minmax_scaler(features), train_stats[TARGET]
    )
    (trained,) = Trainer(history_df, TRAINING_SET.key, recipe.schedule).train([fit])
    predictions = rows.filter(
        is_real_cycle() & (F.col("month_start") == month.isoformat())
    ).select(
        *CYCLE_KEY,
        "month_start",
        F.lit(pooled_stats[TARGET].count).cast("long").alias("n_known"),
        F.lit(pooled_stats[TARGET].mean).alias("baseline"),
        F.col(TARGET).alias("actual"),
        trained.model().prediction().alias("predicted"),
    )
    return materialize(predictions)


def backtest_retraining(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
    recipe: Recipe = FuelRecipe(),
) -> DataFrame:
    """Predict each local month's clean cycles with a network trained only on data settled by the start of that month.

    `baseline` is the mean target of the `n_known` training and validation rows. The `backtest_errors` report
    summarises errors by month. Does not modify the registry or the ledger.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    features = (
        SensorFeatures.from_table(workspace.read("sensor_columns"))
        .combination()
        .features
    )
    df = get_current_training_set(workspace, clock).filter(all_not_null(features))
    df = df.withColumn(
        "month_start", F.trunc(to_local_date(F.col("end_ts"), clock.zone), "month")
    )
    months = sorted(
        month
        for (month,) in df.filter(is_real_cycle())
        .select("month_start")
        .distinct()
        .collect()
    )
    tasks = [
        partial(_backtest_month, df, features, clock, recipe, month) for month in months
    ]
    results = [
        result
        for batch in batched(tasks, _MAX_CONCURRENT_MONTHS)
        for result in run_concurrently(spark, *batch)
    ]
    combined_df = reduce(
        DataFrame.unionByName, results, create_local_df(spark, [], _SCHEMA)
    )
    predictions = workspace.table("backtest_predictions").replace(combined_df)
    workspace.report("backtest_errors", summarise_errors(predictions, ["month_start"]))
    return predictions


def quick_backtest_retraining(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    clock: RunClock = SEASON_END,
) -> DataFrame:
    """Run `backtest_retraining` with narrower layers and fewer epochs, writing to the store's `rehearsal` directory."""
    return backtest_retraining(
        spark, source_dir, get_rehearsal_dir(store_dir), clock, QUICK_FUEL_NETWORK
    )
