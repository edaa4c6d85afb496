"""Gap detection for per-entity time series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.values import all_not_null


def find_time_gaps(
    df: DataFrame, entity_col: str, time_col: str, step: timedelta
) -> DataFrame:
    """Return one row per run of consecutive empty time slots between an entity's first and last record.

    Records are deduplicated by slot before the window, so window partition size is bounded by the time range
    regardless of how often an entity reports: 17,520 rows per year for half-hour slots.
    """
    step_micros = step // timedelta(microseconds=1)
    micros = F.unix_micros(time_col)
    slots_df = df.filter(all_not_null((entity_col, time_col))).select(
        entity_col, (micros - F.pmod(micros, step_micros)).alias("slot")
    )
    lagged_df = slots_df.distinct().withColumn(
        "before", F.lag("slot").over(Window.partitionBy(entity_col).orderBy("slot"))
    )
    return lagged_df.filter(F.col("slot") - F.col("before") > step_micros).select(
        entity_col,
        F.timestamp_micros(F.col("before") + step_micros).alias("first_missing"),
        F.timestamp_micros(F.col("slot") - step_micros).alias("last_missing"),
        F.expr(f"(slot - before) div {step_micros} - 1").alias("n_slots"),
    )
