"""Single-pass profiling of numeric columns.

Wide tables are unpivoted to `(column_no, value)` rows and partially aggregated in the scan stage. This keeps the
generated code small for any number of columns and shuffles only a few rows per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import to_double_array
from haulcast.operators.quantiles import sketch_quantiles
from haulcast.session import create_local_df


def melt(df: DataFrame, columns: Sequence[str], *id_cols: str | Column) -> DataFrame:
    """Unpivot `columns` to long format: `id_cols`, a zero-based `column_no` and `value`."""
    return df.select(
        *id_cols, F.posexplode(to_double_array(columns)).alias("column_no", "value")
    )


def _fill_missing_column_summaries(
    summary: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Replace `column_no` with `column_name`, returning one row per column even for empty input."""
    column_names = create_local_df(
        summary.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return (
        column_names.join(summary, "column_no", "left")
        .drop("column_no")
        .fillna(0, list(count_cols))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count, minimum and maximum of each double column."""
    columns = [name for name, dtype in df.dtypes if dtype == "double"]
    summary = (
        melt(df, columns)
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count("value")).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return _fill_missing_column_summaries(summary, columns, ["n_rows", "n_missing"])


def approx_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count and approximate quantiles of each column."""
    summary = sketch_quantiles(
        melt(df, columns), ["column_no"], "value", probabilities, "n_values"
    )
    return _fill_missing_column_summaries(summary, columns, ["n_values"])
