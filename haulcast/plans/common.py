"""Input readers and output formatting helpers shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import to_double_array
from haulcast.operators.metrics import summarise_errors, with_direction_percentages
from haulcast.schema import FEATURES, MEASURES, TARGET
from haulcast.sources.workspace import Workspace


def get_rehearsal_dir(store_dir: str | None) -> str | None:
    """Return the store directory for quick runs. It is built from source data only, and production never reads it."""
    return store_dir and f"{store_dir}/rehearsal"


def with_measure_list(df: DataFrame, *trailing_columns: str) -> DataFrame:
    """Pack the 58 measures into a single `measures` array column, placed before `trailing_columns`.

    This makes results easier to read. Stored tables keep one column per measure to allow column pruning.
    """
    leading_columns = [
        name for name in df.columns if name not in (*MEASURES, *trailing_columns)
    ]
    return df.select(
        *leading_columns, to_double_array(MEASURES).alias("measures"), *trailing_columns
    )


def read_complete_rows(workspace: Workspace) -> DataFrame:
    """Read the rows of `feature_rows` where the target and all features are non-null."""
    return workspace.read("feature_rows", required=(TARGET, *FEATURES))


def select_scored_columns(df: DataFrame, *outputs) -> DataFrame:
    """Select the standard model job columns: key, split, the target as `actual`, and the model's outputs."""
    return df.select("row_id", "split", F.col(TARGET).alias("actual"), *outputs)


def summarise_errors_by_model(scored_df: DataFrame, *group_keys: str) -> DataFrame:
    """Summarise the errors of each `predicted_<model>` column."""
    prefix = "predicted_"
    prediction_columns = [
        F.col(name).alias(name.removeprefix(prefix))
        for name in scored_df.columns
        if name.startswith(prefix)
    ]
    unpivoted_df = scored_df.unpivot(
        ["actual", *group_keys], prediction_columns, "model", "predicted"
    )
    return with_direction_percentages(
        summarise_errors(unpivoted_df, ["model", *group_keys])
    )
