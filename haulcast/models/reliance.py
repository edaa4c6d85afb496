"""Permutation feature importance: a network's error when one feature at a time is permuted (Breiman, 2001).

Each row takes the permuted feature from the next row in a given order, and the last row wraps around to the first. This
cyclic shift is deterministic, preserves the feature's distribution, and moves each row only once regardless of the
number of features.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import to_double_array
from haulcast.models.scoring import Model
from haulcast.operators.matrices import to_matrix
from haulcast.operators.ordered import previous_row, with_running_aggregate
from haulcast.schema import TARGET

UNPERMUTED = -1


def _pair_with_next_row(
    df: DataFrame, models: Sequence[Model], order_col: str
) -> DataFrame:
    """Per `model_no`, pair each complete row's features and target (`own`) with the next row's (`following`)."""
    vectors = F.array(
        *(to_double_array((*model.features, TARGET)) for model in models)
    ).cast("array<array<double>>")
    samples_df = df.select(
        order_col, F.posexplode(vectors).alias("model_no", "following")
    )
    samples_df = samples_df.filter(F.forall("following", F.isnotnull))
    # Small enough to broadcast: one row per model.
    last_rows_df = F.broadcast(
        samples_df.groupBy("model_no").agg(
            F.max_by("following", order_col).alias("last")
        )
    )
    paired_df = with_running_aggregate(
        samples_df, ["model_no"], order_col, "before", previous_row("following")
    ).join(last_rows_df, "model_no")
    return paired_df.select(
        "model_no", F.coalesce("before.following", "last").alias("own"), "following"
    )


def compute_permutation_errors(
    df: DataFrame, models: Sequence[Model], order_col: str
) -> DataFrame:
    """Return `n_rows` and the mean absolute error `mae` per `model_no` and permuted `input_no`.

    The baseline has `input_no` set to `UNPERMUTED`. A model is scored on the rows that have the target and all its
    features, and is omitted if there are none. The column `order_col` must be numeric and unique per row.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model_nos = batch["model_no"].to_numpy()
            for model_no in np.unique(model_nos):
                rows, next_rows = (
                    to_matrix(batch[name].filter(model_nos == model_no))
                    for name in ("own", "following")
                )
                input_nos = np.arange(UNPERMUTED, rows.shape[1] - 1, dtype=np.int32)
                permuted_inputs = (
                    np.where(input_nos[1:] == i, next_rows[:, :-1], rows[:, :-1])
                    for i in input_nos
                )
                errors = [
                    np.abs(models[model_no].run(inputs)[:, 0] - rows[:, -1]).sum()
                    for inputs in permuted_inputs
                ]
                columns = (
                    np.full_like(input_nos, model_no),
                    input_nos,
                    np.full(len(input_nos), len(rows)),
                    errors,
                )
                yield pa.record_batch(
                    list(columns), ["model_no", "input_no", "n_rows", "error"]
                )

    sums_df = _pair_with_next_row(df, models, order_col).mapInArrow(
        score_batches, "model_no int, input_no int, n_rows long, error double"
    )
    mae = F.sum("error") / F.sum("n_rows")
    return sums_df.groupBy("model_no", "input_no").agg(
        F.sum("n_rows").alias("n_rows"), mae.alias("mae")
    )
