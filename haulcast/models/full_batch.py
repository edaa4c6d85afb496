"""Full-batch fine-tuning of a trained model."""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from haulcast.functions.losses import underestimate_penalty_factor
from haulcast.models.network import Network, init_adam_state, adam_step
from haulcast.models.scoring import Model
from haulcast.operators.matrices import RowBlocks
from haulcast.schema import TARGET

STEP_SCHEMA = "step_no int, mse double, n_under bigint, loss double"


def _compute_error_sums(
    network: Network, weights: Broadcast, block: np.ndarray
) -> tuple:
    """Return the row count, underestimate count, sum of squared errors and its gradient for one block.

    The block holds the target in its first column, followed by the scaled features.
    """
    outputs, backward = network.forward(weights.value, block[:, 1:], None)
    errors = outputs - block[:, :1]
    return (
        len(block),
        int((errors < 0).sum()),
        float(np.square(errors).sum()),
        backward(2 * errors)[1],
    )


def fine_tune(
    model: Model, df: DataFrame, steps: int, learning_rate: float
) -> tuple[Model, list[tuple]]:
    """Run full-batch Adam on complete rows, using the loss that penalises underestimates. The scaler stays fixed.

    The gradient is a sum over rows, so every step is one distributed aggregation and the partitioning does not
    matter. Returns the new model and a history of `STEP_SCHEMA` rows from step 0, which is empty if `df` is empty.
    """
    columns = [TARGET, *model.features]
    scaled_df = model.scaler.transform(df.select(*columns))
    state = init_adam_state(model.weights)
    history = []
    with RowBlocks(scaled_df, columns) as blocks:
        for step in range(steps + 1):
            weights_bc = df.sparkSession.sparkContext.broadcast(state[0])
            sums = blocks.total(
                partial(_compute_error_sums, model.network, weights_bc), state[0].nbytes
            )
            weights_bc.destroy()
            if sums is None:
                break
            n_rows, n_under, squared_error, gradient = sums
            penalty_factor = underestimate_penalty_factor(n_under, n_rows)
            history.append(
                (
                    step,
                    squared_error / n_rows,
                    n_under,
                    squared_error / n_rows * penalty_factor,
                )
            )
            if step < steps:
                adam_step(
                    state, gradient * (penalty_factor / n_rows), learning_rate, step + 1
                )
    return replace(model, weights=state[0]), history
