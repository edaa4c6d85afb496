"""Epoch log analysis. A *trial* evaluates one architecture over several *fits*. Logs may contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.operators.ordered import fold_in_order, with_group_row_number
from haulcast.operators.skew import join_lookup
from haulcast.session import materialize

FIT_KEY = ("trial_id", "fit_no")

# Trailing fractions of a learning curve to analyse separately, as (numerator, denominator).
TAIL_FRACTIONS = {
    "all": (1, 1),
    "three_quarters": (3, 4),
    "half": (1, 2),
    "third": (1, 3),
    "quarter": (1, 4),
}


def _count_epochs(epochs_df: DataFrame) -> DataFrame:
    return epochs_df.groupBy(*FIT_KEY).agg(F.count("*").alias("n_epochs"))


def get_tail_epochs(log_df: DataFrame) -> DataFrame:
    """Return each fit's trailing epochs, with one row per epoch and tail fraction that contains it."""
    epochs_df = materialize(
        log_df.select(*FIT_KEY, "epoch_no", "loss", "val_loss").distinct()
    )
    numbered_df = with_group_row_number(epochs_df, FIT_KEY, "epoch_no", "position")
    tail_sizes = [
        F.struct(
            F.lit(name).alias("tail_name"),
            F.expr(f"int(n_epochs * {num} div {denom})").alias("tail_size"),
        )
        for name, (num, denom) in TAIL_FRACTIONS.items()
    ]
    return (
        join_lookup(numbered_df, _count_epochs(epochs_df), FIT_KEY, ["epoch_no"])
        .select("*", F.inline(F.array(*tail_sizes)))
        .filter(F.col("n_epochs") - F.col("position") <= F.col("tail_size"))
        .select(*FIT_KEY, "tail_name", "epoch_no", "tail_size", "loss", "val_loss")
    )


def get_best_trials(log_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` trials with their `config`, ranked by the mean of their fits' lowest validation losses."""
    fits_df = log_df.groupBy(*FIT_KEY).agg(
        F.min("val_loss").alias("score"), F.min("epoch_no").alias("epoch_no")
    )
    trials_df = fits_df.groupBy("trial_id").agg(
        F.avg("score").alias("val_mse"),
        F.count("score").cast("int").alias("n_fits"),
        F.min("fit_no").alias("fit_no"),
        F.min_by("epoch_no", "fit_no").alias("epoch_no"),
    )
    # Round the mean so that floating-point noise from the summation order does not break ties.
    scored_df = trials_df.filter("n_fits > 0").withColumn(
        "standing", F.format_string("%.12e", "val_mse").cast("double")
    )
    best_df = scored_df.orderBy("standing", "trial_id").limit(top_n)
    sorted_trials = F.array_sort(
        F.collect_list(F.struct("standing", *trials_df.columns))
    )
    ranked_df = best_df.agg(sorted_trials.alias("trials")).select(
        F.posexplode("trials").alias("ahead", "trial")
    )
    ranked_df = ranked_df.select((F.col("ahead") + 1).alias("trial_rank"), "trial.*")
    # Join the configurations last to keep them out of the aggregation over the whole log.
    first_epochs_df = log_df.join(F.broadcast(ranked_df), [*FIT_KEY, "epoch_no"])
    return first_epochs_df.select(
        "trial_rank", "trial_id", "n_fits", "val_mse", "config"
    ).distinct()


def simulate_early_stopping(
    log_df: DataFrame, patience: int, min_delta: float
) -> DataFrame:
    """Simulate early stopping and return each fit's stop epoch, best epoch and number of epochs saved.

    An epoch counts as an improvement only if its loss is more than `min_delta` below that of the last improvement.
    This baseline depends on every earlier decision, so it needs a sequential fold rather than a running minimum.
    """
    epochs_df = materialize(log_df.select(*FIT_KEY, "epoch_no", "val_loss").distinct())
    initial_state = F.expr(
        "named_struct('walked', 0L, 'waited', 0, 'best_epoch', bigint(NULL), 'best_val_loss', double(NULL),"
        " 'last_epoch', bigint(NULL))"
    )

    def is_stopped(state: Column) -> Column:
        return state["waited"] >= patience

    def update_state(state: Column, epoch: Column) -> Column:
        best_loss = state["best_val_loss"]
        has_improved = epoch["val_loss"].isNotNull() & (
            best_loss.isNull() | (best_loss - epoch["val_loss"] > min_delta)
        )
        next_state = F.struct(
            (state["walked"] + 1).alias("walked"),
            F.when(has_improved, 0).otherwise(state["waited"] + 1).alias("waited"),
            F.when(has_improved, epoch["epoch_no"])
            .otherwise(state["best_epoch"])
            .alias("best_epoch"),
            F.when(has_improved, epoch["val_loss"])
            .otherwise(best_loss)
            .alias("best_val_loss"),
            epoch["epoch_no"].alias("last_epoch"),
        )
        return F.when(is_stopped(state), state).otherwise(next_state)

    final_states_df = fold_in_order(
        epochs_df, FIT_KEY, "epoch_no", initial_state, update_state, is_stopped
    )
    return final_states_df.join(_count_epochs(epochs_df), list(FIT_KEY)).select(
        *FIT_KEY,
        F.col("n_epochs").cast("int"),
        F.when(is_stopped(F.col("state")), F.col("state.last_epoch")).alias(
            "stop_epoch"
        ),
        "state.best_epoch",
        "state.best_val_loss",
        (F.col("n_epochs") - F.col("state.walked")).cast("int").alias("epochs_saved"),
    )
