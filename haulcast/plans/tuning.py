"""Network architecture search and analysis of epoch logs from earlier searches."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.models.bookkeeping import content_digest, fingerprint
from haulcast.models.registry import ModelRegistry
from haulcast.models.scoring import Model
from haulcast.models.search import QUICK_SEARCH, SearchConfig, Trial
from haulcast.models.training import Trainer
from haulcast.operators import learning_curves
from haulcast.operators.metrics import is_real_cycle
from haulcast.operators.scaling import compute_statistics
from haulcast.operators.splits import NETWORK_FRACTIONS, filter_split, with_split
from haulcast.plans.common import read_complete_rows, get_rehearsal_dir
from haulcast.schema import FEATURES, TARGET
from haulcast.session import create_local_df
from haulcast.sources.workspace import Workspace

SEARCHED_MODEL = "searched_network"
MAX_REPORTED_TRIALS = 10

_TRIAL_RESULT_FIELDS = "units_1 int, units_2 int, units_3 int, activations string, dropout double, val_mse double, test_mse double"
_TRIAL_RECORD_SCHEMA = f"trial_no int, {_TRIAL_RESULT_FIELDS}, model_version bigint"
_RANKING_SCHEMA = f"trial_no int, trial_rank int, {_TRIAL_RESULT_FIELDS}"


class _TrialResult(NamedTuple):
    """A completed trial. `test_mse` and `model_version` are only set if it was the best so far when it finished."""

    trial: Trial
    val_mse: float | None
    test_mse: float | None = None
    model_version: int | None = None

    def standing(self) -> tuple:
        return self.val_mse is None, self.val_mse, self.trial.trial_no


def _save_and_verify_model(
    registry: ModelRegistry, test: DataFrame, model: Model, run: str
) -> tuple[float | None, int]:
    """Register a model, verify that a reloaded copy gives the same test MSE, and return that MSE and the version."""
    versions = registry.add({SEARCHED_MODEL: model}, run)
    models = (model, registry.load(versions)[SEARCHED_MODEL])
    errors = test.select(
        *(
            (m.prediction() - F.col(TARGET)).alias(f"error{i}")
            for i, m in enumerate(models)
        )
    )
    original_mse, reloaded_mse = errors.agg(
        *(F.avg(F.col(name) ** 2) for name in errors.columns)
    ).first()
    if original_mse != reloaded_mse:
        raise RuntimeError(
            f"The test error changed from {original_mse} to {reloaded_mse} when the model was reloaded"
        )
    return reloaded_mse, versions[SEARCHED_MODEL]


def run_and_rank_trials(
    workspace: Workspace,
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    search: SearchConfig,
    report_name: str,
    save_best_model: Callable[[Model, str], tuple[float | None, int]] | None = None,
) -> DataFrame:
    """Run the trials not yet recorded in the store, rank all trials, and report the top ten.

    `save_best_model` is called with the model of each new best trial and returns its test MSE and version.
    """
    spark = workspace.spark
    train_stats = compute_statistics(filter_split(df, "train"), (TARGET, *features))
    trainer = Trainer(df, key, search.schedule, workspace.training_state)
    search_id = fingerprint(replace(search, trials=0), content_digest(df))
    trials_table = workspace.table(f"search_trials/{search_id}")
    results = (
        [
            _TrialResult(Trial(*row[:-3]), *row[-3:])
            for row in trials_table.read().collect()
        ]
        if trials_table.exists()
        else []
    )

    pending_trials = sorted(set(search.draw()) - {result.trial for result in results})
    for outcomes in search.run(
        pending_trials,
        trainer,
        train_stats.standard_scaler(features),
        train_stats[TARGET],
    ):
        batch_results = {
            trial: _TrialResult(trial, val_mse)
            for trial, (val_mse, _) in outcomes.items()
        }
        best_trial = min(
            [*results, *batch_results.values()], key=_TrialResult.standing
        ).trial
        if save_best_model and best_trial in batch_results:
            val_mse, best_fit = outcomes[best_trial]
            batch_results[best_trial] = _TrialResult(
                best_trial,
                val_mse,
                *save_best_model(
                    best_fit.model(), f"{search_id}-{best_trial.trial_no}"
                ),
            )
        records = [(*trial, *rest) for trial, *rest in batch_results.values()]
        trials_table.append(
            create_local_df(spark, records, _TRIAL_RECORD_SCHEMA).coalesce(1)
        )
        results += batch_results.values()

    ranking = [
        (
            result.trial.trial_no,
            rank,
            *result.trial[1:],
            result.val_mse,
            result.test_mse if rank == 1 else None,
        )
        for rank, result in enumerate(
            sorted(results, key=_TrialResult.standing), start=1
        )
    ]
    workspace.report_values(report_name, ranking[:MAX_REPORTED_TRIALS], _RANKING_SCHEMA)
    return create_local_df(spark, ranking, _RANKING_SCHEMA)


def search_architectures(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Run a random search over three-layer architectures on the real cycles and rank them by validation error.

    Trials are recorded as they finish, so rerunning a search on the same store and data skips completed trials, even
    with a higher trial count. Each new best model is registered as `searched_network`, so the highest version is the
    best model. The `best_architectures` report lists the top ten.
    """
    workspace = Workspace(spark, source_dir, store_dir)
    df = with_split(
        read_complete_rows(workspace).filter(is_real_cycle()), NETWORK_FRACTIONS
    )
    save_best_model = partial(
        _save_and_verify_model, ModelRegistry(workspace), filter_split(df, "test")
    )
    return run_and_rank_trials(
        workspace,
        df,
        ["row_id"],
        FEATURES,
        search,
        "best_architectures",
        save_best_model,
    )


def quick_architecture_search(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run `search_architectures` with fewer trials, fits and epochs, writing to the store's `rehearsal` directory."""
    return search_architectures(
        spark, source_dir, get_rehearsal_dir(store_dir), QUICK_SEARCH
    )


def top_trials(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    count: int = MAX_REPORTED_TRIALS,
) -> DataFrame:
    """Return the best architectures across all previously logged trials."""
    best_trials = learning_curves.get_best_trials(
        Workspace(spark, source_dir, store_dir).read("fit_epochs"), count
    )
    return best_trials.select("*", "config.*").drop("config")


def loss_history_tails(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each logged fit's full learning curve and progressively shorter tails that omit the large early losses."""
    return learning_curves.get_tail_epochs(
        Workspace(spark, source_dir, store_dir).read("fit_epochs")
    )


def replay_early_stopping(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    patience: int = 25,
    min_gain: float = 500.0,
) -> DataFrame:
    """Simulate early stopping on every logged fit and return its stopping epoch, best epoch and epochs saved."""
    return learning_curves.simulate_early_stopping(
        Workspace(spark, source_dir, store_dir).read("fit_epochs"), patience, min_gain
    )
