import gc
import weakref
from datetime import date

import numpy as np
import pytest
from haulcast.models import registry as registry_module
from haulcast.models.registry import ModelRegistry
from haulcast.operators.sensors import FULL_MODEL
from haulcast.plans import backtesting, backtesting_sql, scoring, scoring_sql
from haulcast.plans.cleaning_sql import TRAINING_SET
from haulcast.sources.store import CommitLog
from haulcast.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, rows_of
from tests.plan_shapes import plan_operators
from tests.sample_data import (
    make_cycle,
    timestamp_at_hour,
    generate_feature_rows,
    write_source,
)

LEDGER = [
    dict(model_name="modelo_gps", mae_limit=500, model_version=1, mae=400),
    dict(model_name="modelo_loads", mae_limit=500, model_version=3, mae=1),
    dict(model_name="modelo_gps_loads", mae_limit=1),
    dict(model_name="modelo_mems", mae_limit=500, model_version=2, mae=400),
]


def stop(*_, **__):
    raise InterruptedError


def test_permuting_constant_feature_or_single_row_leaves_mae_unchanged(
    spark, tiny, tmp_path
):
    features_pdf = generate_feature_rows(40).assign(
        t_final=7.0, presion_total=np.nan, rpm=lambda pdf: pdf.rpm.where(pdf.index == 4)
    )
    source = write_source(tmp_path, tiny, feature_rows=features_pdf)
    result_df = scoring.production_permutation_importance(spark, source)
    assert_matches_sql(result_df, scoring_sql.PERMUTATION_IMPORTANCE, source)
    result_pdf = result_df.toPandas()
    assert set(result_pdf.n_rows) == {0, 1, 19} and result_pdf.mae.isna().equals(
        result_pdf.n_rows == 0
    )
    unchanged_pdf = result_pdf.query(
        "n_rows == 1 or (n_rows > 1 and feature == 't_final')"
    )
    assert unchanged_pdf.scrambled_mae.equals(unchanged_pdf.mae)


def test_uncommitted_model_version_is_not_loaded(spark, tiny, store, monkeypatch):
    registry = ModelRegistry(Workspace(spark, tiny, store))
    model = registry.latest([FULL_MODEL])[FULL_MODEL]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        registry.add({"copy": model})
    with pytest.raises(LookupError):
        registry.latest(["copy"])
    assert registry.add({"copy": model}) == {"copy": 1}
    reloaded = registry.load({"copy": 1})["copy"]
    assert (reloaded.scaler, reloaded.network) == (model.scaler, model.network) and (
        reloaded.weights == model.weights
    ).all()


def test_versions_load_in_batches_when_parameter_limit_is_exceeded(
    spark, tiny, monkeypatch
):
    original_fetch = registry_module._fetch
    live_models = weakref.WeakSet()
    live_model_counts = []

    def fetch_spy(*args):
        gc.collect()
        live_model_counts.append(len(live_models))
        models = original_fetch(*args)
        live_models.update(models.values())
        return models

    monkeypatch.setattr(registry_module, "_fetch", fetch_spy)
    monkeypatch.setattr(registry_module, "MAX_LOADED_PARAMETERS", 20_000)
    result_df = scoring.model_store_round_trip(spark, tiny)
    assert_matches_sql(result_df, scoring_sql.STORED_VERSIONS, tiny)
    assert (
        len(live_model_counts) > 1
        and not any(live_model_counts)
        and "ArrowEvalPython" not in plan_operators(result_df)
    )
    monkeypatch.setattr(registry_module, "MAX_LOADED_PARAMETERS", 1000)
    with pytest.raises(ValueError, match="at most 1000 may be sent"):
        scoring.score_with_production_model(spark, tiny)


def test_backtest_outperforms_sql_baselines(spark, small):
    result_df = backtesting.quick_backtest_retraining(spark, small)
    assert_matches_sql(
        result_df.drop("predicted"), backtesting_sql.MONTHLY_BASELINES, small
    )
    pdf = result_df.where("n_known >= 1000").toPandas()
    assert (pdf.predicted - pdf.actual).abs().mean() < 0.4 * (
        pdf.baseline - pdf.actual
    ).abs().mean()
