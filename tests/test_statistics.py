import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.operators import metrics
from haulcast.operators.correlation import compute_correlations, prune
from haulcast.operators.histograms import compute_histogram
from haulcast.operators.promotion import round_for_ledger, decide_promotions
from haulcast.operators.scaling import (
    Statistics,
    compute_statistics,
    compute_statistics_by,
)
from haulcast.operators.sensors import SensorFeatures
from haulcast.operators.splits import NETWORK_FRACTIONS, with_split
from haulcast.plans import evaluation, exploration, preparation, tuning
from haulcast.schema import FEATURES, MEASURES, TARGET
from haulcast.session import create_local_df
from haulcast.sources.workspace import Workspace
from tests.comparison import to_pandas_by_row_id, rows_of
from tests.sample_data import read_complete_feature_rows, write_source


def assert_near_rank(values: np.ndarray, estimate: float, quantile: float) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_error_metrics_match_worked_example(spark):
    rows = [(1, 100, 90), (2, 200, 220), (3, 300, 300), (4, None, 1), (5, 400, 370)]
    scores_df = create_local_df(
        spark, rows, "no int, actual double, predicted double"
    ).withColumn("model", F.lit("m"))
    summary = metrics.summarise_errors(scores_df, ["model"]).first()
    assert (summary.n_rows, summary.mae, summary.mse) == (4, 15, 350)
    assert (summary.std_pop, summary.q95) == pytest.approx((125**0.5, 28.5))
    assert rows_of(metrics.summarise_error_direction(scores_df, ["model"])) == [
        ("m", 4, 2, 50, 50, 51, 49)
    ]
    for batch_size, expected_losses in {
        4: [210],
        8: [122.5],
        3: [500 / 3 * (0.1 + 1 / 3), 390],
    }.items():
        actual = rows_of(
            metrics.compute_batch_losses(scores_df, ["model"], "no", batch_size),
            "batch_no",
            "loss",
        )
        assert [loss for _, loss in actual] == pytest.approx(expected_losses)


def test_histogram_uses_right_closed_bins_and_pads_constant_range(spark):
    groups = {
        "spread": [0, 1, 2, 2, 10, None],
        "constant": [-1000, -1000],
        "zero": [0],
        "missing": [None],
    }
    df = create_local_df(
        spark,
        [(name, x) for name in groups for x in groups[name]],
        "name string, x double",
    )
    bins = (
        compute_histogram(df, ["name"], "x", 5, ["x"])
        .toPandas()
        .sort_values("bin_no")
        .groupby("name")
    )
    assert bins.n_rows.apply(list).to_dict() == {
        "spread": [4, 0, 0, 0, 1],
        "constant": [0, 0, 2, 0, 0],
        "zero": [0, 0, 1, 0, 0],
    }
    assert bins.bin_lo.min().to_dict() == {
        "spread": 0,
        "constant": -1001,
        "zero": -0.001,
    }


def test_model_is_not_promoted_on_tie_or_null_candidate_mae_or_limit(spark):
    cases = {
        (300, 300, 400): "reject",
        (None, 300, 400): "reject",
        (100, None, 400): "reject",
        (250, 300, 250): "keep",
        (249.9996, 300, 250): "keep",
        (249, 300, 250): "promote",
        (299, 300, None): "promote",
        (0.0625, 300, 0.063): "promote",
    }
    rows = [(str(i), *case) for i, case in enumerate(cases)]
    df = create_local_df(
        spark, rows, "model_name string, new double, mae_limit double, mae double"
    )
    decisions_df = decide_promotions(
        df.select("model_name", round_for_ledger(F.col("new")).alias("mae")), df
    )
    assert [
        decision for _, decision in rows_of(decisions_df, "model_name", "decision")
    ] == list(cases.values())


def test_update_ledger_is_idempotent(spark, tmp_path, store):
    errors = {1: 280, 2: 290, 3: 280, 4: 270, 5: 275}
    scores = [
        dict(run_id=run, model_name="m", origin="cycle", actual=0, predicted=mae)
        for run, mae in errors.items()
    ]
    ledger = [
        dict(model_name="m", mae_limit=300, model_version=2, mae=295),
        dict(model_name="idle", mae_limit=300),
    ]
    source = write_source(tmp_path, holdout_scores=scores, model_ledger=ledger)
    idle_row = ("idle", 300, None, None, 0, None)
    assert rows_of(evaluation.update_ledger(spark, source, store)) == [
        idle_row,
        ("m", 300, 295, 270, 2, 4),
    ]
    assert rows_of(evaluation.update_ledger(spark, source, store)) == [
        idle_row,
        ("m", 300, 270, 270, 0, None),
    ]


def test_holdout_originals_match_a_cycle_row_on_all_values(spark, tmp_path):
    defaults = dict.fromkeys((TARGET, *FEATURES), 0.0)
    cases = [
        *(("cycle", rpm) for rpm in (0.0, 0.0, np.nan)),
        *(("snapshot", rpm) for rpm in (-0.0, np.nan, 1.0)),
    ]
    rows = [
        defaults | dict(row_id=row_id, origin=origin, rpm=rpm)
        for row_id, (origin, rpm) in enumerate(cases)
    ]
    scores = [dict(run_id=1, row_id=row_id) for row_id in (1, 2, 3, 3, 4, 5, 99)]
    originals_df = evaluation.holdout_originals(
        spark, write_source(tmp_path, feature_rows=rows, holdout_scores=scores)
    )
    assert rows_of(originals_df, "row_id") == [(1,), (3,)]


def test_top_trials_breaks_ties_by_trial_id(spark, tmp_path):
    losses = {1: (0.1, 0.2, 0.3), 2: (0.3, 0.2, 0.1), 3: (np.nan,), 4: (0.1, None)}
    epoch_rows = [
        dict(trial_id=trial_id, fit_no=fit_no, epoch_no=0, val_loss=loss)
        for trial_id in losses
        for fit_no, loss in enumerate(losses[trial_id])
    ]
    top_trials_df = tuning.top_trials(
        spark, write_source(tmp_path, fit_epochs=epoch_rows + epoch_rows)
    )
    assert rows_of(top_trials_df, "trial_rank", "trial_id", "n_fits") == [
        (1, 4, 1),
        (2, 1, 3),
        (3, 2, 3),
    ]


def test_correlations_use_pairwise_complete_rows_and_are_numerically_stable(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, 600).astype(float)
    pdf = pd.DataFrame(
        {
            "x": x,
            "noisy": x + rng.integers(-30, 30, 600),
            "constant": 0.1,
            "lonely": np.nan,
        }
    )
    pdf.loc[::3, "noisy"] = np.nan
    pdf.loc[4, "lonely"] = 1.0
    # Constant only where `noisy` is non-null, with a large offset on the remaining rows.
    pdf["stuck"] = np.where(pdf.noisy.isna(), 1e7 + x, 0.3)
    df = (
        spark.createDataFrame(pdf.assign(x=x + 1e12))
        .replace(float("nan"), None)
        .repartition(5)
    )

    actual = compute_correlations(df, list(pdf.columns)).toPandas()
    matrix, counts = (
        actual.pivot(index="var1", columns="var2", values=name)
        for name in ("correlation", "n_rows")
    )
    expected = pdf.corr()
    non_null = pdf.notna().astype(int)
    expected.loc["stuck", "noisy"] = expected.loc["noisy", "stuck"] = np.nan
    np.testing.assert_allclose(matrix.reindex_like(expected), expected, atol=1e-6)
    assert counts.reindex_like(expected).equals(non_null.T @ non_null)


def test_prune_compares_only_against_retained_features():
    correlations = {("a", "b"): 0.5, ("b", "c"): 0.6, ("a", "d"): -0.6}
    assert [result.dropped_by for result in prune(correlations, "abcd")] == [
        None,
        "a",
        None,
        None,
    ]
    assert [
        result.correlation for result in prune(correlations, "abcd", absolute=True)
    ] == [None, 0.5, None, -0.6]


def test_scalers_handle_constants_and_nulls_and_are_invertible(spark):
    rows = [(0, 1.0, 0.1, None), (1, 3.0, 0.1, None), (1, None, 0.1, None)]
    df = create_local_df(
        spark, rows, "kind int, x double, constant double, empty double"
    )
    columns = df.columns[1:]
    stats = compute_statistics(df, columns)
    assert stats == Statistics.pooled(
        compute_statistics_by(df, columns, ["kind"]).values()
    )
    for scaler, scaled_min in [
        (stats.minmax_scaler(columns), 0),
        (stats.standard_scaler(columns), -1),
    ]:
        assert rows_of(scaler.transform(df)) == [
            (0, scaled_min, 0, None),
            (1, 1, 0, None),
            (1, None, 0, None),
        ]
        assert rows_of(scaler.inverse_transform(scaler.transform(df))) == rows


def test_stored_scaler_inverse_transform_restores_input(spark, planted, store):
    scaled_df = preparation.minmax_scale_features(spark, planted, store)
    stored_stats = Statistics.from_table(
        Workspace(spark, planted, store).table("minmax_scaler").read()
    )
    expected = read_complete_feature_rows(planted)[list(FEATURES)]
    restored = to_pandas_by_row_id(
        stored_stats.minmax_scaler(FEATURES).inverse_transform(scaled_df)
    )
    np.testing.assert_allclose(restored.reindex_like(expected), expected)


def test_split_fractions_hold_across_cycle_id_ranges(spark):
    splits = (
        with_split(spark.range(40_000).toDF("cycle_id"), NETWORK_FRACTIONS)
        .toPandas()
        .split
    )
    for half in (splits[:20_000], splits[20_000:]):
        fractions = half.value_counts(normalize=True).to_dict()
        assert fractions == pytest.approx(
            {"train": 0.72, "validation": 0.18, "test": 0.1}, abs=0.01
        )


def test_cycle_split_is_consistent_across_datasets(spark, planted, rough):
    combined = (
        preparation.split_by_cycle(spark, planted)
        .union(preparation.split_by_cycle(spark, rough))
        .toPandas()
    )
    assert combined.groupby("cycle_id").split.nunique().max() == 1


def test_sensor_combinations_use_canonical_order():
    sensors = SensorFeatures(
        {"specto": ["a", "s"], "mems": ["m"], "loads": ["l", "a"], "gps": ["a", "g"]}
    )
    assert sensors.combination("specto,radar,loads,specto").features == ("l", "a", "s")
    assert [combo.name for combo in sensors.combinations("mems,gps")] == [
        "modelo_gps",
        "modelo_mems",
        "modelo_gps_mems",
    ]
    assert len(sensors.combinations()) == 15
    with pytest.raises(ValueError, match="none of the sensors"):
        sensors.combination("GPS, mems")


def test_approx_measure_ranges_are_within_rank_error(spark, rough):
    snapshots = pd.read_parquet(f"{rough}/snapshot_history.parquet")
    ranges = rows_of(exploration.approx_measure_ranges(spark, rough))
    assert [name for name, *_ in ranges] == sorted(MEASURES)
    for name, n_values, *estimates in ranges:
        values = snapshots[name][np.isfinite(snapshots[name])].to_numpy()
        assert n_values == len(values)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9), strict=True):
            assert_near_rank(values, estimate, quantile)


def test_approx_error_quantiles_are_within_rank_error(spark, tmp_path):
    rng = np.random.default_rng(4)
    scores = pd.DataFrame(
        {
            "origin": "cycle",
            "actual": 0.0,
            "predicted": rng.lognormal(size=120_000).round(4),
        }
    )
    scores["model_name"] = np.where(scores.index < 3, "rare", "common")
    scores.loc[::50, "actual"] = np.inf
    source = write_source(tmp_path, holdout_scores=scores)
    quantile_rows = rows_of(evaluation.approx_error_quantiles(spark, source))
    assert len(quantile_rows) == 2
    for model_name, _, n_rows, median, q95 in quantile_rows:
        values = scores.predicted[
            (scores.model_name == model_name) & (scores.actual == 0)
        ].to_numpy()
        assert n_rows == len(values)
        assert_near_rank(values, median, 0.5)
        assert_near_rank(values, q95, 0.95)
