"""Tests that check each job against hand-computed results for edge-case inputs."""

from datetime import date
from math import inf, nan
from pathlib import Path

import pytest

from haulcast.plans import (
    cleaning,
    collection,
    evaluation,
    exploration,
    labelling,
    preparation,
    scoring,
    selection,
    tuning,
)
from haulcast.schema import FEATURES, TARGET
from haulcast.streaming.landing import LandingZone
from haulcast.streaming.scoring import score_arriving_snapshots
from tests.comparison import rows_of
from tests.sample_data import (
    make_cycle,
    timestamp_at_hour,
    make_snapshot,
    write_source,
    write_table,
)

SENSORS = [
    dict(sensor="gps", features=["t_final", "prev_normal"]),
    dict(sensor="loads", features=["payload", "t_final"]),
    dict(sensor="mems", features=["presion_total"]),
    dict(sensor="specto", features=["rpm"]),
]


def make_linear_model(
    name: str, version: int, weights: dict[str, float], hi: float = 1.0
) -> dict:
    """Build a model store row for a linear model that computes a weighted sum of its inputs divided by `hi`."""
    layer = dict(weights=[list(weights.values())], bias=[0.0], activation="linear")
    scaler = dict(
        features=list(weights),
        scale_lo=[0.0] * len(weights),
        scale_hi=[hi] * len(weights),
    )
    return dict(
        model_name=f"modelo_{name}", model_version=version, layers=[layer], **scaler
    )


def make_ledger_entry(name: str, version: int | None, mae_limit: float = 100.0) -> dict:
    return dict(
        model_name=f"modelo_{name}",
        mae_limit=mae_limit,
        model_version=version,
        mae=version and 7.0,
    )


def feature_rows(*overrides: dict) -> list[dict]:
    defaults = dict.fromkeys((TARGET, *FEATURES), 1.0) | {"origin": "cycle"}
    return [
        defaults | {"row_id": i, "cycle_id": i} | override
        for i, override in enumerate(overrides)
    ]


def epochs(trial_id: int, val_losses: list[float | None], step: int = 1) -> list[dict]:
    return [
        dict(trial_id=trial_id, fit_no=0, epoch_no=i * step, val_loss=loss)
        for i, loss in enumerate(val_losses)
    ]


def with_file_path(file_path: str, *cycles: dict) -> list[dict]:
    return [row | {"file_path": file_path} for row in cycles]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given source tables and runs a job on them."""

    def run_job(job, **tables: list[dict]):
        if "cycle_files" in tables:
            tables["cycle_files"] = [
                row | {"line_id": i} for i, row in enumerate(tables["cycle_files"])
            ]
        return job(spark, write_source(tmp_path, sensor_columns=SENSORS, **tables))

    return run_job


def test_merge_changes_are_counted_per_local_day_after_deduplication(run):
    history = [
        make_cycle(1, 0, 2.9),
        make_cycle(1, 0, 3, rpm=nan),
        make_cycle(2, 0, 3),
        make_cycle(3, 0, 3, end_ts=None),
    ]
    files = with_file_path(
        "2020/3/cycles_1-3-2020",
        make_cycle(1, 0, 3, quantity=5.0),
        make_cycle(2, 0, 3, is_normal="true"),
    )
    files += with_file_path(
        "2020/3/cycles_2-3-2020",
        make_cycle(1, 0, 3, rpm=inf),
        make_cycle(None, 0, 26),
        make_cycle(3, 0, 3, end_ts=None),
    )
    assert rows_of(
        run(collection.cycle_merge_changes, cycle_history=history, cycle_files=files)
    ) == [
        (date(2020, 2, 29), 0, 0, 0, 1, False),
        (date(2020, 3, 1), 1, 1, 1, 0, True),
        (None, 0, 0, 1, 0, False),
    ]


def test_cycle_scan_reads_valid_file_paths_within_91_day_window(run):
    names = [
        "2/cycles_6-2",
        "2/cycles_7-2",
        "5/cycles_7-5",
        "5/cycles_7-5",
        "5/cycles_8-5",
        "03/cycles_1-3",
    ]
    files = [
        row
        for name in names
        for row in with_file_path(f"2020/{name}-2020", make_cycle(1, 0, 10))
    ]
    actual = rows_of(
        run(collection.scan_cycle_days, cycle_files=files),
        "line_id",
        "file_day",
        "days_back",
    )
    assert actual == [
        (1, date(2020, 2, 7), 90),
        (2, date(2020, 5, 7), 0),
        (3, date(2020, 5, 7), 0),
    ]


def test_telemetry_gaps_are_empty_half_hour_intervals_between_snapshots(run):
    times = [
        (1, 0),
        (1, 0.49),
        (1, 1),
        (1, 1.99),
        (1, 3.5),
        (2, 0),
        (2, 0.99),
        (None, 0),
        (None, 9),
    ]
    gaps_df = run(
        collection.truck_telemetry_gaps,
        snapshot_history=[make_snapshot(*time, 1.0) for time in times],
    )
    assert rows_of(gaps_df) == [
        (1, timestamp_at_hour(0.5), timestamp_at_hour(0.5), 1),
        (1, timestamp_at_hour(2), timestamp_at_hour(3), 3),
    ]


def test_repair_forward_fills_counter_dips_but_drops_cycle_with_spike(run):
    counters = {1: [None, 4.0, 2.0, None, 8.0], 2: [1.0, 9.0, 2.0, 3.0]}
    snapshots = [
        make_snapshot(entity, hour, value)
        for entity in counters
        for hour, value in enumerate(counters[entity])
    ]
    cycles = [make_cycle(1, 0, 10), make_cycle(2, 0, 10)]
    labels_df = run(
        labelling.label_repaired_snapshots,
        cycle_history=cycles,
        snapshot_history=snapshots,
    )
    assert rows_of(labels_df, "snap_ts", "raw_progress", "progress", "quantity") == [
        (timestamp_at_hour(1), 4, 4, 500),
        (timestamp_at_hour(2), 2, 4, 500),
        (timestamp_at_hour(3), None, 4, 500),
        (timestamp_at_hour(4), 8, 8, 1000),
    ]


def test_live_error_uses_earlier_cycle_at_boundary_and_tolerates_rounding(run):
    predictions = {1: 500 - 1e-7, 2: 470.0, 3: inf, 10: 590.0}
    snapshots = [
        make_snapshot(1, hour, 4.0, prediction=value)
        for hour, value in predictions.items()
    ]
    cycles = [make_cycle(1, 0, 10), make_cycle(1, 10, 20, quantity=200.0)]
    (actual,) = rows_of(
        run(
            labelling.live_prediction_error,
            cycle_history=cycles,
            snapshot_history=snapshots,
        )
    )
    assert actual == pytest.approx((1, 3, 20, 40, 30 + 0.9 * 60, 1))


def test_cleaning_funnel_attributes_dropped_rows_to_first_failed_rule(run):
    invalid_cases = [
        {"quantity": 4542.0},
        {"elapsed": 0.0},
        {"is_normal": "true", "angulo": nan},
    ]
    boundary_cases = [
        {"quantity": 2400.0},
        {"loaded": 48.0, "mean_cycle": 0.0},
        {"rpm": None},
    ]
    cycles = [
        make_cycle(i, 0, 10, **override)
        for i, override in enumerate(invalid_cases + boundary_cases)
    ]
    steps = rows_of(run(cleaning.cleaning_funnel, cycle_history=cycles))
    assert [step[2] for step in steps] == [0, 1, 0, 0, 0, 1, 0, 2, 1, 1]
    assert [step[3] for step in steps] == [0, 1, 0, 0, 0, 1, 0, 0, 1, 0]
    assert [step[4] for step in steps] == [6, 5, 5, 5, 5, 4, 4, 4, 3, 3]


def test_table_profile_counts_non_finite_values_as_missing(run):
    rows = feature_rows(
        *({"rpm": value, "idle": None} for value in (-2.0, 3.0, 3.0, nan, -inf))
    )
    actual = rows_of(
        run(
            exploration.table_profile,
            feature_rows=rows,
            cycle_history=[],
            snapshot_history=[],
        )
    )
    assert len(actual) == 28 + 60 + 60
    assert {
        ("feature_rows", "rpm", 5, 2, -2, 3),
        ("feature_rows", "idle", 5, 5, None, None),
    } < set(actual)
    assert ("cycle_history", "rpm", 0, 0, None, None) in actual


def test_density_bins_are_right_closed_and_use_non_null_rows_per_feature(run):
    pairs = [(0.0, 40.0), (1.0, 39.0), (1.5, 2.0), (20.0, 0.0), (999.0, None)]
    rows = feature_rows(*({TARGET: litres, "rpm": rpm} for litres, rpm in pairs))
    cells = rows_of(run(exploration.feature_target_density, feature_rows=rows))
    rpm_cells = [cell[1:] for cell in cells if cell[0] == "rpm"]
    assert rpm_cells == [(1, 20, 2, 0.5, 39.5), (2, 1, 1, 1.5, 2), (20, 1, 1, 20, 0)]
    assert [cell[1:4] for cell in cells if cell[0] == "idle"] == [(1, 1, 4), (20, 1, 1)]


def test_coverage_requires_target_valid_flags_and_finite_values(run):
    overrides = [{}, {"quantity": None}, {"prev_normal": "1"}, {"payload": inf}]
    cycles = [make_cycle(i, 0, 10, **override) for i, override in enumerate(overrides)]
    actual = {
        name: rest
        for name, *rest in rows_of(
            run(exploration.source_model_coverage, cycle_history=cycles)
        )
    }
    assert len(actual) == 15 and actual["modelo_specto"] == ["rpm", 1, 3, 75]
    assert actual["modelo_gps_loads"] == ["t_final,prev_normal,payload", 3, 1, 25]


def test_drift_is_ks_statistic_between_live_and_training_data(run):
    training_rows = feature_rows(
        *({"rpm": value, "payload": None} for value in (1.0, 2.0, 3.0, 4.0))
    )
    live_rows = [
        make_snapshot(1, hour, 1.0, rpm=rpm)
        for hour, rpm in [(2, 1.0), (3, 4.0), (4, 5.0), (5, nan)]
    ]
    drift_df = run(
        exploration.live_input_drift,
        feature_rows=training_rows,
        snapshot_history=live_rows,
    )
    actual = {
        (month.month, feature): rest for month, feature, *rest in rows_of(drift_df)
    }
    assert len(actual) == 10 and actual[3, "payload"] == [3, 0, 1000, None, None, None]
    assert (actual[2, "rpm"], actual[3, "rpm"]) == (
        [1, 0, 1, 2.5, 0, 0.75],
        [3, 1, 4.5, 2.5, 1, 0.75],
    )


def test_correlation_of_exactly_one_half_is_not_high(run):
    columns = {
        "active": [1, 2, 3],
        "idle": [1, 3, 2],
        "loaded": [2, 4, 6],
        "rpm": [3, 2, 1],
    }
    rows = feature_rows(
        *(
            {name: float(values[i]) for name, values in columns.items()}
            for i in range(3)
        )
    )
    assert rows_of(
        run(selection.rank_correlations, feature_rows=rows),
        "pair_rank",
        "var1",
        "var2",
        "is_high",
    ) == [
        (1, "active", "loaded", True),
        (2, "active", "idle", False),
        (3, "idle", "loaded", False),
        (4, "idle", "rpm", False),
        (5, "active", "rpm", True),
        (6, "loaded", "rpm", True),
    ]


def test_validation_split_size_rounds_up(run):
    rows = feature_rows(
        *({"row_id": row_id} for row_id in (90, 5, 70, 30, 10, 50)),
        {"row_id": 0, "rpm": inf},
    )
    actual = rows_of(
        run(preparation.validation_tail_split, feature_rows=rows),
        "row_id",
        "split",
        "row_no",
    )
    assert actual[3:] == [
        (50, "train", 3),
        (70, "validation", 0),
        (90, "validation", 1),
    ]


def test_loss_history_tails_deduplicate_epochs_and_round_size_down(run):
    tails_df = run(
        tuning.loss_history_tails, fit_epochs=epochs(1, [9.0, 8.0, nan], step=5) * 2
    )
    assert rows_of(
        tails_df.filter("tail_name != 'all'"),
        "tail_name",
        "tail_size",
        "epoch_no",
        "val_loss",
    ) == [
        ("half", 1, 10, None),
        ("third", 1, 10, None),
        ("three_quarters", 2, 5, 8),
        ("three_quarters", 2, 10, None),
    ]


def test_early_stopping_triggers_after_25_epochs_without_improvement_above_500(run):
    logs = epochs(1, [2000.0, *[1500.0] * 25, 0.0, 0.0], step=2) + epochs(
        2, [2000.0, *[1500.0] * 24, 1499.0]
    )
    assert rows_of(
        run(tuning.replay_early_stopping, fit_epochs=logs + epochs(3, [nan] * 25))
    ) == [
        (1, 0, 28, 50, 0, 2000, 2),
        (2, 0, 26, None, 25, 1499, 0),
        (3, 0, 25, 24, None, None, 0),
    ]


def test_calibration_range_includes_zero_and_tank_capacity(run):
    scores = [
        ("cycle", 0, -10),
        ("snapshot", 230, 260),
        ("snapshot", 230.5, 0),
        ("cycle", 4600, 5000),
    ]
    scores += [("cycle", -0.1, 0), ("cycle", 4600.1, 0), ("cycle", 5, nan)]
    rows = [
        dict(run_id=1, model_name="m", origin=origin, actual=a, predicted=p)
        for origin, a, p in scores
    ]
    assert [
        row[2:]
        for row in rows_of(run(evaluation.calibration_table, holdout_scores=rows))
    ] == [
        ("all", 1, 2, 115, 125, 20),
        ("all", 2, 1, 230.5, 0, 230.5),
        ("all", 20, 1, 4600, 5000, 400),
        ("cycle", 1, 1, 0, -10, 10),
        ("cycle", 20, 1, 4600, 5000, 400),
    ]


def test_model_comparison_keeps_incumbent_on_tie_and_uses_per_version_scaler(run):
    models = [
        make_linear_model("specto", 1, {"rpm": 2}),
        make_linear_model("specto", 2, {"rpm": 8}, hi=4),
        make_linear_model("loads", 1, {"payload": 3}),
    ]
    models += [
        make_linear_model("mems", 1, {"presion_total": 1}),
        make_linear_model("mems", 2, {"presion_total": 9}),
    ]
    ledger = [
        make_ledger_entry("specto", 1),
        make_ledger_entry("loads", None),
        make_ledger_entry("mems", 1),
    ]
    rows = feature_rows(
        {TARGET: 10.0},
        {TARGET: 20.0, "rpm": None},
        {TARGET: 999.0, "origin": "snapshot"},
    )
    assert rows_of(
        run(
            scoring.compare_with_production,
            model_store=models,
            model_ledger=ledger,
            feature_rows=rows,
        )
    ) == [
        ("modelo_loads", 1, None, 2, 12, None, "candidate"),
        ("modelo_mems", 2, 1, 2, 6, 14, "candidate"),
        ("modelo_specto", 2, 1, 1, 8, 8, "incumbent"),
    ]


def test_monthly_mae_limit_is_exclusive(run):
    cycles = [
        make_cycle(1, -9, end, rpm=rpm)
        for end, rpm in [(2.9, 1100.0), (3, 1030.0), (8, 950.0), (9, nan)]
    ]
    tables = dict(
        model_store=[make_linear_model("specto", 1, {"rpm": 1})],
        model_ledger=[make_ledger_entry("specto", 1)],
        cycle_history=cycles,
    )
    actual = rows_of(
        run(scoring.production_error_by_month, **tables),
        "month",
        "n_rows",
        "bias",
        "mae",
        "within_limit",
    )
    assert actual == [
        (date(2020, 2, 1), 1, 100, 100, False),
        (date(2020, 3, 1), 2, -10, 40, True),
    ]


def test_batch_and_streaming_scoring_select_model_by_exact_sensor_match(
    spark, tmp_path, store
):
    gps_only = dict(payload=None, presion_total=nan, rpm=inf, t_final=3.0)
    overrides = [{"is_normal": "True"}, {}, {"is_normal": "true"}, {"rpm": 1.0}]
    snapshots = [
        make_snapshot(i, 0, 1.0, line_id=i, **gps_only | override)
        for i, override in enumerate(overrides)
    ]
    models = [
        make_linear_model("gps", 1, {"prev_normal": 100, "t_final": 1}),
        make_linear_model("gps", 2, {"t_final": 9}),
    ]
    tables = dict(
        sensor_columns=SENSORS,
        model_store=models,
        model_ledger=[make_ledger_entry("gps", 1)],
    )
    source = write_source(tmp_path, snapshot_history=snapshots, **tables)
    landing = LandingZone(str(tmp_path / "landing"))
    write_table(Path(landing.path, "arrived.parquet"), "snapshot_files", snapshots)
    expected = [
        (0, "modelo_gps", 1, 103),
        (1, "modelo_gps", 1, 3),
        (2, None, None, None),
    ]
    expected.append((3, "modelo_gps_specto", None, None))
    streamed_df = score_arriving_snapshots(spark, source, store, landing)
    for scored_df in (scoring.score_by_available_sources(spark, source), streamed_df):
        assert (
            rows_of(scored_df, "entity", "model_name", "model_version", "predicted")
            == expected
        )
