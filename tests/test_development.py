from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from haulcast.plans.cleaning_sql import CLEAN_CYCLES, CLEAN_SNAPSHOTS
from haulcast.plans.development import develop_fuel_model
from tests.comparison import rows_of
from tests.sample_data import make_cycle, make_snapshot, write_source


def stop(*_, **__):
    raise InterruptedError


def test_single_cycle_is_insufficient_to_train_model(spark, tmp_path):
    source_dir = write_source(
        tmp_path,
        cycle_history=[make_cycle(1, 0, 10)],
        snapshot_history=[make_snapshot(1, 5, 4.0)],
    )
    rows = rows_of(
        develop_fuel_model(spark, source_dir),
        "origin",
        "actual",
        "predicted",
        "feature_list",
        "units",
    )
    assert rows == [
        ("cycle", 1000, None, None, None),
        ("snapshot", 500, None, None, None),
    ]
