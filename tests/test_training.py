import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame
from haulcast.models.search import QUICK_SEARCH
from haulcast.operators.scaling import Statistics, compute_statistics
from haulcast.operators.splits import NETWORK_FRACTIONS, filter_split, with_split
from haulcast.plans import tuning
from haulcast.plans.common import read_complete_rows
from haulcast.schema import FEATURES, TARGET
from haulcast.sources.workspace import Workspace
from tests.comparison import to_pandas_by_row_id, rows_of
from tests.sample_data import generate_feature_rows, write_source


def split_with_statistics(spark, source: str) -> tuple[DataFrame, Statistics]:
    df = with_split(read_complete_rows(Workspace(spark, source)), NETWORK_FRACTIONS)
    return df, compute_statistics(filter_split(df, "train"), (TARGET, *FEATURES))


def test_search_detects_data_changes_that_preserve_counts_and_ranges(
    spark, tmp_path, store
):
    search_config = replace(
        QUICK_SEARCH, trials=1, schedule=replace(QUICK_SEARCH.schedule, epochs=4)
    )
    pdf = generate_feature_rows(1500)
    source = write_source(tmp_path, feature_rows=pdf)
    baseline_mse = (
        tuning.search_architectures(spark, source, store, search_config).first().val_mse
    )
    train_mask = pdf.row_id.isin(
        to_pandas_by_row_id(
            filter_split(split_with_statistics(spark, source)[0], "train").where(
                "origin = 'cycle'"
            )
        ).index
    )
    pdf.loc[train_mask, TARGET] = pdf[TARGET][train_mask].to_numpy()[::-1]
    source = write_source(tmp_path / "corrected", feature_rows=pdf)
    assert (
        tuning.search_architectures(spark, source, store, search_config).first().val_mse
        > 3 * baseline_mse
    )
