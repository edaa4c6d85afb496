"""Tests for training data layout, sharding across tasks, averaging and saving. None of these may affect the weights."""

import gc
import threading
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from haulcast.models import dealing
from haulcast.models.dealing import Deal
from haulcast.models.schedule import TrainingSchedule
from haulcast.schema import FEATURES, TARGET
from tests.plan_shapes import explain_plan, list_scratch_tables
from tests.test_training import split_with_statistics


@pytest.fixture(scope="module")
def prepared(spark, planted):
    return split_with_statistics(spark, planted)


def test_pass_reads_only_its_own_shards_and_epoch_reads_each_row_once(
    spark, prepared, monkeypatch
):
    monkeypatch.setattr(dealing, "MAX_PASSES_PER_VOLUME", 2)
    (df, stats), scratch_before = prepared, list_scratch_tables(spark)
    df = df.where("split != 'test'")
    scaler = stats.minmax_scaler(FEATURES)
    with Deal(
        df,
        ["row_id"],
        TrainingSchedule(batch_size=50, shards=2, sync_steps=2),
        [scaler],
    ) as sharded_data:
        dataset, shard_arrays = sharded_data.decks[scaler], []
        for pass_no in range(dataset.passes):
            shards_df = sharded_data.hands([dataset], pass_no)
            assert f"EqualTo(pass,{pass_no})" in explain_plan(shards_df)
            footers = [
                pq.read_metadata(path.removeprefix("file://"))
                for path in shards_df.inputFiles()
            ]
            assert all(
                footer.num_row_groups == footer.num_rows for footer in footers
            ) and len(footers) <= (2 if pass_no else 4)
            shard_rows = shards_df.collect()
            assert {max(row.hand, 0) // 2 for row in shard_rows} == {pass_no}
            shard_arrays += [dataset.rows_of(row.pieces) for row in shard_rows]
    raw = df.select(*FEATURES, TARGET).toPandas().to_numpy()
    scaled = np.column_stack([scaler.scale(raw[:, :-1]), raw[:, -1]]).astype(np.float32)
    assert dataset.passes > 9 and sorted(
        np.concatenate(shard_arrays).tolist()
    ) == sorted(scaled.tolist())
    assert list_scratch_tables(spark) == scratch_before
