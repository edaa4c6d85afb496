"""Check that scratch tables are deleted as soon as they are no longer needed, and that no other data is deleted."""

import pytest

from haulcast.session import (
    run_concurrently,
    distilled,
    materialize,
    release,
    scratch_scope,
    clone_session,
)
from haulcast.sources.folders import Folder
from haulcast.sources.store import StateTable
from tests.plan_shapes import list_scratch_tables


def test_scratch_scope_cleans_up_tables_from_threads_on_error(spark):
    outer_df = materialize(spark.range(3))
    initial_tables = list_scratch_tables(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        run_concurrently(
            spark,
            lambda: materialize(outer_df),
            lambda: distilled(lambda: materialize(outer_df)),
        )
        assert len(list_scratch_tables(spark) - initial_tables) == 2
        raise InterruptedError
    assert list_scratch_tables(spark) == initial_tables and outer_df.count() == 3


def test_iterative_materialize_keeps_one_table_and_preserves_external_input(
    spark, store
):
    spark.range(3).write.parquet(store)
    df = spark.read.parquet(store)
    initial_tables = list_scratch_tables(spark)
    for _ in range(3):
        df = materialize(df.selectExpr("id + 1 AS id"), replacing=df)
        assert len(list_scratch_tables(spark) - initial_tables) == 1
    assert sorted(df.collect()) == [(3,), (4,), (5,)]
    release(df)
    assert (
        list_scratch_tables(spark) == initial_tables
        and spark.read.parquet(store).count() == 3
    )


def test_state_table_deletes_only_its_own_writes(spark, store):
    for run in (1, 2):
        table = StateTable(Folder(spark, store))
        for n_rows in range(3):
            assert table.replace(spark.range(n_rows)).count() == n_rows
            assert len(Folder(spark, f"{store}/data").names()) == run


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    assert (
        spark.builder.config("spark.eventLog.compress", "true").getOrCreate() is spark
    )
    clone = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert clone.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"
    assert [
        session.conf.get("spark.sql.adaptive.enabled") for session in (spark, clone)
    ] == ["true", "false"]
