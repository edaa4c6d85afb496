import os
from pathlib import Path

import pytest

from haulcast.operators.skew import GROUP_LIMIT_SETTING
from haulcast.session import build_session, limit_codegen_method_size
from tests.sample_data import generate_feature_rows, write_dirty_copy, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with its own DST transitions, since results must not depend on that zone.

    Tasks may fail once and be retried, as happens on a cluster when an executor is lost.
    """
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    limit_codegen_method_size(session)
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory) -> str:
    """Write a copy of the small dataset with extra nulls, non-finite numbers and duplicate rows."""
    return write_dirty_copy(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def planted(small, tmp_path_factory) -> str:
    """Write a source directory whose synthetic feature rows contain a known signal."""
    return write_source(
        tmp_path_factory.mktemp("planted"),
        small,
        feature_rows=generate_feature_rows(3000),
    )


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def written(spark, monkeypatch) -> list:
    """Capture the DataFrames written during a test, so that their query plans can be inspected."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


@pytest.fixture
def jobs_run(spark, request):
    """Yield a function that counts the Spark jobs the test has started so far."""
    sc = spark.sparkContext

    def count_jobs() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return len(sc.statusTracker().getJobIdsForGroup(request.node.nodeid))

    sc.setJobGroup(request.node.nodeid, "")
    yield count_jobs
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def limit_groups(spark):
    """Yield a function that lowers the group size threshold for skew handling, for one test."""
    yield lambda max_rows: spark.conf.set(GROUP_LIMIT_SETTING, max_rows)
    spark.conf.unset(GROUP_LIMIT_SETTING)


@pytest.fixture(params=[100_000, 7], ids=["even", "crowded"])
def either_plan(request, limit_groups):
    """Run a test once with the default plans and once with the skew-handling plans."""
    limit_groups(request.param)
