import pytest


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    """Use fewer shuffle partitions, since the test corpora are tiny and the operators run many short jobs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Disable broadcast joins so that operators use the same join strategies as on a large corpus."""
    monkeypatch.setattr("haulcast.llm.frames.MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
