import pandas as pd

from haulcast.llm import __main__ as command_line


def test_cli_writes_job_output(spark, tiny, store, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["nearest_vectors", "--source", tiny, "--output", store])
    assert set(pd.read_parquet(store)["rank"]) == {1, 2, 3, 4, 5}
