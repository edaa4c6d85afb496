"""Helpers for inspecting physical plans and the scratch tables left after execution."""

import contextlib
import io
import re

from pyspark.sql import DataFrame, SparkSession

from haulcast.session import get_checkpoint_dir
from haulcast.sources.folders import Folder


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.M)


def assert_scalable(*dfs: DataFrame) -> None:
    """Assert that no plan has a Cartesian or nested loop join, row-at-a-time Python UDF or unpartitioned window."""
    for df in dfs:
        plan = explain_plan(df)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        ), plan
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
        ), plan


def list_scratch_tables(spark: SparkSession) -> set[str]:
    return set(Folder(spark, get_checkpoint_dir(spark)).names())
