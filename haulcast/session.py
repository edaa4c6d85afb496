"""Spark session setup and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.sources.folders import Folder

# Performance tuning only. Results do not depend on these settings, so any other session works too.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The folder backing each DataFrame returned by `materialize`, and the folders created in the innermost active scope.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[Folder]] = ContextVar("scratch scope")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("haulcast").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, keeping them isolated from other jobs."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | conf
    ).items() - new_session.conf.getAll.items():
        # A builder can leave application-level configs in a running session, where they have no effect.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Limit generated methods to a size the JVM can JIT-compile, unless the session already sets a limit.

    A stage over sixty columns exceeds HotSpot's 8,000-byte limit and runs ten times slower when interpreted.
    This is the only config that the fleet jobs change in a caller-provided session.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which all executors reach. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="haulcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/haulcast-{uuid.uuid4().hex}"


def write_scratch(rows: DataFrame, **options) -> Folder:
    """Write Parquet to a new scratch folder, deleted when the active `scratch_scope` or the application exits."""
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession))
    rows.write.save(folder.path, "parquet", **options)
    folder.remove_at_exit()
    _SCRATCH_SCOPE.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Compute `rows` once and persist them as a scratch table on shared storage, so they survive executor loss.

    Unlike a checkpoint, a Parquet table is compressed, supports column pruning and gives Spark accurate size statistics.
    Iterative jobs can pass the previous result as `replacing` to release it once the new one is written.
    """
    folder = write_scratch(rows)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    if replacing is not None:
        release(replacing)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether `df` came from `materialize` and its scratch table still exists."""
    return df in _MATERIALIZED_FOLDERS and _MATERIALIZED_FOLDERS[df].exists()


def release(df: DataFrame) -> None:
    """Delete the files of a `materialize` result, which must not be read again. No-op for other DataFrames."""
    if df in _MATERIALIZED_FOLDERS:
        _MATERIALIZED_FOLDERS.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. DataFrames that read them must not be used afterwards."""
    scratch_folders = []
    token = _SCRATCH_SCOPE.set(scratch_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in scratch_folders:
            folder.remove()


def distilled(
    build: Callable[[], DataFrame], replacing: DataFrame | None = None
) -> DataFrame:
    """Materialize the result of `build()` and delete its intermediate scratch tables."""
    with scratch_scope():
        result = materialize(build(), replacing)
        _SCRATCH_SCOPE.get().remove(_MATERIALIZED_FOLDERS[result])
    _SCRATCH_SCOPE.get([]).append(_MATERIALIZED_FOLDERS[result])
    return result


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to the Arrow schema of the batches a Python task must return."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str | StructType,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as coefficients, using Arrow to bypass Python workers.

    Each batch is serialized with its task, so use a low `batch_rows` for very large rows.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(
        pa.Table.from_batches(table.to_batches(batch_rows)) if records else table,
        spark_schema,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
