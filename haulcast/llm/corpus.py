"""Corpus table readers, deduplication by key, and text column expressions."""

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.frames import join_decisions
from haulcast.session import is_materialized, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Duplicate key values, cached per DataFrame and key column. None means the key has no duplicates.
_DUPLICATE_IDS_CACHE: WeakKeyDictionary[DataFrame, dict[str, DataFrame | None]] = (
    WeakKeyDictionary()
)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/embeddings.parquet")


def _find_duplicate_ids(df: DataFrame, key: str) -> DataFrame | None:
    cache = _DUPLICATE_IDS_CACHE.setdefault(df, {})
    if key not in cache or not (cache[key] is None or is_materialized(cache[key])):
        duplicate_ids = (
            df.select(F.col(key).cast("long"))
            .dropna()
            .groupBy(key)
            .count()
            .filter(F.col("count") > 1)
        )
        cache[key] = (
            materialize(duplicate_ids.select(key)) if duplicate_ids.count() else None
        )
    return cache[key]


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `key` (cast to long) and `columns`, keeping the row that sorts last by `columns` for each non-null key.

    Keys are counted first, once per DataFrame. Only rows with duplicate keys are compared, and the selected rows are
    materialized so that later scans of the result do not repeat the aggregation.
    """
    result = df.select(F.col(key).cast("long"), *columns).filter(F.col(key).isNotNull())
    duplicate_ids = _find_duplicate_ids(df, key)
    if duplicate_ids is not None:
        duplicate_groups = join_decisions(result, duplicate_ids, key=key).groupBy(key)
        deduplicated = materialize(
            duplicate_groups.agg(F.max(F.struct(*columns)).alias("row")).select(
                key, "row.*"
            )
        )
        result = join_decisions(
            result, duplicate_ids, "left_anti", key=key
        ).unionByName(deduplicated)
    _DUPLICATE_IDS_CACHE[result] = {key: None}
    return result


def deduplicate_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Return `doc_id`, `text` and the given columns, deduplicated by `doc_id`."""
    return deduplicate_by_key(docs, "doc_id", "text", *columns)


def prepare_arrow_input(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns and `text_bytes` as input for Python workers.

    Also lowers the session's Arrow batch size to 4 MB unless it is already set. Text batches fill the 64 MB default,
    and each task holds several copies of a batch off-heap.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return docs.select(*columns, text_bytes())


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined into a lambda, it would be evaluated once per element."""
    return F.transform(F.array(value), body)[0]
