"""Read Parquet tables with an explicit schema."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from haulcast.functions.values import nullify_non_finite, quote_identifier


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], table: str
) -> None:
    available = set(columns)
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, Sequence[str]] | None = None,
    pad: bool = False,
    required: Collection[str] = (),
) -> DataFrame:
    """Read the columns in `schema` from a table, replacing non-finite numbers with null.

    `aliases` lists alternative names a column may have in the files. A column missing under all of its names raises
    an error, or is null-filled if `pad` is set. Rows missing a `required` numeric value are dropped.
    """
    candidate_names = {
        name: (name, *(aliases or {}).get(name, ())) for name in schema.names
    }
    if not pad:
        source_columns = set(spark.read.parquet(path).columns)
        require_columns(
            (
                name
                for name in candidate_names
                if source_columns.intersection(candidate_names[name])
            ),
            candidate_names,
            path,
        )
    if not aliases:
        return nullify_non_finite(spark.read.schema(schema).parquet(path), required)

    # Spark resolves Parquet columns case-insensitively, so deduplicate aliases that differ only in case.
    fields = {
        name.lower(): StructField(name, field.dataType)
        for field in schema
        for name in candidate_names[field.name]
    }
    df = spark.read.schema(StructType(list(fields.values()))).parquet(path)
    coalesce_exprs = (
        f"coalesce({', '.join(map(quote_identifier, names))}) AS {quote_identifier(name)}"
        for name, names in candidate_names.items()
    )
    return nullify_non_finite(df.selectExpr(*coalesce_exprs), required)
