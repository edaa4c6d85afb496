"""Parser for cycle exports that predate the Parquet feeds: comma-separated text with headers that vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import parse_boolean, nullify_non_finite
from haulcast.functions.wallclock import parse_wall_clock, to_instant
from haulcast.sources.spellings import EXPORT_COLUMN_ALIASES

# Spark's casts trim whitespace and accept suffixes such as '1d', so validate fields against these patterns first.
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _header_position(header: Column, name: str) -> Column:
    """Return the 1-based position of the first header field matching an alias of the column, or null if none does."""
    positions = [
        F.nullif(F.array_position(header, alias), F.lit(0))
        for alias in EXPORT_COLUMN_ALIASES[name]
    ]
    return F.array_min(F.array(*positions)).cast("int")


def _split_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line, with its `fields`, header positions (`places`) and parse error (`problem`), if any.

    An unparseable file yields a single row for its first line.
    """
    header = F.split(F.regexp_extract("body", r"^([^\n]*?)(\r?\n|\z)", 1), ",")
    with_header_df = files_df.withColumn("header", header).select(
        "file_id",
        "body",
        F.size("header").alias("width"),
        F.struct(
            *(
                _header_position(F.col("header"), name).alias(name)
                for name in EXPORT_COLUMN_ALIASES
            )
        ).alias("places"),
    )
    missing_key = F.col("places.entity").isNull() | F.col("places.end_ts").isNull()
    file_error = F.when(F.col("body").isNull(), "no body").when(
        missing_key, "header lacks the truck or the time"
    )
    text = F.when(
        F.col("file_problem").isNull(), F.replace("body", F.lit("\r\n"), F.lit("\n"))
    ).otherwise("")
    # Do not count the empty string after a trailing newline as a line.
    n_lines = F.size("pieces") - (
        F.col("file_problem").isNull() & (F.element_at("pieces", -1) == "")
    ).cast("int")
    exploded_lines = F.posexplode(F.slice("pieces", 1, n_lines)).alias("index", "line")
    split_df = with_header_df.withColumn("file_problem", file_error).withColumn(
        "pieces", F.split(text, "\n")
    )
    lines_df = split_df.select(
        "file_id", "width", "places", "file_problem", exploded_lines
    )
    fields = F.split("line", ",")
    return lines_df.select(
        "file_id",
        (F.col("index") + 1).alias("line_no"),
        "places",
        fields.alias("fields"),
        F.coalesce(
            "file_problem",
            F.when(F.size(fields) != F.col("width"), "wrong number of fields"),
        ).alias("problem"),
    )


def parse_exports(files_df: DataFrame, zone: str) -> DataFrame:
    """Parse the well-formed lines of `(file_id, body)` files into typed rows. Unparseable fields become null."""
    lines_df = _split_lines(files_df).filter(
        F.col("problem").isNull() & (F.col("line_no") > 1)
    )
    raw_df = lines_df.select(
        "file_id",
        "line_no",
        *(
            F.try_element_at("fields", F.col("places")[name]).alias(name)
            for name in EXPORT_COLUMN_ALIASES
        ),
    )

    def parse_number(name: str, pattern: str, data_type: str) -> Column:
        return F.when(F.col(name).rlike(pattern), F.col(name).try_cast(data_type))

    typed_df = raw_df.withColumns(
        {
            "entity": parse_number("entity", _INTEGER_PATTERN, "bigint"),
            "end_ts": parse_wall_clock(F.col("end_ts")),
            **{
                name: parse_boolean(F.col(name))
                for name in ("is_normal", "prev_normal")
            },
            **{
                name: parse_number(name, _DECIMAL_PATTERN, "double")
                for name in ("quantity", "prev_quantity", "elapsed", "payload")
            },
        }
    )
    return nullify_non_finite(
        typed_df.withColumn("end_ts", to_instant(F.col("end_ts"), zone))
    )


def find_parse_errors(files_df: DataFrame) -> DataFrame:
    """Return one row for each unparseable file and each malformed line dropped by `parse_exports`."""
    return (
        _split_lines(files_df)
        .filter(F.col("problem").isNotNull())
        .select("file_id", "line_no", "problem")
    )
