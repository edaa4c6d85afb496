"""Line-level deduplication: remove later copies of repeated runs of lines, found with a suffix array over line ids.

Lines are split on line feeds and compared exactly. Lines without a word are ignored: they neither form nor break a
run. A line that occurs only once cannot be part of a repeat, so unique lines split the documents into *segments*, and
only the first copy of each distinct segment is added to the suffix array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.llm.corpus import WORD_PATTERN, deduplicate_documents, let
from haulcast.llm.frames import join_decisions, broadcast_if_small
from haulcast.llm.suffix_array import (
    BLOCK_SUFFIXES,
    find_longest_repeats,
    with_sparse_rank,
)
from haulcast.session import materialize

MIN_LINES = 1
MIN_CHARS = 0


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, compared by 128-bit hash, with the line id as `symbol`.

    `line_no` indexes all lines of the document and `pos` only those containing a word. `end` is the exclusive end
    position of the line's segment, and `chars_through` is the running total of `chars` within the document.
    """

    def build_line_struct(line: Column, line_no: Column) -> Column:
        hashes = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        return F.when(
            line.rlike(WORD_PATTERN),
            F.struct(line_no.alias("line_no"), F.length(line).alias("chars"), *hashes),
        )

    line_structs = F.array_compact(
        F.transform(F.split("text", "\n"), build_line_struct)
    )
    lines = docs.select("doc_id", F.posexplode(line_structs).alias("pos", "line"))
    lines = materialize(lines.select("doc_id", "pos", "line.*"))
    duplicate_hashes = (
        lines.groupBy("high", "low").count().filter(F.col("count") > 1).drop("count")
    )
    lines = lines.join(
        broadcast_if_small(with_sparse_rank(duplicate_hashes, "symbol")),
        ["high", "low"],
    )

    window = (
        Window.partitionBy("doc_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = lines.withColumns(
        {
            "segment": F.col("pos") - F.row_number().over(window),
            "chars_through": F.sum("chars").over(window),
        }
    )
    segment_end = F.max("pos").over(Window.partitionBy("doc_id", "segment")) + 1
    return lines.withColumn("end", segment_end).drop("high", "low", "segment")


def _find_repeats(lines: DataFrame, block_suffixes: int) -> DataFrame:
    """Return the longest repeat at each position of a segment's first copy, plus each later copy as a single repeat."""
    symbols = F.sort_array(F.collect_list(F.struct("pos", "symbol")))["symbol"]
    segments = materialize(
        lines.groupBy("doc_id", "end").agg(
            F.min("pos").alias("pos"), symbols.alias("symbols")
        )
    )
    first_copies = segments.groupBy("symbols").agg(
        F.min(F.struct("doc_id", "pos", "end")).alias("first")
    )
    first_copies = broadcast_if_small(first_copies, 48 + 8 * F.size("symbols"))

    duplicates = segments.join(first_copies, "symbols").filter(
        "doc_id != first.doc_id OR pos != first.pos"
    )
    duplicates = duplicates.selectExpr(
        "doc_id", "pos", "`end` - pos AS length", "first.doc_id AS source_id"
    )
    exploded = first_copies.select(
        "first.*", F.posexplode("symbols").alias("step", "symbol")
    )
    exploded = exploded.select(
        "doc_id", (F.col("pos") + F.col("step")).alias("pos"), "end", "symbol"
    )
    return duplicates.unionByName(find_longest_repeats(exploded, block_suffixes))


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Find maximal runs of lines with a copy that starts earlier in the same document, or in one with a smaller id.

    Returns `doc_id`, the zero-based `first_line` and `last_line`, `n_lines`, `n_chars`, and the `source_id` of a
    document with an earlier copy. Runs shorter than `min_lines` lines or `min_chars` characters are filtered out; the
    defaults keep all runs. Runs may overlap, but none contains another.
    """
    lines = materialize(_find_duplicate_lines(deduplicate_documents(docs)))
    repeats = _find_repeats(lines, block_suffixes).groupBy(
        "doc_id", (F.col("pos") + F.col("length") - 1).alias("last")
    )
    runs = repeats.agg(
        F.min("pos").alias("pos"), F.min_by("source_id", "pos").alias("source_id")
    )
    first_lines = lines.selectExpr(
        "doc_id",
        "pos",
        "line_no AS first_line",
        "chars_through - chars AS chars_before",
    )
    last_lines = lines.selectExpr(
        "doc_id", "pos AS last", "line_no AS last_line", "chars_through"
    )
    runs = runs.join(last_lines, ["doc_id", "last"]).join(
        first_lines, ["doc_id", "pos"]
    )
    runs = runs.selectExpr(
        "doc_id",
        "first_line",
        "last_line",
        "last - pos + 1 AS n_lines",
        "chars_through - chars_before AS n_chars",
        "source_id",
    )
    return runs.filter(
        (F.col("n_lines") >= min_lines) & (F.col("n_chars") >= min_chars)
    )


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. `runs` must be sorted."""
    starts = F.array_prepend(
        F.transform(runs["last_line"], lambda last_line: last_line + 1), 0
    )
    stops = F.array_append(runs["first_line"], F.size(lines))
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.slice(
            lines, start + 1, F.greatest(stop - start, F.lit(0))
        ),
    )
    return F.flatten(gaps)


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Delete the runs found by `find_repeated_runs`, including any blank lines inside them.

    Returns one row per document with the remaining `text`, the `carry` columns, `n_lines`, `n_deleted` and `runs`.
    The first copy of every line is kept. A text without repeated runs is unchanged, and a null text stays null and
    counts as zero lines.
    """
    docs = deduplicate_documents(docs, *carry)
    run = F.struct("first_line", "last_line", "source_id")
    runs = find_repeated_runs(docs, min_lines, min_chars).groupBy("doc_id")
    runs = runs.agg(F.sort_array(F.collect_list(run)).alias("runs"))

    lines = F.split("text", "\n")
    docs_with_runs = join_decisions(
        docs, runs, "left", 40 * F.size("runs")
    ).withColumns(
        {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
            "left": F.when(
                F.col("runs").isNotNull(),
                let(lines, lambda arr: _lines_outside_runs(arr, F.col("runs"))),
            ),
        }
    )
    return docs_with_runs.select(
        "doc_id",
        F.coalesce(F.array_join("left", "\n"), "text").alias("text"),
        *carry,
        "n_lines",
        F.coalesce(F.col("n_lines") - F.array_size("left"), F.lit(0)).alias(
            "n_deleted"
        ),
        F.coalesce("runs", F.array()).alias("runs"),
    )


def restore_near_duplicate_lines(
    docs: DataFrame, cleaned: DataFrame, clusters: DataFrame
) -> DataFrame:
    """For each near-duplicate in `cleaned`, restore the deleted lines that another member of its cluster still has.

    Line deduplication reduces a near-duplicate to its edited lines, which no longer match any document. Once restored,
    it is as similar to its original as before, since both lack the same boilerplate, and can be dropped as a whole.
    `clusters` is the output of `near_duplicates` for `docs`. Documents marked `kept` there are unchanged.
    """

    def explode_lines(texts: DataFrame) -> DataFrame:
        lines = F.posexplode(F.array_distinct(F.split("text", "\n"))).alias(
            "line_no", "line"
        )
        return texts.select("doc_id", "component_id", lines).withColumn(
            "key", F.xxhash64("component_id", "line")
        )

    duplicates = clusters.filter(~F.col("kept")).select("doc_id", "component_id")
    members = duplicates.union(
        duplicates.select("component_id", "component_id").distinct()
    )
    cleaned_members = materialize(
        join_decisions(cleaned.select("doc_id", "text"), members)
    )
    retained_keys = broadcast_if_small(
        explode_lines(cleaned_members).select("key").distinct()
    )
    to_restore = cleaned_members.filter(F.col("doc_id") != F.col("component_id")).drop(
        "text"
    )
    restored = (
        explode_lines(join_decisions(deduplicate_documents(docs), to_restore))
        .join(retained_keys, "key")
        .groupBy("doc_id")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    restored = restored.agg(F.array_join(sorted_lines, "\n").alias("_restored"))
    joined = join_decisions(cleaned, restored, "left", F.octet_length("_restored"))
    return joined.withColumn("text", F.coalesce("_restored", "text")).drop("_restored")
