"""Distributed suffix array construction by prefix doubling (Manber and Myers, 1993), and repeat detection.

The input has one row per symbol: its `doc_id`, its `pos` in the document, the `end` of the sequence containing it, and
the `symbol`, a non-negative integer. A document may hold several sequences, each followed by an unused position.
*Earlier* refers to ordering by (`doc_id`, `pos`).
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.llm.frames import map_small_groups, broadcast_if_small
from haulcast.operators.ordered import with_global_row_number
from haulcast.session import materialize

BLOCK_SUFFIXES = 1 << 14
_BLOCKS_PER_MERGE = 256

_REPEAT_COLUMNS = ["doc_id", "pos", "length", "source_id"]
_ENTRY_SCHEMA = "index long, doc_id long, pos int, lcp int, length int, source_id long, is_open boolean"


def with_sparse_rank(distinct_rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based rank, with gaps, that orders distinct rows by all columns. Evaluate the result only once."""
    ordered = distinct_rows.repartitionByRange(
        *distinct_rows.columns
    ).sortWithinPartitions(*distinct_rows.columns)
    return ordered.withColumn(name, F.monotonically_increasing_id())


def compute_prefix_ranks(symbols: DataFrame) -> list[DataFrame]:
    """Return one DataFrame for each k = 0, 1, ..., whose `rank` orders the suffixes by their first 2**k symbols.

    Each doubling pairs a rank with the `next` one, 2**k symbols ahead, and sorts the distinct pairs. Once this splits
    no rank, no later doubling would, so the last level orders whole suffixes. Equal suffixes have the same rank.
    """
    sequence_window = Window.partitionBy("doc_id", "end").orderBy("pos")
    suffixes = symbols.withColumn("rank", F.col("symbol"))
    levels = []
    while True:
        level = materialize(
            suffixes.withColumn(
                "next", F.lead("rank", 1 << len(levels), -1).over(sequence_window)
            )
        )
        levels.append(level)
        splits = level.groupBy("rank").agg(
            (F.min("next") < F.max("next")).alias("splits")
        )
        if splits.filter("splits").count() == 0:
            return levels
        reranked = level.join(
            with_sparse_rank(level.select("rank", "next").distinct(), "finer"),
            ["rank", "next"],
        )
        suffixes = reranked.select(*symbols.columns, F.col("finer").alias("rank"))


def build_suffix_array(levels: Sequence[DataFrame]) -> tuple[DataFrame, int]:
    """Return the earliest occurrence of each distinct suffix with its sorted `index`, and the row count."""
    earliest = (
        levels[-1]
        .groupBy("rank")
        .agg(F.min(F.struct("doc_id", "pos", "symbol")).alias("earliest"))
    )
    return with_global_row_number(
        earliest.select("rank", "earliest.*"), ["rank"], "index"
    )


def with_lcp(suffix_array: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add `lcp`: the length of the longest common prefix of each suffix and its predecessor.

    Its bits are computed from highest to lowest, by comparing the ranks just past the prefix matched so far.
    """
    previous = suffix_array.select(F.col("index") + 1, "symbol", "doc_id", "pos").toDF(
        "index", "symbol", "other", "other_pos"
    )
    pairs = suffix_array.join(previous, ["index", "symbol"]).withColumn("lcp", F.lit(0))
    for k in reversed(range(len(levels) - 1)):
        for rank_col, doc_col, pos_col in (
            ("mine", "doc_id", "pos"),
            ("theirs", "other", "other_pos"),
        ):
            ranks = (
                levels[k]
                .select("doc_id", "pos", "rank")
                .toDF("at_doc", "at_pos", rank_col)
            )
            join_condition = [
                F.col("at_doc") == F.col(doc_col),
                F.col("at_pos") == F.col(pos_col) + F.col("lcp"),
            ]
            pairs = pairs.join(ranks, join_condition, "left").drop("at_doc", "at_pos")
        step = F.when(F.col("mine") == F.col("theirs"), 1 << k).otherwise(0)
        pairs = pairs.withColumn("lcp", F.col("lcp") + step).drop("mine", "theirs")
    return suffix_array.join(pairs.select("index", "lcp"), "index", "left").fillna(
        0, ["lcp"]
    )


def _scan_intervals(block: list[dict]) -> Iterator[dict]:
    """Traverse the LCP intervals of a block bottom-up (Abouelhoda et al., 2004), keeping the earliest suffix of each.

    When two intervals merge at a given depth, the later of their earliest suffixes repeats that many symbols of the
    other. A suffix with no earlier one between it and a block boundary stays *open*: it may repeat, or be repeated
    by, a suffix in another block. The `lcp` of an open suffix is recomputed relative to the previous open suffix.
    """
    block.sort(key=itemgetter("index"))
    get_position = itemgetter("doc_id", "pos")
    stack = []
    for earliest, next_lcp in zip(
        block, [entry["lcp"] for entry in block[1:]] + [0], strict=True
    ):
        while stack and stack[-1][0] >= next_lcp:
            depth, other = stack.pop()
            earliest, later = sorted((earliest, other), key=get_position)
            if depth > later["length"]:
                later.update(length=depth, source_id=earliest["doc_id"])
        stack.append((next_lcp, earliest))

    positions = [get_position(entry) for entry in block]
    open_positions = {
        *accumulate(positions, min),
        *accumulate(reversed(positions), min),
    }
    lcp = None
    for entry in block:
        lcp = entry["lcp"] if lcp is None else min(lcp, entry["lcp"])
        if get_position(entry) in open_positions:
            yield entry | {"lcp": lcp, "is_open": True}
            lcp = None
        elif entry["length"]:
            yield entry | {"is_open": False}


def find_longest_repeats(
    symbols: DataFrame, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return the `length` of the longest match with an earlier position, for each `doc_id` and `pos` that has one.

    `source_id` is a document with such an earlier occurrence. Blocks of the suffix array are scanned in parallel, then
    the few suffixes left open are rescanned in progressively larger blocks. Block size does not affect the lengths.
    """
    levels = compute_prefix_ranks(symbols)
    suffix_array, n_suffixes = build_suffix_array(levels)
    first_occurrences = suffix_array.select(
        "rank", F.col("doc_id").alias("source_id"), F.col("pos").alias("source_pos")
    )
    duplicates = (
        levels[-1]
        .join(broadcast_if_small(first_occurrences), "rank")
        .filter("doc_id != source_id OR pos != source_pos")
    )
    repeats = [duplicates.withColumn("length", F.col("end") - F.col("pos"))]

    entries = with_lcp(suffix_array, levels).select("index", "doc_id", "pos", "lcp")
    entries = entries.withColumns(
        {"length": F.lit(0), "source_id": F.lit(None).cast("long")}
    )
    block_size = block_suffixes
    while True:
        blocks = entries.withColumn("block", F.expr(f"index div {block_size}"))
        scanned = materialize(
            map_small_groups(blocks, ["block"], _scan_intervals, _ENTRY_SCHEMA)
        )
        if block_size >= n_suffixes:
            break
        repeats.append(scanned.filter(~F.col("is_open")))
        entries = scanned.filter("is_open")
        block_size = block_size * _BLOCKS_PER_MERGE
    return reduce(
        DataFrame.union, (df.select(*_REPEAT_COLUMNS) for df in [*repeats, scanned])
    ).filter(F.col("length") > 0)
