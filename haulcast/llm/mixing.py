"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

The mix is a sequence of fixed-size blocks of words, divided among the output shards. Each successive block is
allocated to the source with the highest quotient `target / (2 * allocated blocks + 1)`. A source's allocation never
shrinks as the total grows, so every shard, and every prefix of the shards, has the target proportions.

Unpartitioned windows here cover at most a few rows per source. Documents are never partitioned by source alone.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED
from haulcast.llm.corpus import WORD_PATTERN, deduplicate_documents, word_count
from haulcast.llm.frames import running_total, broadcast_if_small
from haulcast.operators.skew import null_safe_join
from haulcast.session import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, using each text at most `max_epochs` times.

    `weights` is either a mapping from source to weight, with 0 for unlisted sources, or a sequence that is cycled over
    the sources in code-point order, null last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 16
    n_shards: int = 8
    seed: int = SEED

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "A mix needs weights, all of them finite and none negative"
            )
        if min(self.max_epochs, self.block_words, self.n_shards) < 1 or self.budget < 0:
            raise ValueError(
                "Epochs, block size and shards must be positive, and the budget not negative"
            )


@dataclass(frozen=True)
class MixPlan:
    """The configuration (`recipe`) and tables of a planned mix.

    - `sizes`: `doc_id`, `source` and `size` in words of every document.
    - `sources`: `source`, `source_no`, `source_size`, `weight` and `target`.
    - `quotas`: per `source_no` and `shard`, the `quota` of blocks, starting at `first_block`.
    - `spans`: the ranges each `shard` reads: `n_words` of a `doc_id`, starting at `first_word`, in a given `epoch`.
    """

    recipe: MixConfig
    sizes: DataFrame
    sources: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def by_document(self) -> DataFrame:
        """Return each document's `size`, its source's `source_size` and `target`, and words `taken` over all epochs."""
        sampled_words = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        joined = (
            null_safe_join(self.sizes, self.sources, ["source"])
            .join(sampled_words, "doc_id", "left")
            .fillna(0, ["taken"])
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return `doc_id`, `text`, `source` and the `carry` columns, with one row for each time a document is sampled.

        The one partially sampled document per source counts if at least half of it is sampled. In seeded order, a
        source's documents all have the same copy count up to a cutoff, and one fewer after it. Texts therefore only
        join a table with one row per source, and are not shuffled however large the corpus.
        """
        sort_key = F.struct(_sampling_hash(self.recipe), "doc_id").alias("place")
        copies = F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")
        cutoff = F.struct(
            F.max(F.struct(copies, sort_key)).alias("last"),
            F.min(copies).alias("after"),
        ).alias("_step")
        cutoffs = (
            self.by_document().filter(F.col("size") > 0).groupBy("source").agg(cutoff)
        )

        docs = deduplicate_documents(docs, "source", *carry).filter(
            F.col("text").rlike(WORD_PATTERN)
        )
        joined = null_safe_join(
            docs,
            broadcast_if_small(
                cutoffs, 64 + F.coalesce(F.octet_length("source"), F.lit(0))
            ),
            ["source"],
        )
        repeat_count = F.when(
            sort_key <= F.col("_step.last.place"), F.col("_step.last.copies")
        ).otherwise(F.col("_step.after"))
        return joined.withColumn(
            "_step", F.explode(F.array_repeat(F.lit(0), repeat_count))
        ).drop("_step")


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(f"mixing:{config.seed}"), "doc_id").alias("draw")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    matches = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*matches, F.lit(0.0))


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing what a source cannot supply within `max_epochs` (water-filling).

    Sources are exhausted in order of capacity per unit weight. Assuming the wrong number of exhausted sources
    underestimates the words per unit weight, so the correct level is the maximum of all candidate levels.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumn("weight", _source_weight(config.weights))
    capacity = F.col("source_size") * config.max_epochs
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "source_no"
    )
    exhausted_capacity = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    desc_window = Window.orderBy(
        F.try_divide(capacity, "weight").desc_nulls_first(), F.desc("source_no")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = F.sum("source_size").over(global_window) * float(config.budget)
    candidates = sources.withColumn(
        "level", F.try_divide(budget - exhausted_capacity, remaining_weight)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return candidates.withColumn(
        "target", F.least(capacity.cast("double"), level * F.col("weight"))
    ).drop("level")


def apportion_blocks(sources: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    """Allocate `n_blocks` to the sources (`source_no`, `target`), shard by shard. Ties go to the lower `source_no`.

    There is no need to compute a quotient for every block. Rounding shifts each of n sources by at most half a block,
    so its allocation lies between its exact shares of the total minus and plus n / 2 blocks. Only the blocks between
    these bounds are ranked.
    """
    active_sources = sources.filter(F.col("target") > 0).select("source_no", "target")
    n_sources, total_target = active_sources.agg(F.count("*"), F.sum("target")).first()
    cumulative_blocks = F.lit(
        [n_blocks * shard // n_shards for shard in range(1, n_shards + 1)]
    ).cast("array<long>")
    share = F.col("target") / total_target
    candidates = active_sources.select(
        "*", F.posexplode(cumulative_blocks).alias("shard", "house")
    ).withColumns(
        {
            "sure": F.greatest(
                F.floor(share * (F.col("house") - n_sources / 2)), F.lit(0)
            ),
            "most": F.floor(share * (F.col("house") + n_sources / 2)) + 1,
        }
    )
    shard_window = Window.partitionBy("shard")
    candidates = candidates.withColumn(
        "open", F.col("house") - F.sum("sure").over(shard_window)
    )
    candidates = candidates.withColumn(
        "block", F.explode(F.sequence(F.col("sure") + 1, "most"))
    )
    quotient = F.col("target") / (2 * F.col("block") - 1)
    ranked = candidates.withColumn(
        "wins",
        F.row_number().over(shard_window.orderBy(quotient.desc(), "source_no"))
        <= F.col("open"),
    )
    allocations = ranked.groupBy("source_no", "shard").agg(
        (F.max("sure") + F.count_if("wins")).alias("won")
    )
    offset = F.lag("won", 1, 0).over(Window.partitionBy("source_no").orderBy("shard"))
    return allocations.select(
        "source_no",
        "shard",
        offset.alias("first_block"),
        (F.col("won") - offset).alias("quota"),
    )


def select_blocks(
    sizes: DataFrame, sources: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Fill the quotas with a seeded sample of blocks and return the document spans they cover.

    A source's documents are put in seeded random order, concatenated once per epoch and split into blocks. Taking the
    leading blocks therefore samples without replacement, and no text repeats until the whole source has been used.
    """
    first_block = F.col("first_block")
    stop_block = F.col("first_block") + F.col("quota")
    word_range = F.struct(
        "shard",
        (first_block * config.block_words).alias("first"),
        (stop_block * config.block_words).alias("stop"),
    )
    word_ranges = (
        quotas.filter(F.col("quota") > 0)
        .groupBy("source_no")
        .agg(F.collect_list(word_range).alias("claims"))
    )

    docs = null_safe_join(sizes.filter(F.col("size") > 0), sources, ["source"])
    docs = docs.select(
        "doc_id", "size", "source_no", "source_size", _sampling_hash(config)
    )
    docs = running_total(
        docs, ["source_no"], ["draw", "doc_id"], F.col("size"), "before"
    )
    docs = docs.join(
        broadcast_if_small(word_ranges, 40 * F.size("claims")), "source_no"
    )
    doc_epochs = docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("before")
    end = start + F.col("size")
    spans = doc_epochs.select(
        "*",
        F.inline(
            F.filter("claims", lambda x: (x["first"] < end) & (x["stop"] > start))
        ),
    )
    return spans.select(
        "shard",
        "doc_id",
        "epoch",
        (F.greatest("first", start) - start).alias("first_word"),
        (F.least("stop", end) - F.greatest("first", start)).alias("n_words"),
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Build a deterministic mix plan in which every source is within about one block of its target.

    A document without words has size 0 and is never sampled. A source without words has target 0.
    """
    sizes = materialize(
        deduplicate_documents(docs, "source").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    sources = broadcast_if_small(
        compute_source_targets(sizes, config),
        F.coalesce(F.octet_length("source"), F.lit(0)),
    )
    n_words = round(sources.agg(F.sum("target")).first()[0] or 0)
    quotas = apportion_blocks(
        sources, math.ceil(n_words / config.block_words), config.n_shards
    )
    return MixPlan(
        config, sizes, sources, quotas, select_blocks(sizes, sources, quotas, config)
    )
