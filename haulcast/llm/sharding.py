"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start in random shards. In each sweep, a document proposes a
move to the shard that holds most of its neighbours, and moves are accepted subject to shard capacity. Documents
without links are assigned last, to balance the shard sizes.
"""

import logging
from collections import defaultdict
from itertools import accumulate, count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED
from haulcast.llm.corpus import deduplicate_by_key
from haulcast.llm.frames import running_total, broadcast_if_small
from haulcast.session import create_local_df, materialize, release

log = logging.getLogger(__name__)

# Moves are accepted in groups. Only the group totals are collected to the driver, and these limits bound their number.
MAX_SHARDS = 256
MAX_MOVE_GROUPS = MAX_SHARDS**2
# Stop early after this many sweeps without a new lowest edge cut, as the moves are oscillating.
PATIENCE = 5


def links_within_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Link each `doc_id` to its group's minimum, as `neighbour`, giving one link per member instead of all pairs."""
    id_ranges = members.groupBy(group_col).agg(
        F.min("doc_id").alias("neighbour"), F.max("doc_id").alias("last")
    )
    hubs = broadcast_if_small(
        id_ranges.filter(F.col("neighbour") < F.col("last")),
        F.octet_length(F.col(group_col).cast("string")),
    )
    return (
        members.select("doc_id", group_col)
        .join(hubs, group_col)
        .select("doc_id", "neighbour")
    )


def _compute_shard_loads(assignments: DataFrame, n_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _assign_by_water_filling(
    nodes: DataFrame, total_size: int, loads: list[int]
) -> DataFrame:
    """Assign each node a `shard` by water-filling: spread `total_size` so the least loaded shards reach equal load."""
    target_load = min(
        (total_size + cumulative_load) / n
        for n, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = F.lit(
        [
            float(bound)
            for bound in accumulate(max(target_load - load, 0) for load in loads)
        ]
    )
    with_offsets = running_total(nodes, [], ["draw", "doc_id"], F.col("size"), "before")
    shard_index = F.size(
        F.filter(bounds, lambda bound: bound <= F.col("before") + F.col("size") / 2)
    )
    return with_offsets.select(
        "doc_id",
        "size",
        "draw",
        F.least(shard_index, F.lit(len(loads) - 1)).alias("shard"),
    )


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `cut` edge count, the `target` shard with most of its neighbours, and the `gain` of moving."""
    # Without the rebalance this join would reuse the partitioning of `assignments`, and Spark could not split skewed partitions.
    labels = (
        assignments.select("doc_id", "shard")
        .toDF("neighbour", "target")
        .hint("rebalance")
    )
    votes = (
        edges.join(labels, "neighbour")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"))
    )
    vote_summary = votes.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("target", "votes"))).alias("tally"),
        F.max_by("target", F.struct("votes", F.xxhash64("doc_id", "target"))).alias(
            "target"
        ),
        F.sum("votes").alias("degree"),
    )
    internal_degree = F.coalesce(F.try_element_at("tally", "shard"), F.lit(0))
    metrics = {
        "gain": F.try_element_at("tally", "target") - internal_degree,
        "cut": F.col("degree") - internal_degree,
    }
    return assignments.join(vote_summary, "doc_id").withColumns(metrics).drop("tally")


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop moves into a shard that a higher-degree neighbour proposes to leave, so pairs do not swap forever."""
    rank = F.struct("degree", "draw", "doc_id")
    moving_neighbours = edges.join(
        proposals.select("doc_id", "shard", rank).toDF("neighbour", "target", "rank"),
        "neighbour",
    )
    max_ranks = moving_neighbours.groupBy("doc_id", "target").agg(
        F.max("rank").alias("leader")
    )
    joined = proposals.join(max_ranks, ["doc_id", "target"], "left")
    return joined.filter(F.col("leader").isNull() | (rank > F.col("leader"))).drop(
        "leader"
    )


def select_feasible_moves(
    move_groups: list[Row], loads: list[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Return the accepted move groups and the resulting shard loads. No shard grows beyond `capacity`.

    All moves are accepted initially, so that full shards can still exchange nodes. Each overloaded shard then rejects
    the incoming groups with the lowest gain per unit of size, until no shard is overloaded.
    """
    limits, loads, incoming = (
        [max(load, capacity) for load in loads],
        list(loads),
        defaultdict(list),
    )
    for group in sorted(
        move_groups, key=lambda group: (group.size / group.gain, group)
    ):
        incoming[group.target].append(group)
        loads[group.shard] -= group.size
        loads[group.target] += group.size
    shards_to_check = list(incoming)
    while shards_to_check:
        shard = shards_to_check.pop()
        while loads[shard] > limits[shard]:
            group = incoming[shard].pop()
            loads[shard] -= group.size
            loads[group.shard] += group.size
            shards_to_check.append(group.shard)
    return [group for groups in incoming.values() for group in groups], loads


def _propagate_labels(
    initial: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    max_sweeps: int | None,
) -> DataFrame:
    """Run label propagation. A node whose move is rejected skips a sweep, so its neighbours can move to it instead."""
    loads = _compute_shard_loads(initial, n_shards)
    columns = initial.columns
    group_keys = ["shard", "target", "lot"]
    assignments = initial.withColumn("rests", F.lit(False))
    to_release = [initial]
    cut_history = []
    idle_sweeps = 0
    for sweep in count():
        assignments = materialize(_propose_moves(assignments, edges))
        for df in to_release:
            release(df)
        proposals = assignments.filter(F.col("gain") > 0)
        n_proposals, n_cut_endpoints = assignments.agg(
            F.count_if(F.col("gain") > 0), F.sum("cut")
        ).first()
        cut_history.append((n_cut_endpoints or 0) // 2)
        has_converged = n_proposals == 0 or idle_sweeps == 2
        if (
            has_converged
            or sweep == max_sweeps
            or sweep - cut_history.index(min(cut_history)) == PATIENCE
        ):
            level, outcome = (
                (logging.INFO, "settled")
                if has_converged
                else (logging.WARNING, "did not settle")
            )
            log.log(
                level,
                "Shards %s in %d sweeps: %d links cut, %d moves left",
                outcome,
                sweep,
                cut_history[-1],
                n_proposals,
            )
            return assignments.select(*columns)
        group_id = F.pmod(
            F.xxhash64("draw", F.lit(sweep)), MAX_MOVE_GROUPS // n_shards**2
        )
        moves = materialize(
            _drop_conflicting_moves(
                proposals.filter(~F.col("rests")), edges
            ).withColumn("lot", group_id)
        )
        move_groups = (
            moves.groupBy(*group_keys)
            .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
            .collect()
        )
        accepted, loads = select_feasible_moves(move_groups, loads, capacity)
        to_release = [assignments, moves]
        idle_sweeps = 0 if accepted else idle_sweeps + 1

        rows = [
            (group.shard, group.target, group.lot, group.target) for group in accepted
        ]
        accepted_df = create_local_df(
            assignments.sparkSession,
            rows,
            "shard int, target int, lot long, goes_to int",
        )
        decisions = moves.join(F.broadcast(accepted_df), group_keys, "left").select(
            "doc_id", "lot", "goes_to"
        )
        assignments = assignments.join(decisions, "doc_id", "left").withColumn(
            "shard", F.coalesce("goes_to", "shard")
        )
        assignments = assignments.select(
            *columns,
            (F.col("lot").isNotNull() & F.col("goes_to").isNull()).alias("rests"),
        )


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    n_shards: int = 8,
    slack: float = 0.005,
    max_sweeps: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Assign each of the `nodes` (`doc_id`, `size`) a `shard`, and a zero-based `slot` in seeded random order.

    `links` has the columns `doc_id` and `neighbour`. Links are undirected and deduplicated, and self-loops and links to
    null or unknown nodes are ignored. A null size counts as 0, and nodes are deduplicated by keeping the largest.

    A shard exceeds the mean size by at most the fraction `slack`, or else by one node. A connected component that is
    too large for one shard is therefore split. A node stays if its current shard ties for most neighbours; ties between
    other shards are broken by a hash of its id.

    Propagation runs until no more moves are accepted. If the edge cut stops improving before that, or `max_sweeps` is
    set and reached, it stops and logs a warning with the number of remaining moves.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must lie between 1 and {MAX_SHARDS}")
    random_key = F.xxhash64(F.lit(f"sharding:{seed}"), "doc_id").alias("draw")
    size = F.coalesce("size", F.lit(0)).cast("long").alias("size")
    nodes = deduplicate_by_key(nodes, "doc_id", "size").select(
        "doc_id", size, random_key
    )
    links = links.select(
        F.col("doc_id").cast("long"), F.col("neighbour").cast("long")
    ).filter("doc_id != neighbour")
    for endpoint in ("doc_id", "neighbour"):
        links = links.join(
            nodes.select(F.col("doc_id").alias(endpoint)), endpoint, "left_semi"
        )
    both_directions = F.array(
        F.array("doc_id", "neighbour"), F.array("neighbour", "doc_id")
    )
    edges = links.select(F.explode(both_directions).alias("ends")).selectExpr(
        "ends[0] AS doc_id", "ends[1] AS neighbour"
    )
    edges = materialize(edges.distinct())

    # Assign small isolated nodes last, so that the final balancing is as fine-grained as their sizes allow.
    mean_size = nodes.agg(F.avg("size")).first()[0]
    phase_expr = (
        F.when(F.col("linked"), "linked")
        .when(F.col("size") > mean_size, "large")
        .otherwise("small")
    )
    linked = edges.select("doc_id").distinct().withColumn("linked", F.lit(True))
    nodes = materialize(
        nodes.join(linked, "doc_id", "left").withColumn("turn", phase_expr)
    )
    size_by_phase = dict(nodes.groupBy("turn").sum("size").collect())

    def assign_phase_nodes(phase: str, loads: list[int]) -> DataFrame:
        return materialize(
            _assign_by_water_filling(
                nodes.filter(F.col("turn") == phase), size_by_phase.get(phase, 0), loads
            )
        )

    capacity = (1 + slack) * sum(size_by_phase.values()) / n_shards
    assignments = _propagate_labels(
        assign_phase_nodes("linked", [0] * n_shards),
        edges,
        n_shards,
        capacity,
        max_sweeps,
    )
    for phase in ("large", "small"):
        assignments = assignments.unionByName(
            assign_phase_nodes(phase, _compute_shard_loads(assignments, n_shards))
        )
    shuffled = assignments.withColumn("draw", F.xxhash64("draw"))
    return running_total(
        shuffled, ["shard"], ["draw", "doc_id"], F.lit(1), "slot"
    ).drop("draw")
