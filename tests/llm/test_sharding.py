import logging
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, count

import pandas as pd
from pyspark.sql import Row

from haulcast.llm import queries
from haulcast.llm.sharding import MAX_MOVE_GROUPS, assign_shards, select_feasible_moves
from haulcast.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    distinct,
    create_docs_df,
    make_docs,
    generate_text,
)
from tests.llm.spark_hashes import int32_bytes, xxhash64


def run_assign_shards(
    spark, sizes: list[tuple], edges: list[tuple], **options
) -> pd.DataFrame:
    nodes_df = create_local_df(spark, sizes, "doc_id int, size int")
    edges_df = create_local_df(spark, edges, "doc_id int, neighbour int")
    return (
        assign_shards(nodes_df.coalesce(2), edges_df.coalesce(2), **options)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_full_shards_allow_swaps_and_reject_lowest_gain_first():
    move_row = Row("shard", "target", "lot", "size", "gain")
    high_gain = move_row(0, 1, 0, 10, 9)
    low_gain = move_row(0, 1, 1, 10, 1)
    reverse_move = move_row(1, 0, 0, 10, 1)
    accepted, loads = select_feasible_moves(
        [low_gain, high_gain, reverse_move], [100, 100], 100
    )
    assert (sorted(accepted), loads) == ([high_gain, reverse_move], [100, 100])
    # Rejecting the second move puts shard 1 over capacity, so the first must be rejected too.
    assert select_feasible_moves(
        [high_gain, move_row(1, 2, 0, 10, 1)], [100, 100, 100], 100
    ) == ([], [100, 100, 100])


def reference_label_propagation(
    sizes: dict[int, int], edges: list[tuple], n_shards: int, slack: float
) -> dict[int, int]:
    """Run balanced label propagation in pure Python. Assumes the graph has no isolated nodes."""
    hashes = {node: xxhash64(b"sharding:20", node) for node in sizes}
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    sorted_nodes = sorted(sizes, key=hashes.get)
    mean_load = sum(sizes.values()) / n_shards
    cumulative_sizes = dict(
        zip(sorted_nodes, accumulate(map(sizes.get, sorted_nodes)), strict=True)
    )
    shard, deferred, idle_sweeps = (
        {
            node: int((cumulative_sizes[node] - size / 2) // mean_load)
            for node, size in sizes.items()
        },
        set(),
        0,
    )
    priority = {node: (len(neighbours[node]), hashes[node]) for node in sizes}
    for sweep in count():
        candidates, move_groups = {}, defaultdict(list)
        for node in sizes:
            votes = Counter(shard[neighbour] for neighbour in neighbours[node])
            *_, target = max(
                (n, xxhash64(node, int32_bytes(target)), target)
                for target, n in votes.items()
            )
            if votes[target] > votes[shard[node]]:
                candidates[node] = target, votes[target] - votes[shard[node]]
        if not candidates or idle_sweeps == 2:
            return shard
        active = candidates.keys() - deferred
        for node in active:
            target = candidates[node][0]
            if all(
                priority[node] > priority[neighbour]
                for neighbour in neighbours[node] & active
                if shard[neighbour] == target
            ):
                move_groups[
                    shard[node],
                    target,
                    xxhash64(hashes[node], int32_bytes(sweep))
                    % (MAX_MOVE_GROUPS // n_shards**2),
                ].append(node)
        move_row = Row("shard", "target", "lot", "size", "gain")
        proposed = [
            move_row(
                *key,
                sum(map(sizes.get, members)),
                sum(candidates[member][1] for member in members)
            )
            for key, members in move_groups.items()
        ]
        loads = [
            sum(size for node, size in sizes.items() if shard[node] == shard_id)
            for shard_id in range(n_shards)
        ]
        accepted, _ = select_feasible_moves(proposed, loads, (1 + slack) * mean_load)
        moved = {
            node: move.target for move in accepted for node in move_groups[move[:3]]
        }
        shard, idle_sweeps = shard | moved, 0 if accepted else idle_sweeps + 1
        deferred = {
            node for members in move_groups.values() for node in members
        } - moved.keys()


def test_propagation_converges_to_reference_assignment(spark, caplog):
    rng = random.Random(5)
    edges = [(i, i - i % 5 + rng.randrange(i % 5)) for i in range(40) if i % 5] + [
        (0, 7),
        (12, 33),
        (21, 38),
    ]
    sizes = {i: rng.randint(5, 15) for i in range(40)}
    with caplog.at_level(logging.INFO, "haulcast"):
        assignments = run_assign_shards(
            spark, list(sizes.items()), edges, n_shards=3, slack=0.1
        )
    assert (
        assignments.shard.to_dict() == reference_label_propagation(sizes, edges, 3, 0.1)
        and "Shards settled" in caplog.text
    )


def test_propagation_reduces_edge_cut_and_warns_if_not_converged(spark, caplog):
    rng = random.Random(2)
    edges = [(i, i - i % 6 + j) for i in range(600) for j in range(i % 6)]
    edges += [(rng.randrange(600), rng.randrange(600)) for _ in range(60)]
    sizes = [(i, rng.randint(5, 15)) for i in range(600)]
    assignments = run_assign_shards(
        spark, sizes, edges, n_shards=4, slack=0.05, max_sweeps=5
    )
    cut_ratio = sum(
        assignments.shard[left] != assignments.shard[right] for left, right in edges
    ) / len(edges)
    loads = assignments.groupby("shard")["size"].sum()
    assert cut_ratio < 0.15 and loads.max() <= 1.05 * loads.mean()
    run_assign_shards(spark, sizes, edges, n_shards=4, max_sweeps=0)
    assert "did not settle in 0 sweeps" in caplog.text
    assert_contiguous_slots(assignments)


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_capacity(
    spark, tmp_path
):
    texts = [generate_text(20, "hot")] * 400 + [
        generate_text(20, i // 3) for i in range(150)
    ]
    texts += [generate_text(i % 40, -i) for i in range(650)]
    create_docs_df(spark, make_docs(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assignments = (
        queries.balanced_shards(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    loads = assignments.groupby("shard")["size"].sum()
    assert (
        list(loads.index) == list(range(8))
        and loads.max() - loads.min() < 0.03 * loads.mean()
    )
    assert (
        assignments[400:550].groupby("text_crc32").shard.nunique() == 1
    ).mean() > 0.9
    assert assignments[:400].groupby("shard")["size"].sum().max() > 0.8 * loads.mean()
    assert_contiguous_slots(assignments)


def test_edge_case_docs_have_correct_size_and_checksum(spark, tmp_path):
    create_docs_df(spark, EDGE_CASE_DOCS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assignments = (
        queries.balanced_shards(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    encoded = {
        doc.doc_id: (doc.text or "").encode() for doc in distinct(EDGE_CASE_DOCS)
    }
    expected = [
        [doc_id, len(text) + 1, zlib.crc32(text)] for doc_id, text in encoded.items()
    ]
    assert assignments[["doc_id", "size", "text_crc32"]].to_numpy().tolist() == expected
    assert assignments.shard.between(0, 7).all()
    assert_contiguous_slots(assignments)


def test_invalid_nodes_and_edges_are_ignored(spark):
    assignments = run_assign_shards(
        spark,
        [(1, 5), (1, 9), (2, None), (None, 3), (3, 9)],
        [(1, 1), (1, 77), (None, 2)],
        n_shards=2,
    )
    assert (
        assignments["size"].to_dict() == {1: 9, 2: 0, 3: 9}
        and assignments.shard[1] != assignments.shard[3]
    )
    assert run_assign_shards(spark, [], []).empty
