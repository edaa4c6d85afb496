"""Binary Merkle trees of arbitrary size with batched inclusion proofs (Aumasson and Endignoux, 2018).

Hashes are lowercase hex SHA-256 digests. A parent is the hash of its children's concatenated hashes, and an unpaired
last node is hashed alone. A node is identified by its `tree`, its `level` above the leaves and its `index` from the
left. Every row also stores the leaf count of its tree as `size`.

Proofs are generated for *parts*, which are groups of nearby leaves (the Octopus algorithm). Their paths to the root
overlap, so a part needs only the few sibling nodes along those paths. It fetches each sibling once, computes the nodes
on the paths locally, and emits one proof per leaf.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulcast.llm.frames import map_small_groups
from haulcast.session import materialize

# Height of the subtrees that a task processes in one pass.
PART_LEVELS = 12

_NODE_SCHEMA = "tree long, size long, level int, index long, hash string"
_PROOF_SCHEMA = "proof array<struct<before: string, after: string>>"


def _tree_height(size: int) -> int:
    return max(size - 1, 0).bit_length()


def _parent_hashes(nodes: dict[int, str]) -> dict[int, str]:
    """Compute parent hashes, keyed by index, for nodes on one level. `nodes` must include all existing siblings."""
    left_indices = (index for index in nodes if index % 2 == 0)
    return {
        i // 2: hashlib.sha256((nodes[i] + nodes.get(i + 1, "")).encode()).hexdigest()
        for i in left_indices
    }


def required_proof_nodes(
    leaf_indices: Iterable[int], size: int
) -> Iterator[tuple[int, int]]:
    """Yield (level, index) for the minimal set of nodes needed to compute the root from the given leaves."""
    known_indices = set(leaf_indices)
    for level in range(_tree_height(size)):
        siblings = {index ^ 1 for index in known_indices} - known_indices
        yield from (
            (level, index) for index in sorted(siblings) if index << level < size
        )
        known_indices = {index // 2 for index in known_indices}


def build_merkle_trees(
    leaves_df: DataFrame, part_levels: int = PART_LEVELS
) -> DataFrame:
    """Build all tree nodes from a materialized DataFrame with the `tree`, `size`, `index` and `hash` of every leaf."""

    def build_subtree(part: list[dict]) -> Iterator[dict]:
        first, nodes = part[0], {node["index"]: node["hash"] for node in part}
        for level in range(
            first["level"],
            min(first["level"] + part_levels, _tree_height(first["size"])),
        ):
            nodes = _parent_hashes(nodes)
            yield from (
                first | {"level": level + 1, "index": index, "hash": digest}
                for index, digest in nodes.items()
            )

    layers = [
        leaves_df.select("tree", "size", F.lit(0).alias("level"), "index", "hash")
    ]
    for base_level in range(
        0, _tree_height(leaves_df.agg(F.max("size")).first()[0] or 0), part_levels
    ):
        frontier_df = layers[-1].filter((F.col("level") == base_level) & ~is_root())
        parts_df = frontier_df.withColumn("part", F.shiftright("index", part_levels))
        layers.append(
            materialize(
                map_small_groups(
                    parts_df, ["tree", "part"], build_subtree, _NODE_SCHEMA
                )
            )
        )
    return reduce(DataFrame.unionByName, layers)


def is_root() -> Column:
    return F.expr("shiftright(size - 1, level) = 0")


def _proof_node_requests(part: list[dict]) -> Iterator[dict]:
    required_nodes = required_proof_nodes(
        (leaf["index"] for leaf in part), part[0]["size"]
    )
    return (
        part[0] | {"level": level, "index": index} for level, index in required_nodes
    )


def _build_leaf_proofs(part: list[dict]) -> Iterator[dict]:
    """Yield each leaf with its inclusion proof, given a part's leaves and the sibling nodes fetched for it."""
    levels = [{} for _ in range(_tree_height(part[0]["size"]) + 1)]
    for node in part:
        levels[node["level"]][node["index"]] = node["hash"]
    for children, parents in zip(levels, levels[1:], strict=False):
        parents.update(_parent_hashes(children))
    steps = [
        {
            index: (
                (nodes[index - 1], "") if index % 2 else ("", nodes.get(index + 1, ""))
            )
            for index in nodes
        }
        for nodes in levels[:-1]
    ]
    for node in part:
        if node["leaf"]:
            yield node["leaf"] | {
                "proof": [
                    step[node["index"] >> level] for level, step in enumerate(steps)
                ]
            }


def add_merkle_proofs(
    leaves_df: DataFrame, nodes_df: DataFrame, part_levels: int = PART_LEVELS
) -> DataFrame:
    """Add an inclusion `proof` to selected leaves of the trees in `nodes_df`, preserving all columns of `leaves_df`.

    A proof has one step per level, holding the left (`before`) and right (`after`) sibling hashes, empty if absent.
    """
    keys = ["tree", "part"]
    part = F.shiftright("index", part_levels).alias("part")
    targets_df = leaves_df.select(
        "tree",
        part,
        "size",
        F.lit(0).alias("level"),
        "index",
        "hash",
        F.struct("*").alias("leaf"),
    )
    positions_df = targets_df.select(*keys, "size", "index")
    requests_df = map_small_groups(
        positions_df,
        keys,
        _proof_node_requests,
        "tree long, part long, level int, index long",
    )
    siblings_df = materialize(requests_df).join(nodes_df, ["tree", "level", "index"])
    schema = StructType([*leaves_df.schema, *StructType.fromDDL(_PROOF_SCHEMA)])
    return map_small_groups(
        targets_df.unionByName(siblings_df, allowMissingColumns=True),
        keys,
        _build_leaf_proofs,
        schema,
    )


def root_from_proof(leaf_hash: Column | str, proof: Column | str = "proof") -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf_hash,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def concat_proof_hashes(proof: Column | str = "proof") -> Column:
    """Concatenate a proof's hashes in leaf-to-root order."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
    )
