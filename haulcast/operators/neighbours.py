"""Approximate k-nearest-neighbour search that avoids an all-pairs comparison.

Rows with identical vectors are first deduplicated into one *site*, so duplicates add no search cost. Sites are then
recursively partitioned around random pivots until every cell is small, and each cell is searched independently. A
single partition tree misses neighbours across cell boundaries, so trees are added until an exact search on a sample
of sites confirms the target recall. The same algorithm and recall guarantee apply to tables of every size.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED, uniform
from haulcast.operators.matrices import to_matrix
from haulcast.operators.skew import join_on_vector, join_lookup
from haulcast.session import materialize

log = logging.getLogger(__name__)

MAX_CELL_SITES = 1024
# Maximum number of pivots per cell and level, and of sites per pivot assignment task.
_MAX_PIVOTS = 1024
_ASSIGNMENT_SITES = 32_768
# Number of site pairs ranked per batch. Only the nearest pairs are retained.
_RANKED_PAIRS = 1 << 17
# Sites still in the same cell at this depth differ only by rounding error and are partitioned randomly.
_MAX_LEVELS = 12
_RECALL_SAMPLE_SIZE = 400
_FIRST_TREES, _MAX_TREES = 4, 64
_SITE_COLUMNS = ["cell", "site", "members", "vector"]
_NEAREST_SCHEMA = "site long, nearest array<struct<distance: double, id: long>>"


def _find_nearest_sites(
    queries: np.ndarray, sites: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact squared distances of each query's `k` nearest sites, unsorted."""
    n_nearest = min(k, len(sites))
    centred_sites = sites - queries[0]
    # Ranking only needs squared distances up to a per-query constant, which takes a single matrix product.
    sq_norms = np.square(centred_sites).sum(axis=1)
    indices = np.empty((len(queries), n_nearest), np.intp)
    sq_distances = np.empty((len(queries), n_nearest))
    sq_offsets = np.empty(len(queries))
    batch_size = max(_RANKED_PAIRS // max(len(sites), n_nearest * sites.shape[1]), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        centred_queries = queries[batch] - queries[0]
        indices[batch] = np.argpartition(
            -2 * centred_queries @ centred_sites.T + sq_norms, n_nearest - 1
        )[:, :n_nearest]
        sq_distances[batch] = np.square(
            sites[indices[batch]] - queries[batch, None, :]
        ).sum(axis=2)
        sq_offsets[batch] = np.square(centred_queries).sum(axis=1)

    # Far from the first query, rounding error can misrank near-duplicates. Re-rank them centred on a nearby query.
    imprecise = np.flatnonzero(
        (sq_distances.max(axis=1) < 1e-12 * sq_offsets) & (n_nearest < len(sites))
    )
    while len(imprecise):
        is_near = (
            np.square(queries[imprecise] - queries[imprecise[0]]).sum(axis=1)
            <= 1e-6 * sq_offsets[imprecise[0]]
        )
        indices[imprecise[is_near]], sq_distances[imprecise[is_near]] = (
            _find_nearest_sites(queries[imprecise[is_near]], sites, k)
        )
        imprecise = imprecise[~is_near]
    return indices, sq_distances


def _find_nearest_rows(queries: np.ndarray, sites: pa.Table, k: int) -> pa.Array:
    """Return each query's `k` nearest site members as a sorted array of (distance, id)."""
    indices, sq_distances = _find_nearest_sites(queries, to_matrix(sites["vector"]), k)
    distances = np.sqrt(sq_distances).ravel()
    n_nearest = indices.shape[1]
    # Expand each (query, site) pair to the site's members, then keep the top k per query.
    members = sites["members"].combine_chunks().take(indices.ravel())
    pair_idx = members.value_parent_indices().to_numpy()
    ids = members.flatten().to_numpy()
    order = np.lexsort((ids, distances[pair_idx], pair_idx // n_nearest))
    query_idx = pair_idx[order] // n_nearest
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    neighbours = pa.StructArray.from_arrays(
        [distances[pair_idx[order]], ids[order]], ["distance", "id"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pair_idx[order] // n_nearest, np.arange(len(queries) + 1)),
        neighbours,
    )


def _assign_nearest_pivot(sites: pa.Table, pivots: pa.Table) -> pa.Table:
    """Add each site's nearest `pivot`, or 0 if no pivots were sampled for its cell."""
    pivot_ids = np.zeros(sites.num_rows, np.int64)
    if sites.num_rows and pivots.num_rows:
        sites = sites.sort_by("site")
        pivots = pivots.sort_by("site")
        indices, sq_distances = _find_nearest_sites(
            to_matrix(sites["vector"]), to_matrix(pivots["vector"]), 2
        )
        pivot_ids = pivots["site"].to_numpy()[
            indices[np.arange(len(indices)), sq_distances.argmin(axis=1)]
        ]
    return sites.select(_SITE_COLUMNS).append_column("pivot", pa.array(pivot_ids))


def _split_cells(sites: DataFrame, level: int, max_cell: int, seed: int) -> DataFrame:
    """Partition sites into smaller cells, given their cell size in `_sites`. Large cells span multiple tasks."""
    n_pivots = F.least(F.ceil(F.col("_sites") * 4 / max_cell), F.lit(_MAX_PIVOTS))
    if level >= _MAX_LEVELS:
        assigned = sites.withColumn(
            "pivot", F.pmod(F.xxhash64("cell", "site"), n_pivots)
        )
    else:
        n_tasks = F.ceil(F.col("_sites") / _ASSIGNMENT_SITES)
        # Alias the pivot columns to avoid ambiguous references when cogrouping a DataFrame with itself.
        pivots = sites.filter(
            uniform(seed, "pivot", "cell", "site") * F.col("_sites") < n_pivots
        ).select(
            F.col("cell").alias("cell"),
            F.explode(F.sequence(F.lit(0), n_tasks - 1)).alias("task"),
            F.col("site").alias("site"),
            F.col("vector").alias("vector"),
        )
        grouped_sites = sites.withColumn(
            "task", F.pmod(F.xxhash64("site"), n_tasks)
        ).groupBy("cell", "task")
        schema = sites.select(*_SITE_COLUMNS, F.col("site").alias("pivot")).schema
        assigned = grouped_sites.cogroup(pivots.groupBy("cell", "task")).applyInArrow(
            _assign_nearest_pivot, schema
        )
    return assigned.withColumn("cell", F.xxhash64("cell", "pivot")).select(
        _SITE_COLUMNS
    )


def _search_trees(
    sites: DataFrame, tree_ids: range, k: int, max_cell: int, seed: int
) -> DataFrame:
    """Return the `nearest` rows within each site's leaf cell, for each tree."""
    pending = sites.select(
        F.explode(F.lit(list(tree_ids)).cast("array<long>")).alias("cell"), "*"
    )
    leaf_dfs = []
    while True:
        oversized_cells = (
            pending.groupBy("cell")
            .agg(F.count("*").alias("_sites"))
            .filter(F.col("_sites") > max_cell)
        )
        if oversized_cells.isEmpty():
            break
        with_sizes = join_lookup(pending, oversized_cells, ["cell"], ["site"], "left")
        pending = materialize(
            _split_cells(
                with_sizes.filter(F.col("_sites").isNotNull()),
                len(leaf_dfs),
                max_cell,
                seed,
            )
        )
        leaf_dfs.append(with_sizes.filter(F.col("_sites").isNull()).drop("_sites"))

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("site")
        return pa.table(
            {
                "site": cell["site"],
                "nearest": _find_nearest_rows(to_matrix(cell["vector"]), cell, k),
            }
        )

    cells = reduce(DataFrame.unionByName, leaf_dfs, pending)
    return cells.groupBy("cell").applyInArrow(search_cell, _NEAREST_SCHEMA)


def _estimate_recall(
    sites: DataFrame, neighbours: DataFrame, k: int, seed: int
) -> float:
    """Estimate the recall of `neighbours` against a brute-force search for a fixed-size sample of sites."""
    if k == 1:
        return 1.0
    sample = (
        sites.orderBy(uniform(seed, "audit", "site"))
        .limit(_RECALL_SAMPLE_SIZE)
        .toArrow()
    )
    ids = sample["site"].to_numpy()
    queries = to_matrix(sample["vector"])

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "site": ids,
                    "nearest": _find_nearest_rows(queries, pa.table(batch), k),
                }
            )

    candidates = sites.mapInArrow(search_batches, _NEAREST_SCHEMA).select(
        "site", F.inline("nearest")
    )
    rank = F.row_number().over(Window.partitionBy("site").orderBy("distance", "id"))
    exact_neighbours = candidates.withColumn("place", rank).filter(F.col("place") <= k)
    radii = exact_neighbours.groupBy("site").agg(
        F.max("distance").alias("reach"), F.count("*").alias("n_true")
    )
    n_hits = F.size(
        F.filter("nearest", lambda neighbour: neighbour["distance"] <= F.col("reach"))
    )
    # Exclude the self-match at the start of every list, which would inflate recall.
    return (
        neighbours.join(F.broadcast(radii), "site")
        .agg(F.sum(n_hits - 1) / F.sum(F.col("n_true") - 1))
        .first()[0]
    )


def _search_to_target_recall(
    sites: DataFrame, k: int, target_recall: float, max_cell: int, seed: int
) -> DataFrame:
    """Return each site's `nearest` rows, adding trees until the target recall is reached."""
    k = min(k, sites.agg(F.sum(F.size("members"))).first()[0] or 1)
    top_k = F.slice(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("nearest")))), 1, k
    )
    neighbours, tree_ids = None, range(_FIRST_TREES)
    while tree_ids:
        new_neighbours = _search_trees(sites, tree_ids, k, max_cell, seed)
        candidates = (
            new_neighbours
            if neighbours is None
            else new_neighbours.unionByName(neighbours)
        )
        neighbours = materialize(candidates.groupBy("site").agg(top_k.alias("nearest")))
        recall = _estimate_recall(sites, neighbours, k, seed)
        log.info(
            "%d trees find %.1f%% of the true neighbours", tree_ids.stop, 100 * recall
        )
        if (
            recall >= target_recall
            and neighbours.filter(F.size("nearest") < k).isEmpty()
        ):
            return neighbours
        # Misses are nearly independent across trees, so the required tree count can be extrapolated.
        required_trees = (
            tree_ids.stop
            * math.log(1 - target_recall)
            / math.log(1 - min(max(recall, 0.5), target_recall))
        )
        tree_ids = range(
            tree_ids.stop, min(math.ceil(1.25 * required_trees), _MAX_TREES)
        )
    raise RuntimeError(
        f"{_MAX_TREES} trees found only {recall:.1%} of the true neighbours; allow larger cells"
    )


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    target_recall: float = 0.95,
    max_cell: int = MAX_CELL_SITES,
    seed: int = SEED,
) -> DataFrame:
    """Return the `id` and k nearest `neighbours` of each `(id, vector)` row, or all other rows if there are fewer.

    Neighbours are structs of exact Euclidean `distance` and `id`, in that order, and exclude the row itself.
    `target_recall` must be below 1.
    """
    # Ties between duplicate vectors are broken by lowest id, so only the first k + 1 can ever be neighbours.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = points.withColumn("place", rank).filter(F.col("place") <= k + 1)
    sites = candidates.groupBy("vector").agg(
        F.min("id").alias("site"), F.array_sort(F.collect_list("id")).alias("members")
    )
    sites = materialize(sites.select("site", "members", "vector"))
    nearest_by_vector = sites.join(
        _search_to_target_recall(sites, k + 1, target_recall, max_cell, seed), "site"
    ).select("vector", "nearest")
    joined = join_on_vector(points, nearest_by_vector, "vector", ["id"])
    neighbours = F.filter("nearest", lambda neighbour: neighbour["id"] != F.col("id"))
    return joined.select("id", F.slice(neighbours, 1, k).alias("neighbours"))
