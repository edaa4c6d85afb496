"""Cluster near-duplicate documents using MinHash with LSH banding (Broder, 1997).

1. Compute a MinHash signature per document, and keep one representative of documents with identical shingle sets.
2. Put representatives in the same bucket if their signatures match on a whole band.
3. Compare each with the first member of its buckets, which connects most near-duplicates at linear cost.
4. If a bucket still spans several components, compare the members outside the largest with all other members.

This accounts for every link within a bucket without shuffling candidate pairs. Signatures are compared first, and texts
are joined in only for documents that pass this prefilter. Links are then verified on the full shingle sets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.draws import SEED
from haulcast.llm.components import connected_components
from haulcast.llm.corpus import deduplicate_documents, prepare_arrow_input
from haulcast.llm.frames import (
    join_decisions,
    map_batches,
    map_small_groups,
    broadcast_if_small,
)
from haulcast.llm.words import (
    Words,
    chunks,
    mix64,
    counts_to_offsets,
    hash_runs,
    reduce_sliding_windows,
)
from haulcast.session import materialize

# Target shingle count and approximate maximum document count for each side of a tile.
TILE_SHINGLES = 1 << 19
TILE_DOCUMENTS = 128

_TILE_KEYS = ["group", "row", "column"]
# Text chunk size, small enough for its shingles to stay in the CPU cache while all hash functions are applied.
_SKETCH_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents are linked if their shingle sets have a Jaccard similarity of at least `percent`.

    Only A-Z is lowercased before shingling. A pair with similarity s shares no bucket with probability
    `(1 - s ** band_size) ** bands`. With the defaults, this false negative rate is 4e-9 at 80% and under 1e-13 at 85%.
    A lower threshold needs more or smaller bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_size: int = 6
    seed: int = SEED

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def min_agreement(self) -> float:
        """Minimum matching hashes for a candidate pair: seven standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return self.n_hashes * threshold - 7 * math.sqrt(
            self.n_hashes * threshold * (1 - threshold)
        )


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than `width` words form a single shingle."""
    words = Words([text.lower() for text in texts])
    hashes = words.hashes()
    shingles = reduce_sliding_windows(hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            shingle_sets.append(
                hash_runs(hashes[start:stop], np.array([stop - start]))[: stop - start]
            )
    return shingle_sets


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Compute the b-bit MinHash of each non-empty set, one byte per multiply-add hash (Li and König, 2010)."""
    multipliers, addends = np.random.default_rng(similarity.seed).integers(
        0, 1 << 32, (2, similarity.n_hashes), np.uint32
    )
    values = np.concatenate([*shingle_sets, np.zeros(1, np.uint64)]).astype(np.uint32)
    offsets = counts_to_offsets([len(shingles) for shingles in shingle_sets])
    hashed = np.empty_like(values)
    min_hashes = np.empty((len(shingle_sets), similarity.n_hashes), np.uint64)
    for i, (multiplier, addend) in enumerate(
        zip(multipliers | 1, addends, strict=True)
    ):
        np.add(np.multiply(values, multiplier, out=hashed), addend, out=hashed)
        min_hashes[:, i] = np.minimum.reduceat(hashed, offsets)[:-1]
    return mix64(min_hashes).astype(np.uint8)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `n_shingles`, 128-bit shingle set `fingerprint` (null if empty) and `signature`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _SKETCH_BYTES):
            shingle_sets = compute_shingle_sets(
                chunk["text"].to_pylist(), similarity.shingle_words
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                for shingles in shingle_sets
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "signature": [
                    row.tobytes()
                    for row in compute_signatures(shingle_sets, similarity)
                ],
            }
            yield pa.record_batch(columns)

    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, signature binary",
    )


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, `band`, `bucket` and the bucket's `first` member, for buckets with at least two members."""
    size = similarity.band_size
    keys = (
        f"xxhash64({band}, substring(signature, {band * size + 1}, {size}))"
        for band in range(similarity.bands)
    )
    members = sketches.selectExpr(
        "doc_id", f"posexplode(array({', '.join(keys)})) AS (band, bucket)"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    return members.join(
        broadcast_if_small(buckets.filter(F.col("size") > 1).drop("size")), "bucket"
    )


def _split_into_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Split each `group` into bounded-size tiles, each pairing a subset of its probes with a subset of its members."""
    weight = F.least(
        F.greatest("n_shingles", F.lit(TILE_SHINGLES // tile_documents)),
        F.lit(TILE_SHINGLES),
    )
    grid_shapes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), weight)) / TILE_SHINGLES).alias("rows"),
        F.ceil(F.sum(weight) / TILE_SHINGLES).alias("columns"),
    )
    members = members.join(broadcast_if_small(grid_shapes), "group")

    def hash_to_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count_col))

    def explode_indices(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probe_side = (
        members.filter("is_probe")
        .withColumn("row", hash_to_index("rows"))
        .withColumn("column", explode_indices("columns"))
    )
    member_side = members.withColumn("row", explode_indices("rows")).withColumn(
        "column", hash_to_index("columns")
    )
    tiles = probe_side.withColumn("asks", F.lit(True)).unionByName(
        member_side.withColumn("asks", F.lit(False))
    )
    return tiles.drop("rows", "columns", "n_shingles")


def _iter_candidate_matches(
    tile: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index with the indices of members of other components whose signatures are similar enough.

    Pairs that match on an earlier band are skipped, since that band's bucket handles them.
    """
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in tile), np.uint8
    ).reshape(len(tile), -1)
    doc_id, component, on_probe_side, is_probe = (
        np.array([member[name] for member in tile])
        for name in ("doc_id", "component", "asks", "is_probe")
    )
    for i in np.flatnonzero(on_probe_side):
        eligible = np.flatnonzero(
            ~on_probe_side
            & (component != component[i])
            & (~is_probe | (doc_id > doc_id[i]))
        )
        hash_matches = signatures[eligible] == signatures[i]
        is_similar = np.count_nonzero(hash_matches, axis=1) >= similarity.min_agreement
        earlier_bands = hash_matches[is_similar].reshape(
            -1, similarity.bands, similarity.band_size
        )[:, : tile[i]["band"]]
        candidates = eligible[is_similar][~earlier_bands.all(axis=2).any(axis=1)]
        if len(candidates):
            yield i, candidates


def _verify_candidate_links(
    tile: list[dict], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Verify candidates by exact Jaccard similarity and yield a spanning forest of the links within the tile."""
    shingle_sets = compute_shingle_sets(
        [member["text"] for member in tile], similarity.shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = np.array([member["component"] for member in tile])
    for i, candidates in _iter_candidate_matches(tile, similarity):
        candidates = candidates[labels[candidates] != labels[i]]
        if not len(candidates):
            continue
        candidate_shingles = np.concatenate(
            [shingle_sets[candidate] for candidate in candidates]
        )
        is_shared = (
            shingle_sets[i].take(
                np.searchsorted(shingle_sets[i], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        n_shared = np.diff(
            counts_to_offsets(is_shared)[counts_to_offsets(sizes[candidates])]
        )
        for candidate in candidates[
            100 * n_shared
            >= similarity.percent * (sizes[i] + sizes[candidates] - n_shared)
        ]:
            if labels[candidate] != labels[i]:
                labels[labels == labels[candidate]] = labels[i]
                yield {
                    "left": tile[i]["component"],
                    "right": tile[candidate]["component"],
                }


def _find_links(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_documents: int,
) -> DataFrame:
    """Find links between components by comparing each group's probes with all of its members."""

    def prefilter(tile: list[dict]) -> list[dict]:
        has_match = np.zeros(len(tile), bool)
        for i, candidates in _iter_candidate_matches(tile, similarity):
            has_match[i] = has_match[candidates] = True
        return [tile[i] for i in np.flatnonzero(has_match)]

    members = materialize(
        members.join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id")
    )
    tiles = _split_into_tiles(members, tile_documents)
    prefiltered = map_small_groups(tiles, _TILE_KEYS, prefilter, tiles.schema)
    with_text = join_decisions(texts, prefiltered, extra_bytes=similarity.n_hashes)
    return map_small_groups(
        with_text,
        _TILE_KEYS,
        lambda tile: _verify_candidate_links(tile, similarity),
        "left long, right long",
    )


def _group_by_first_member(buckets: DataFrame) -> DataFrame:
    """Merge buckets with the same first member into one group, with that member as its only probe."""
    members = buckets.select(F.col("first").alias("group"), "doc_id").distinct()
    is_probe = F.col("doc_id") == F.col("group")
    return members.withColumns(
        {"band": F.lit(0), "component": F.col("doc_id"), "is_probe": is_probe}
    )


def _unresolved_buckets(
    buckets: DataFrame, components: DataFrame, crowd: int
) -> DataFrame:
    """Return one group per bucket whose members, excluding the first, span several components.

    Members outside the largest component are the probes. A large cluster fills a bucket in every band, so buckets that
    hold at least `crowd` members of the same largest component are merged into one group to list it only once.
    """
    remaining = buckets.filter(F.col("doc_id") != F.col("first"))
    remaining = remaining.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    remaining = remaining.withColumn("component", F.coalesce("component", "doc_id"))
    bucket_stats = remaining.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.count("*").alias("parts"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    members = remaining.join(
        broadcast_if_small(bucket_stats.filter(F.col("parts") > 1), 24), "bucket"
    )
    is_hot_bucket = F.col("largest.count") >= crowd
    largest_component = F.col("largest.component")
    return members.select(
        F.when(is_hot_bucket, F.xxhash64(largest_component))
        .otherwise(F.col("bucket"))
        .alias("group"),
        F.when(is_hot_bucket, 0).otherwise(F.col("band")).alias("band"),
        "doc_id",
        "component",
        (F.col("component") != largest_component).alias("is_probe"),
    ).distinct()


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest `doc_id` in the connected component, and only that document is `kept`. A text that
    is null or has no words has no shingles and is never linked, even to another such text. `tile_documents` controls
    task size and does not affect the result.
    """
    texts = prepare_arrow_input(deduplicate_documents(docs), "doc_id")
    sketches = materialize(_compute_sketches(texts, similarity))
    non_empty = sketches.filter(F.col("fingerprint").isNotNull())
    exact_clusters = materialize(
        non_empty.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    representatives = non_empty.join(
        exact_clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    buckets = materialize(_bucket_members(representatives, similarity))

    def find_group_links(members: DataFrame) -> DataFrame:
        return _find_links(members, sketches, texts, similarity, tile_documents)

    components = connected_components(find_group_links(_group_by_first_member(buckets)))
    remaining_links = find_group_links(
        _unresolved_buckets(buckets, components, crowd=tile_documents)
    )
    components = connected_components(components.union(remaining_links))

    component = F.coalesce("component", "node", "doc_id")
    return sketches.join(
        exact_clusters.join(components, "node", "left"), "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )
