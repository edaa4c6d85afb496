"""Merkle manifest of a corpus: a root hash that commits to every document, with compact inclusion proofs.

Each language has a tree over its documents in ascending `doc_id` order, whose root is its *subroot*. The subroots are
the leaves of a top-level tree, sorted by language in byte order with null first. Given a trusted root, any document
can be verified from its proof alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.corpus import deduplicate_documents
from haulcast.llm.frames import broadcast_if_small
from haulcast.llm.hash_trees import (
    PART_LEVELS,
    root_from_proof,
    build_merkle_trees,
    is_root,
    add_merkle_proofs,
)
from haulcast.operators.ordered import with_global_row_number
from haulcast.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TABLES = ("leaves", "nodes", "languages")


def leaf_hash() -> Column:
    """Return the SHA-256 of a document's `FIELDS`, each encoded as `<byte length>:<value>`, or as `-` if null."""
    values = (F.col(name).cast("string") for name in FIELDS)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def _hash_documents(docs: DataFrame) -> DataFrame:
    docs = deduplicate_documents(docs, "lang", "source", "n_chars")
    return docs.select(
        "doc_id", F.col("lang").cast("string"), leaf_hash().alias("hash")
    )


@dataclass(frozen=True)
class Manifest:
    """Manifest tables: `leaves` by `doc_id`, `nodes` of the per-language trees, and `languages` with subroot proofs."""

    leaves: DataFrame
    nodes: DataFrame
    languages: DataFrame
    part_levels: int = PART_LEVELS

    def root(self) -> str | None:
        """Return the root hash to publish, or None for an empty corpus."""
        return self.languages.agg(F.max("root")).first()[0]

    def save(self, path: str) -> None:
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in _TABLES))

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for all documents, or only for those in `doc_ids`."""
        if doc_ids is None:
            return self._proven(self.leaves)
        return self._proven(
            materialize(
                self.leaves.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
            )
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the corpus. Returns the `proofs` of its documents with two extra columns.

        `folded_root` is the root recomputed from the supplied document and its proof, and `verified` is whether it
        matches the manifest root. Documents missing from the manifest fail verification; their other columns are null.
        """
        hashes = _hash_documents(docs).select("doc_id", F.col("hash").alias("claimed"))
        joined = materialize(hashes.join(self.leaves, "doc_id", "left"))
        in_manifest = F.col("tree").isNotNull()
        matched = self._proven(
            joined.filter(in_manifest), root_from_proof("claimed").alias("folded_root")
        )
        matched = matched.withColumn("verified", F.col("folded_root") == F.col("root"))
        unmatched = joined.filter(~in_manifest).select(
            "doc_id", F.lit(False).alias("verified")
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def _proven(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        subroot_proofs = broadcast_if_small(
            self.languages.drop("lang").withColumnRenamed("proof", "above"),
            128 + 96 * F.size("above"),
        )
        proofs = add_merkle_proofs(leaves, self.nodes, self.part_levels).join(
            subroot_proofs, "tree"
        )
        proofs = proofs.withColumn("proof", F.concat("proof", "above"))
        return proofs.select(
            "doc_id",
            F.col("hash").alias("leaf"),
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )


def build_manifest(docs: DataFrame, part_levels: int = PART_LEVELS) -> Manifest:
    """Hash every document and build the Merkle trees. Texts are read once and never shuffled.

    Null and empty fields hash differently. Identical texts get different leaves, since the hash includes `doc_id`. A
    tree with a single leaf (one document in a language, or one language) has that leaf as its root and adds no proof
    steps. `part_levels` controls task size and does not affect the result.
    """
    if part_levels < 1:
        raise ValueError("A part must span at least one level")
    lang_sort_key = F.coalesce(
        F.concat(F.lit(b"+"), F.col("lang").cast("binary")), F.lit(b"")
    )
    hashed = materialize(_hash_documents(docs)).withColumn("order", lang_sort_key)
    numbered, _ = with_global_row_number(hashed, ["order", "doc_id"], "place")
    # A tree's id is the global row number of its first leaf, so tree ids follow the language order.
    trees = numbered.groupBy("order", "lang").agg(
        F.min("place").alias("tree"), F.count("*").alias("size")
    )
    trees = broadcast_if_small(trees, 2 * F.length("order"))
    index = (F.col("place") - F.col("tree")).alias("index")
    leaves = materialize(
        numbered.join(trees, "order").select("doc_id", "tree", "size", index, "hash")
    )
    nodes = build_merkle_trees(leaves, part_levels)

    subroots = nodes.filter(is_root()).join(trees.select("tree", "lang"), "tree")
    subroots, n_subroots = with_global_row_number(
        subroots.select("lang", F.col("tree").alias("below"), "hash"),
        ["below"],
        "index",
    )
    subroots = materialize(
        subroots.withColumns(
            {"tree": F.lit(0).cast("long"), "size": F.lit(n_subroots).cast("long")}
        )
    )
    languages = add_merkle_proofs(
        subroots, build_merkle_trees(subroots, part_levels), part_levels
    ).select(
        "lang",
        F.col("below").alias("tree"),
        F.col("hash").alias("subroot"),
        root_from_proof("hash").alias("root"),
        "proof",
    )
    return Manifest(leaves, nodes, materialize(languages), part_levels)
