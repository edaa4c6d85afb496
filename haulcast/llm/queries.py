"""Jobs that run each operator on a full table from a source directory, with production settings.

Where only an operator's decisions matter, the job returns checksums instead of the output texts or token ids.
"""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.alignment import align_tokenizers
from haulcast.llm.bit_slices import build_index, quantise_vectors, search_index
from haulcast.llm.corpus import (
    deduplicate_documents,
    read_documents,
    read_embeddings,
    normalize_whitespace,
    text_bytes,
)
from haulcast.llm.hash_trees import concat_proof_hashes
from haulcast.llm.language_id import fit_languages, label_languages
from haulcast.llm.line_runs import delete_repeated_runs
from haulcast.llm.manifest import build_manifest
from haulcast.llm.minhash import SimilarityConfig, near_duplicates
from haulcast.llm.mixing import mix_sources
from haulcast.llm.packing import tokenize_into_pieces, pack_pieces
from haulcast.llm.passages import remove_repeated_passages
from haulcast.llm.quality import evaluate_quality
from haulcast.llm.sharding import assign_shards, links_within_groups
from haulcast.llm.surrogates import replace_entities
from haulcast.llm.token_rollups import TokenRollup, count_tokens
from haulcast.llm.tokens import tokenizer_file
from haulcast.session import materialize, new_scratch_path

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SURROGATE_SECRET_CONF = "spark.haulcast.surrogateSecret"
_DEFAULT_SURROGATE_KEY = "haulcast"


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the base rules and their language's perplexity band."""
    results = evaluate_quality(read_documents(spark, source_dir))
    return results.select(*results.drop("lang").columns, "lang")


def balanced_shards(
    spark: SparkSession, source_dir: str, n_shards: int = 8
) -> DataFrame:
    """Assign all documents to shards of nearly equal byte size, co-locating identical texts where they fit.

    A document's size is its UTF-8 byte length plus one for a separator, and a null text counts as empty. `law` names
    the balancing criterion. `grown_shard` is null, since balancing by bytes does not guarantee stable assignments
    when a shard is added.
    """
    docs = deduplicate_documents(read_documents(spark, source_dir)).select(
        "doc_id", text_bytes()
    )
    nodes = docs.select(
        "doc_id",
        (F.length("text").cast("long") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    nodes = materialize(nodes)
    assignments = assign_shards(nodes, links_within_groups(nodes, "digest"), n_shards)
    return assignments.join(nodes.select("doc_id", "text_crc32"), "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_totals(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sync the token totals by source, language and tokenizer in `store_dir` with the current documents.

    A single batch upserts new and changed documents and deletes those no longer in the source. Only these changes
    are written to the journal.
    """
    docs = read_documents(spark, source_dir)
    rollup = TokenRollup(spark, store_dir or new_scratch_path(spark))
    counts = count_tokens(
        docs, [tokenizer_file(name, tokenizer_dir) for name in COUNTED_TOKENIZERS]
    )
    rollup.apply(
        f"update after {rollup.version()}",
        counts,
        rollup.documents().join(docs, "doc_id", "left_anti"),
    )
    return rollup.totals()


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by at least 80% Jaccard similarity on two-word shingles."""
    return near_duplicates(
        read_documents(spark, source_dir), SimilarityConfig(shingle_words=2)
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, source_dir),
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and hash the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, source_dir))
    digest = F.sha2(normalize_whitespace(F.coalesce("text", F.lit(""))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    return mix_sources(read_documents(spark, source_dir)).by_document()


def pseudonymised_texts(
    spark: SparkSession, source_dir: str, key: str | None = None
) -> DataFrame:
    """Replace PII and secrets in all documents with surrogates.

    `key` defaults to the session's `spark.haulcast.surrogateSecret`. If neither is set, a publicly known default key
    is used, which is fine for trying out the job but unsafe for publishing its output.
    """
    key = key or spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_SECRET_CONF,
        )
    return replace_entities(
        read_documents(spark, source_dir), key or _DEFAULT_SURROGATE_KEY
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return the runs with the remaining texts."""
    return delete_repeated_runs(read_documents(spark, source_dir))


def nearest_vectors(
    spark: SparkSession, source_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top k other vectors by inner product for each vector whose id is a multiple of `query_every`."""
    vectors = materialize(quantise_vectors(read_embeddings(spark, source_dir)))
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, then predict spans and the main language for all.

    The remaining third, selected by a checksum of the id, is marked `held_out` so it can be used to measure accuracy.
    """
    docs = deduplicate_documents(read_documents(spark, source_dir), "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = label_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def verified_documents(
    spark: SparkSession, source_dir: str, copy: DataFrame | str | None = None
) -> DataFrame:
    """Build the Merkle manifest of the documents and verify each document in `copy` against its root.

    `copy` is a DataFrame or another source directory. By default, the source documents are read a second time.
    """
    if not isinstance(copy, DataFrame):
        copy = read_documents(spark, copy or source_dir)
    results = build_manifest(read_documents(spark, source_dir)).verify(copy)
    return results.withColumn(
        "proof", F.sha2(concat_proof_hashes(), 256)
    ).withColumnRenamed("proof", "proof_sha256")


def _digest(groups: bytes) -> str:
    return hashlib.sha256(groups).hexdigest() if groups else ""


def token_alignments(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its alignment links by corpus frequency."""
    paths = (tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    aligned = align_tokenizers(read_documents(spark, source_dir), *paths, keep=_digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")
