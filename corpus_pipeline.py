"""Pipeline that turns raw documents into packed training sequences using five stages from `haulcast.llm`.

Every stage takes (spark, docs, sf_dir) and processes all of `docs`. All but the last return the five columns of
`documents` and drop any others. See the docstrings of `haulcast.llm` and its operators for edge-case handling.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    deduplicate_by_key,
    read_documents,
)
from haulcast.llm.frames import join_decisions
from haulcast.llm.line_runs import delete_repeated_runs, restore_near_duplicate_lines
from haulcast.llm.minhash import near_duplicates
from haulcast.llm.mixing import mix_sources
from haulcast.llm.packing import tokenize_into_pieces, pack_pieces
from haulcast.llm.quality import MIN_WORDS, evaluate_quality
from haulcast.llm.queries import PACKING_TOKENIZER
from haulcast.llm.tokens import tokenizer_file
from haulcast.session import distilled


def _filter_kept_documents(
    docs: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents that `evaluate` marks `kept`. The only intermediate table retained is the rejected ids."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    rejected_ids = distilled(
        lambda: evaluate(docs).filter(~F.col("kept")).select("doc_id")
    )
    return join_decisions(docs, rejected_ids, "left_anti")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and their language's perplexity range. Drop null and empty texts."""
    return _filter_kept_documents(docs, evaluate_quality)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs and recompute `n_chars`.

    Documents reduced to fewer than ten words are dropped, which removes exact duplicates. A near-duplicate keeps the
    lines it shares with its original; otherwise the next stage could not detect it.
    """
    cleaned = delete_repeated_runs(docs, carry=("lang", "source"))
    is_long_enough = F.col("text").rlike(
        rf"^\s*+(?:{WORD_PATTERN}+\s*+){{{MIN_WORDS}}}"
    )
    result = cleaned.filter((F.size("runs") == 0) | is_long_enough)
    result = restore_near_duplicate_lines(
        docs, result, distilled(partial(near_duplicates, docs))
    )
    return result.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    ).select(*DOCUMENT_COLUMNS)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group sharing 80% of its five-word shingles, and all texts with no words."""
    return _filter_kept_documents(docs, near_duplicates)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time the source mix samples a document (at most three), with its original `doc_id`.

    Texts are not truncated: the document that crosses a source's quota is included if at least half of it fits.
    Texts with no words are never sampled.
    """
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    return (
        mix_sources(docs)
        .whole_documents(docs, carry=("lang", "n_chars"))
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the pieces with their token ids and sequence positions."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    ).drop("text_hash")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each reads the previous stage's Parquet from the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = distilled(partial(stage, spark, docs, sf_dir), replacing=docs)
    return docs
