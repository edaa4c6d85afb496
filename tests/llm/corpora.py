"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.session import create_local_df
from tests.plan_shapes import explain_plan

# Column names that operators use internally.
COLLIDING_COLUMNS = "kept size row shard runs n_words words copies start plan kind language group component_id n_tokens".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: object) -> str:
    """Generate random words from a small set of syllables, averaging 12 words per line."""
    rng = random.Random(str(seed))
    syllables = "ka to mi ra sen lu do pe ni vo sha bel".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 11 + ["\n"]) for word in words).rstrip()


def make_docs(texts: Iterable[str | None]) -> list[Doc]:
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


_EDGE_CASE_CHARACTERS = "Ünï\N{NO-BREAK SPACE}cödé 中文\N{IDEOGRAPHIC SPACE}  😀 \x00 \x01 \x1c İ ΟΔΟΣ e\u0301 <|endoftext|> "

EDGE_CASE_DOCS = [
    Doc(None, generate_text(60, "no id")),
    Doc(None, None, None, None),
    Doc(-7, generate_text(70, "copied"), None, None),
    Doc(9001, None),
    Doc(9002, None, None, None),
    Doc(9003, ""),
    Doc(9004, " \t\r\n\v\f\n"),
    Doc(9005, "x"),
    Doc(9006, "X"),
    Doc(9007, generate_text(70, "copied")),
    Doc(9007, generate_text(70, "copied")),
    Doc(9008, "a " + generate_text(30, "lesser text")),
    Doc(9008, "b " + generate_text(30, "greater text"), source="wiki"),
    Doc(9009, _EDGE_CASE_CHARACTERS * 3, "zh", ""),
    Doc(9010, generate_text(200_000, "very long")),
    Doc(9011, "ka" * 20_000),
    Doc(
        2**62,
        generate_text(60, "no id")
        + "\n\n"
        + generate_text(70, "copied").replace(" ", "\t "),
    ),
]


def distinct(docs: Iterable[Doc]) -> list[Doc]:
    """Drop null ids and deduplicate by id as the operators do, returning the documents sorted by id."""
    sorted_docs = sorted(
        (doc for doc in docs if doc.doc_id is not None),
        key=lambda doc: (doc.doc_id, doc.text or ""),
    )
    return list({doc.doc_id: doc for doc in sorted_docs}.values())


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    rows = [(*doc, None if doc.text is None else len(doc.text)) for doc in docs]
    df = create_local_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.create_map(F.lit("in the"), F.lit("way")))
    ).coalesce(2)


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the query plan that include the `text` column."""
    return len(re.findall(r"\) Exchange\nInput .*\btext#", explain_plan(df)))
