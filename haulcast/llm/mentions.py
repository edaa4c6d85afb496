"""Detect PII and secrets in text using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.llm.entities import IDENTIFIER_PATTERN, IDENTIFIER_KINDS
from haulcast.llm.names import (
    FEMALE_TITLES,
    FUNCTION_WORDS,
    MALE_TITLES,
    NAME_PART_PATTERN,
    PERSON_NAME_PATTERN,
    TITLES_PATTERN,
    any_of,
)

NAME = "name"
# A word counts as a common word if its ratio of lowercase to capitalised occurrences in the corpus exceeds this.
COMMON_WORD_RATIO = 3

# Matches a word in running text, but not one inside an email address or domain name.
_STANDALONE_WORD_PATTERN = r"(?<![\p{L}.@_-])\p{L}\p{Ll}++(?![\p{L}@_]|\.\p{L})"


def _distinct_matches(pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 0))


def _mention_struct(
    mention: Column, is_name: bool, gender: Column, is_sure: Column
) -> Column:
    fields = {
        "mention": mention,
        "is_name": F.lit(is_name),
        "gender": gender,
        "is_sure": is_sure,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _person_name_mentions(person: Column) -> Column:
    """Return one mention struct per word of a person's name.

    A title marks the first word as `is_sure`, and sets its gender if more words follow.
    """
    titles = F.regexp_extract(person, f"^{TITLES_PATTERN}", 0)
    name = F.regexp_replace(person, f"^{TITLES_PATTERN}", "")
    is_female, is_male = (
        titles.rlike(f"{any_of(gender_titles)}[. ]").cast("int")
        for gender_titles in (FEMALE_TITLES, MALE_TITLES)
    )
    gender = F.when(name.rlike(r"^\p{Lu}\S* "), is_female - is_male).otherwise(0)

    def build_mention(word: Column, index: Column) -> Column:
        return _mention_struct(
            word,
            True,
            F.when(index == 0, gender).otherwise(0),
            (index == 0) & (titles != ""),
        )

    return F.transform(
        F.regexp_extract_all(name, F.lit(NAME_PART_PATTERN), 0), build_mention
    )


def _identifier_kind(mention: Column) -> Column:
    """Return the first identifier kind whose pattern matches, or null if its check digits are invalid."""
    normalized = F.regexp_replace(F.lower(mention), "[ -]", "")
    kind = F.lit(None)
    for candidate in reversed(IDENTIFIER_KINDS):
        is_valid = (
            candidate.finish(normalized) == normalized
            if candidate.finish
            else F.lit(True)
        )
        kind = F.when(
            mention.rlike(f"^(?:{candidate.pattern})$"),
            F.when(is_valid, candidate.name),
        ).otherwise(kind)
    return kind


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return the `doc_id`, `kind` and `mention` text of each detected name or identifier.

    Each word of a name is a separate mention, as is its uppercase variant. `gender` is 1 for a given name after a
    female title, -1 after a male title, and 0 otherwise. If `is_sure` is false, the mention may be a common word.
    """
    identifiers = F.transform(
        _distinct_matches(IDENTIFIER_PATTERN),
        lambda mention: _mention_struct(mention, False, F.lit(0), F.lit(True)),
    )
    mentions = docs.select(
        "doc_id",
        F.inline(
            F.concat(
                identifiers,
                F.flatten(
                    F.transform(
                        _distinct_matches(PERSON_NAME_PATTERN), _person_name_mentions
                    )
                ),
            )
        ),
    )
    is_name = F.col("is_name")
    mention = F.col("mention")
    case_variants = F.array_distinct(
        F.array(mention, F.when(is_name, F.upper(mention)).otherwise(mention))
    )
    kind = F.when(is_name, NAME).otherwise(_identifier_kind(mention))
    mentions = mentions.filter(
        F.col("is_sure") | ~mention.isin(FUNCTION_WORDS.split())
    ).withColumn("kind", kind)
    return (
        mentions.dropna(subset="kind")
        .withColumn("mention", F.explode(case_variants))
        .drop("is_name")
    )


def find_common_words(docs: DataFrame) -> DataFrame:
    """Return each lowercased `word` whose ratio of lowercase to capitalised occurrences exceeds `COMMON_WORD_RATIO`."""
    words = docs.select(
        F.explode(
            F.regexp_extract_all("text", F.lit(_STANDALONE_WORD_PATTERN), 0)
        ).alias("spelling")
    )
    spelling_counts = (
        words.groupBy("spelling").count().withColumn("word", F.lower("spelling"))
    )
    lowercase_score = F.sum(
        F.col("count")
        * F.when(F.col("word") == F.col("spelling"), 1).otherwise(-COMMON_WORD_RATIO)
    )
    return (
        spelling_counts.groupBy("word")
        .agg(lowercase_score.alias("balance"))
        .filter("balance > 0")
        .select("word")
    )
