"""Pseudonymisation of personal data and secrets with keyed surrogates of the same kind, using only Spark built-ins.

A *mention* has one *part*, or several for an email address. Each part is normalised to its *core*: the letters and
digits to replace, in lower case. Parts with the same *form* and core are one *entity*, regardless of spacing, case or
document; dots are significant only in IPv4 addresses. Each entity gets one surrogate core, which is then formatted
with the punctuation and case of each mention.

An entity's first candidate is its image under a keyed permutation of all values of its template. If that collides with
a real entity, it is resampled. If a template is so saturated that some candidates keep colliding, all its entities
fall back to the permutation, which keeps them distinct even if every possible value occurs.

Intermediate tables hold keyed digests, templates and surrogates, never the entities themselves.
"""

import hashlib
import hmac
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.llm.corpus import deduplicate_documents, let
from haulcast.llm.entities import (
    ALPHABETS,
    EMAIL,
    IDENTIFIER_PATTERN,
    IDENTIFIER_KINDS,
    PART_KINDS,
    SYLLABLES,
    WORD,
    EntityKind,
)
from haulcast.llm.frames import join_decisions, broadcast_if_small
from haulcast.llm.mentions import NAME, find_mentions, find_common_words
from haulcast.llm.names import (
    NAME_ENDINGS,
    GIVEN_NAMES,
    NAME_PART_PATTERN,
    SURROGATE_NAMES,
    any_of,
)
from haulcast.session import materialize

# After this many collisions a template is considered saturated. Words have no fixed length and gain syllables instead.
MAX_FORMAT_PRESERVING_ATTEMPTS = 4
# After this many collisions, a surrogate name is a real name prefixed with generated syllables.
MAX_REAL_NAME_ATTEMPTS = 2
FEISTEL_ROUNDS = 6

_FORMS = (*PART_KINDS, *(kind for kind in IDENTIFIER_KINDS if kind is not EMAIL))
_REPLACEABLE_CHAR_PATTERN = r"[\p{L}\d]"
_FORMAT_COLUMNS = ["form", "template"]


def hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of `message`, keyed with the SHA-256 digest of `key`."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.unhex(
        F.sha2(
            F.concat(
                outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
            ),
            256,
        )
    )


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each given-name list, so surrogates are unique and no name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return mapping


def _lookup(table: Mapping[str, Sequence[str]], key: Column | str) -> Column:
    """Look up the array for `key` in a constant table. The table's strings must not contain quotes."""
    entries = (
        f"'{name}', array({', '.join(map(repr, values))})"
        for name, values in table.items()
    )
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), key)


def _by_form(build_expr: Callable[[EntityKind], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("form") == kind.name, build_expr(kind)) for kind in _FORMS)
    )


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators,
            values,
            lambda separator, value: F.concat_ws("", separator, value),
        ),
        "",
    )


def _mention_lookup_key(key: str, mention: Column) -> Column:
    """Return a keyed hash of a mention's exact text, which identifies it between detection and replacement."""
    return F.xxhash64(F.lit(hashlib.sha256(f"handle:{key}".encode()).digest()), mention)


def _entity(key: str, core: Column | str) -> Column:
    return hmac_sha256(key, F.concat_ws(":", "form", core))


def _slot_alphabets(template: Column) -> Column:
    """Return the allowed symbols for each slot of a template."""
    slots = F.regexp_extract_all(template, F.lit(r"\S"), 0)
    return F.transform(
        slots, lambda slot: F.coalesce(_lookup(ALPHABETS, slot), F.array(slot))
    )


def _with_check_digits(col_name: str) -> Column:
    corrected = (
        F.when(F.col("form") == kind.name, kind.finish(F.col(col_name)))
        for kind in _FORMS
        if kind.finish
    )
    return F.coalesce(*corrected, col_name)


def _feistel_permute(key: str) -> Column:
    """Map `symbols` through a keyed permutation of all values that their `alphabets` can represent.

    Each Feistel round shifts alternate slots by a digest of the remaining slots. The network is run in reverse, every
    slot is incremented by one, and the network is run forwards again, so the permutation has no fixed points.
    """
    alphabets = F.col("alphabets")

    def apply_round(indices: Column, round_no: Column) -> Column:
        def shift_index(digest: Column, index: Column, slot: Column) -> Column:
            shift = F.signum(round_no).cast("long") * F.pmod(
                F.xxhash64(slot, digest), F.size(alphabets[slot])
            )
            shift = (
                F.when(round_no == 0, 1)
                .when((slot + round_no) % 2 == 0, shift)
                .otherwise(0)
            )
            return F.pmod(index + shift, F.size(alphabets[slot]))

        fixed_half = F.filter(indices, lambda _, slot: (slot + round_no) % 2 != 0).cast(
            "array<string>"
        )
        digest = _entity(key, F.concat_ws(":", "template", F.abs(round_no), fixed_half))
        return let(
            digest,
            lambda bound_digest: F.transform(
                indices, lambda index, slot: shift_index(bound_digest, index, slot)
            ),
        )

    indices = F.zip_with(
        alphabets,
        "symbols",
        lambda alphabet, symbol: F.array_position(alphabet, symbol) - 1,
    )
    indices = F.aggregate(
        F.sequence(F.lit(-FEISTEL_ROUNDS), F.lit(FEISTEL_ROUNDS)), indices, apply_round
    )
    return F.array_join(
        F.zip_with(alphabets, indices, lambda alphabet, index: alphabet[index]), ""
    )


def _explode_mention_parts(mentions: DataFrame) -> DataFrame:
    """Explode each mention into one row per `part`, with its `part_no` and `form`."""
    mention, kind = F.col("mention"), F.col("kind")
    email_parts = F.regexp_extract_all(
        mention, F.lit("|".join(part.pattern for part in PART_KINDS)), 0
    )
    parts = F.posexplode(
        F.when(kind == EMAIL.name, email_parts).otherwise(F.array(mention))
    ).alias("part_no", "part")
    inferred_form = F.coalesce(
        *(
            F.when(F.col("part").rlike(f"^{part.pattern}$"), part.name)
            for part in PART_KINDS
        )
    )
    return mentions.select("*", parts).withColumn(
        "form", F.when(kind.isin(NAME, EMAIL.name), inferred_form).otherwise(kind)
    )


def _to_entity_parts(parts: DataFrame, key: str) -> DataFrame:
    """Replace each part with its `entity` digest and the metadata needed to choose and format a surrogate."""
    part = F.col("part")
    body = F.col("body")
    core = F.col("core")
    is_word = F.col("form") == WORD.name
    is_grouping_significant = F.col("form").isin(
        [kind.name for kind in _FORMS if kind.grouping_counts]
    )

    def build_template(kind: EntityKind) -> Column:
        return reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            kind.template,
            F.col("grouped"),
        )

    def is_uppercase(char: Column) -> Column:
        return (char != F.lower(char)) | (
            (body != F.lower(body)) & (body == F.upper(body))
        )

    derived_columns = {
        "head": _by_form(lambda kind: F.regexp_extract(part, f"^{kind.head}", 0)),
        "tail": _by_form(lambda kind: F.regexp_extract(part, f"{kind.tail}$", 0)),
        "body": F.substr(
            part,
            F.length("head") + 1,
            F.length(part) - F.length("head") - F.length("tail"),
        ),
        "grouped": F.regexp_replace(
            F.lower(body),
            F.lit(r"[^\p{L}\d]"),
            F.when(is_grouping_significant, " ").otherwise(""),
        ),
        "core": F.replace("grouped", F.lit(" ")),
        "template": _by_form(build_template),
        "ending": F.when(
            is_word, F.regexp_extract(core, f"(?<=..){any_of(NAME_ENDINGS)}$", 0)
        ).otherwise(""),
        "symbols": F.regexp_extract_all(
            "grouped", _by_form(lambda kind: F.lit(kind.slot)), 0
        ),
        "alphabets": _slot_alphabets(F.col("template")),
        "image": _feistel_permute(key),
    }
    given_name_lookup = {
        name: [surrogate] for name, surrogate in build_given_name_mapping(key).items()
    }
    script = F.coalesce(
        *(F.when(core.rlike(rf"^\p{{Is{name}}}"), name) for name in SYLLABLES),
        F.lit("Latin"),
    )
    return reduce(
        lambda df, column: df.withColumn(*column), derived_columns.items(), parts
    ).select(
        *(
            "doc_id",
            "kind",
            "part_no",
            "gender",
            "is_sure",
            "head",
            "tail",
            "ending",
            *_FORMAT_COLUMNS,
        ),
        _mention_lookup_key(key, F.col("mention")).alias("handle"),
        _mention_lookup_key(key, core).alias("word"),
        _entity(key, "grouped").alias("entity"),
        _entity(key, core).alias("claim"),
        # Names that differ only in their ending share a seed, so variants of a family name get the same stem.
        _entity(key, F.left("grouped", F.length("grouped") - F.length("ending"))).alias(
            "seed"
        ),
        _with_check_digits("image").alias("image"),
        F.when(is_word, _lookup(given_name_lookup, core)[0]).alias("swap"),
        script.alias("script"),
        F.split(body, _REPLACEABLE_CHAR_PATTERN).alias("gaps"),
        F.transform(
            F.regexp_extract_all(body, F.lit(_REPLACEABLE_CHAR_PATTERN), 0),
            is_uppercase,
        ).alias("capitals"),
    )


def _drop_common_words(parts: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """Drop common words that are merely adjacent to a name. Corpus words are counted only if a part is ambiguous."""
    is_ambiguous = (
        ~F.col("is_sure") & (F.col("form") == WORD.name) & F.col("swap").isNull()
    )
    ambiguous_words = parts.filter(is_ambiguous).select("word").distinct()
    if ambiguous_words.isEmpty():
        return parts
    common_words = ambiguous_words.join(
        find_common_words(docs).select(
            _mention_lookup_key(key, F.col("word")).alias("word")
        ),
        "word",
    )
    return parts.join(
        broadcast_if_small(common_words.toDF("ordinary")),
        is_ambiguous & (F.col("word") == F.col("ordinary")),
        "left_anti",
    )


def _with_candidate_surrogates(
    entities: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Add a candidate `surrogate` for each entity, and its `claim`: the digest it would have as a real entity."""

    def sample(choices: Column, slot: Column) -> Column:
        return choices[
            F.pmod(F.xxhash64("seed", F.lit(attempt), slot), F.size(choices))
        ]

    def fill_template(template: Column) -> Column:
        return F.array_join(F.transform(_slot_alphabets(template), sample), "")

    def build_prefix_template(start_attempt: int) -> Column:
        return F.repeat(
            F.array_join(_lookup(SYLLABLES, "script"), ""),
            max(attempt + 1 - start_attempt, 0),
        )

    name_pool = _lookup(
        {pool: names.split() for pool, names in SURROGATE_NAMES.items()},
        F.concat_ws(" ", "script", "role"),
    )
    ending = F.when(F.col("role") == "stem", F.col("ending")).otherwise("")
    name_candidate = F.concat(
        fill_template(build_prefix_template(MAX_REAL_NAME_ATTEMPTS)),
        sample(name_pool, F.lit(-1)),
        ending,
    )
    template_candidate = (
        fill_template(
            F.concat(build_prefix_template(MAX_FORMAT_PRESERVING_ATTEMPTS), "template")
        )
        if attempt
        else F.col("image")
    )
    candidates = entities.withColumn(
        "surrogate",
        F.when(F.col("role").isNull(), template_candidate).otherwise(name_candidate),
    )
    return candidates.withColumn(
        "surrogate", _with_check_digits("surrogate")
    ).withColumn("claim", _entity(key, "surrogate"))


def _aggregate_entities(parts: DataFrame) -> DataFrame:
    """Return one row per entity. A word used as a name anywhere in the corpus gets the `role` most mentions suggest."""
    gender_score = F.sum("gender")
    has_ending = F.col("ending") != ""
    role = (
        F.when(gender_score > 0, "female")
        .when(gender_score < 0, "male")
        .when(has_ending, "stem")
        .otherwise("family")
    )
    unmapped_parts = parts.filter(F.col("swap").isNull())
    entities = unmapped_parts.groupBy(
        "entity", "claim", "seed", "image", "script", "ending", *_FORMAT_COLUMNS
    )
    return entities.agg(
        F.when(
            F.bool_or(F.col("kind") == NAME) & (F.col("form") == WORD.name), role
        ).alias("role")
    )


def _assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """Assign each `entity` a unique `surrogate`, which matches no real entity unless its template is saturated.

    All entities sample at once. If several pick the same available value, the lowest digest gets it and the rest retry.
    """
    entities = pending = materialize(_aggregate_entities(parts))
    reserved = entities.select("claim")
    accepted_batches = []
    saturated_templates = None
    is_word = F.col("form") == WORD.name
    is_given_name = is_word & F.col("surrogate").isin(
        list(build_given_name_mapping(key))
    )
    for attempt in count():
        if attempt == MAX_FORMAT_PRESERVING_ATTEMPTS:
            saturated_templates = (
                pending.filter(~is_word).select(*_FORMAT_COLUMNS).distinct()
            )
            pending = pending.filter(is_word)
        candidates = materialize(_with_candidate_surrogates(pending, key, attempt))
        available = candidates.filter(~is_given_name).join(
            reserved, "claim", "left_anti"
        )
        accepted = materialize(
            available.groupBy("claim", "surrogate").agg(F.min("entity").alias("entity"))
        )
        accepted_batches.append(accepted.select("entity", "surrogate"))
        if accepted.count() == candidates.count():
            break
        reserved = reserved.union(accepted.select("claim"))
        pending = candidates.join(accepted, "entity", "left_anti").select(
            *entities.columns
        )
    assignments = reduce(DataFrame.union, accepted_batches)
    if saturated_templates is None:
        return assignments
    permuted = entities.join(
        broadcast_if_small(saturated_templates, F.octet_length("template")),
        _FORMAT_COLUMNS,
    ).select("entity", "image")
    return assignments.join(permuted, "entity", "left_anti").union(permuted)


def _format_surrogate() -> Column:
    """Apply the original part's case and punctuation to the surrogate. A name may be longer than the one it replaces."""
    surrogate = F.coalesce("swap", "surrogate")
    uppercase_mask = F.col("capitals")
    cased_name = F.when(F.array_min(uppercase_mask), F.upper(surrogate)).when(
        uppercase_mask[0], F.initcap(surrogate)
    )
    cased_chars = F.zip_with(
        F.split(surrogate, ""),
        uppercase_mask,
        lambda char, is_upper: F.when(is_upper, F.upper(char)).otherwise(char),
    )
    body = F.when(F.col("form") == WORD.name, cased_name.otherwise(surrogate))
    return F.concat(
        "head", body.otherwise(_interleave(F.col("gaps"), cased_chars)), "tail"
    )


def _build_replacement_maps(parts: DataFrame, key: str) -> DataFrame:
    """Return each document's map from mention lookup key to replacement, and its distinct mention kinds."""
    resolved = parts.join(
        broadcast_if_small(
            _assign_surrogates(parts, key), 32 + F.octet_length("surrogate")
        ),
        "entity",
        "left",
    )
    resolved = resolved.withColumn(
        "part", F.struct("part_no", _format_surrogate().alias("new"))
    )
    replacement = F.array_join(F.sort_array(F.collect_set("part"))["new"], "").alias(
        "new"
    )
    mentions = (
        resolved.repartition("doc_id")
        .groupBy("doc_id", "handle", "kind")
        .agg(replacement)
    )
    # Deduplicate by lookup key, since the same string can be both a name and a password.
    mentions = mentions.groupBy("doc_id", "handle").agg(
        F.min(F.struct("kind", "new")).alias("one")
    )
    return mentions.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("handle", "one.new"))).alias("plan"),
        F.sort_array(F.collect_set("one.kind")).alias("kinds"),
    )


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Return each document's pseudonymised `text`, the number of replaced mentions as `n_replaced`, and their `kinds`.

    Numbers, keys and secrets keep their length, punctuation, case and prefixes, and stay valid, however many there
    are. A name is replaced by one of the same script and, if a title, its ending or the given-name list indicates it,
    the same gender. Once a person is named in a document, every occurrence of their names in that document is replaced,
    including in upper case. The same surrogate name is used in every email address in the corpus. Texts without
    mentions, including null and empty ones, are unchanged.

    Surrogates are deterministic for a given key, except where an entity collides with one that another corpus lacks.
    Anyone with the key can reverse them, and the key is part of the query plan, so protect Spark's event logs too.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    docs = deduplicate_documents(docs)
    parts = materialize(
        _to_entity_parts(_explode_mention_parts(find_mentions(docs)), key)
    )
    replacement_maps = _build_replacement_maps(
        _drop_common_words(parts, docs, key), key
    )
    map_bytes = F.aggregate(
        F.map_values("plan"),
        F.lit(200),
        lambda acc, text: acc + 24 + F.octet_length(text),
    )

    # Every capitalised word is looked up, but only those in the document's replacement map are changed.
    pattern = f"{IDENTIFIER_PATTERN}|{NAME_PART_PATTERN}"
    replacement_map = F.col("plan")
    matches = F.transform(
        F.regexp_extract_all("text", F.lit(pattern), 0),
        lambda old: F.struct(
            old.alias("old"),
            F.try_element_at(replacement_map, _mention_lookup_key(key, old)).alias(
                "new"
            ),
        ),
    )
    annotated = join_decisions(docs, replacement_maps, "left", map_bytes).withColumn(
        "found", F.when(replacement_map.isNotNull(), matches)
    )
    replacements = F.transform(
        "found", lambda match: F.coalesce(match["new"], match["old"])
    )
    return annotated.select(
        "doc_id",
        F.when(replacement_map.isNull(), F.col("text"))
        .otherwise(_interleave(F.split("text", pattern), replacements))
        .alias("text"),
        F.coalesce(F.array_size(F.array_compact("found.new")), F.lit(0))
        .cast("long")
        .alias("n_replaced"),
        F.coalesce("kinds", F.array()).alias("kinds"),
    )
