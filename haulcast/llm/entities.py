"""Detected PII and secret types, and the format that a replacement for each must preserve.

A *template* has one character per *slot* (a letter, a digit, or a three-digit IP address octet). That character is
either a placeholder from `ALPHABETS` or a literal, if the slot must be preserved. Any value generated from a template
maps back to the same template, so values with different templates never collide. Patterns are Java regular expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulcast.llm.names import CLAN_PREFIX

ALPHABETS = {
    "#": "0123456789",
    "!": "123456789",
    "*": "23456789",
    "@": [str(octet) for octet in range(100, 256)],
    "%": "0123456789abcdef",
    "_": "abcdefghijklmnopqrstuvwxyz",
    "(": "aeiou",
    ")": "bcdfghjklmnpqrstvwxyz",
    "<": "àáâãäåèéêëìíîïòóôõöùúûü",
    "[": "аеёиоуыэюя",
    "]": "бвгджзйклмнпрстфхцчшщ",
    "{": "αάεέηήιίοόυύωώ",
    "}": "βγδζθκλμνξπρστφχψ",
}
# Consonant-vowel syllable template for each script.
SYLLABLES = {"Latin": ")(", "Cyrillic": "][", "Greek": "}{"}


def _slot_replacements(keys: str) -> tuple[tuple[str, str], ...]:
    """Return regex replacements that map the given alphabets to placeholders. Apply in order to lowercase text."""
    return tuple((f"[{ALPHABETS[key]}]", key) for key in keys)


_DIGITS, _HEXADECIMAL, _RANDOM, _PRONOUNCEABLE = map(
    _slot_replacements, ("#", "%", "#_", "#()<[]{}")
)


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(char: Column, position: Column) -> Column:
        value = char.cast("int") * (2 - position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    payload = F.left(digits, F.length(digits) - 1)
    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _with_iban_checksum(code: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    country = F.substr(code, F.lit(1), F.lit(2))
    account = F.substr(code, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


@dataclass(frozen=True)
class EntityKind:
    """An entity type, detected where both `pattern` and the `context` lookarounds match.

    A prefix matching `head` and a suffix matching `tail` are preserved. `finish` sets the check digits of a filled
    template, and matches with invalid check digits are rejected. If `grouping_counts` is set, values that differ only
    in punctuation are distinct entities.
    """

    name: str
    pattern: str
    template: tuple[tuple[str, str], ...]
    head: str = ""
    tail: str = ""
    context: str = ""
    finish: Callable[[Column], Column] | None = None
    grouping_counts: bool = False
    slot: str = r"\S"


_LETTER = r"A-Za-zÀ-ÖØ-öø-ɏΈ-ώЀ-џ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "(?::[0-9A-Fa-f]{1,4})"
_KEY_PREFIX = r"(?:A[KS]IA|AIza|gh[opsur]_|sk-|[ps]k_(?:live|test)_|xox[abp]-)"
_AFTER_ASSIGNMENT = r"""(?<=[=:"']|[=:] )"""
_SECRET_NAME = r"""(?i:passwd|password|pwd|secret|token|apikey|[_-]key)["']? ?"""
_NO_DECIMALS = r"(?=\d)(?<!\d\.)"
_ASSIGNMENT = r"""[=:] ?["']?"""

# The match includes the assignment operator, to distinguish an all-digit secret from a card-like number.
_HEX_SECRET = EntityKind(
    "hex_secret",
    _ASSIGNMENT + r"[0-9A-Fa-f]{12,512}+(?![_+/.~!@#$%^&*=-]{1,8}[A-Za-z0-9])",
    _HEXADECIMAL,
    head=_ASSIGNMENT,
    context=f"(?=[=:])(?<={_SECRET_NAME})",
)
EMAIL = EntityKind(
    "email",
    rf"[{_LETTER}0-9][{_LETTER}0-9._%+-]{{0,63}}+@(?:[{_LETTER}0-9-]{{1,63}}+\.){{1,8}}[{_LETTER}]{{2,24}}",
    (),
)
_STANDALONE_KINDS = (
    EMAIL,
    EntityKind(
        "access_key",
        rf"{_KEY_PREFIX}[A-Za-z0-9_-]{{15,200}}[A-Za-z0-9]",
        _RANDOM,
        head=_KEY_PREFIX,
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{4}\d{7}[A-Z0-9]{0,19}| [A-Z0-9]{4}(?: \d{4}){2,6}(?: \d{1,3})?)",
        ((r"(?<=^..)\d\d", "=="), *_DIGITS, ("(?<=..)[a-z]", "_")),
        finish=_with_iban_checksum,
    ),
    EntityKind(
        "card",
        r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        ((r"\d$", "="), (r"(?<=..)\d", "#")),
        context=_NO_DECIMALS,
        finish=_with_luhn_digit,
    ),
    EntityKind(
        "ip_address",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        ((r"[12]\d\d", "@"), (r"\b[1-9](?=\d)", "!"), (r"(?!(?<!\S)0\d)\d", "#")),
        context=_NO_DECIMALS,
        grouping_counts=True,
        slot=r"[12]\d\d|\d",
    ),
    EntityKind(
        "ipv6_address",
        rf"[0-9A-Fa-f]{{4}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
        _HEXADECIMAL,
    ),
    EntityKind("social_security", r"\d{3}-\d\d-\d{4}", _DIGITS),
    EntityKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-]|[2-9]\d\d (?=[2-9]))\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
        ((r"(?<=^|^...)[2-9]", "*"), (r"(?<!^|^...)\d", "#")),
        head=r"\+(?:\d{1,3}\b|[17]|\d\d)",
        context=r"(?=[\d(+])",
    ),
    EntityKind(
        "secret",
        r"[A-Za-z0-9][\w+/.~!@#$%^&*=-]{4,4096}[A-Za-z0-9]",
        _RANDOM,
        context=rf"""{_AFTER_ASSIGNMENT}(?:(?<={_SECRET_NAME}(?:= ?["']?|: ?["']))|(?<={_SECRET_NAME}: ?)(?=\w*\d))""",
    ),
)
IDENTIFIER_KINDS = (*_STANDALONE_KINDS, _HEX_SECRET)
IDENTIFIER_PATTERN = "(?:(?<![A-Za-z0-9])(?:{})|{})(?![A-Za-z0-9])".format(
    "|".join(f"{kind.context}(?:{kind.pattern})" for kind in _STANDALONE_KINDS),
    _HEX_SECRET.context + _HEX_SECRET.pattern,
)

# Names and email addresses are replaced part by part, so a name gets the same replacement in both. Each part of an
# email address includes its leading punctuation.
_PUNCTUATION = "[._%+-]*"
WORD = EntityKind(
    "word",
    rf"{_PUNCTUATION}{CLAN_PREFIX}\p{{L}}{{2,}}",
    _PRONOUNCEABLE,
    head=_PUNCTUATION + CLAN_PREFIX,
)
PART_KINDS = (
    WORD,
    EntityKind("initial", rf"{_PUNCTUATION}\p{{L}}", _PRONOUNCEABLE),
    EntityKind("number", rf"{_PUNCTUATION}\d+", _DIGITS),
    EntityKind("domain", f"{_PUNCTUATION}@.*", _PRONOUNCEABLE, tail=r"\.[^.]+"),
)
