from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from haulcast.llm import tokens
from haulcast.llm.tokens import Encoder, tokenizer_file

WHITESPACE = " \t\n\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
EDGE_CASE_STRINGS = [
    *WHITESPACE,
    *"\x00\x01\u0301aAΣİ1.,'s中😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def load_encoders(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(Path(tokenizer_file(name)).read_text()), Tokenizer.from_file(
        tokenizer_file(name)
    )


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*load_encoders(name), texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encodes_texts_with_leading_punctuation_or_embedded_separator(name):
    assert_same_ids(*load_encoders(name), ["'s odd \x01 then", "...and so", "'ll do"])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_fragments_are_not_retokenized(name, monkeypatch):
    encoder, tokenizer = load_encoders(name)
    encoder.encode([b"One two, three."])
    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert_same_ids(encoder, tokenizer, ["One three, two. two"])


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 0)
    for _ in range(2):
        assert_same_ids(
            *load_encoders("word_bpe_49k.json"),
            ["never remembered, never remembered", "It's so"]
        )


def test_falls_back_to_full_text_when_tokens_can_span_spaces():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "two words": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    assert_same_ids(
        Encoder(tokenizer.to_str()), tokenizer, ["two words,other,two words"]
    )
