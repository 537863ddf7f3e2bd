"""Test chunked token counts against the libraries' full-text counts. All texts are synthetic."""

import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fxspark.llm import token_counts
from fxspark.llm.token_counts import ENCODERS, count_tokens, splice
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    make_dirty_docs_df,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "'",
        "'s",
        "'ll",
        "l",
        "the",
        " the",
        "12",
        "...",
        "<|",
        "|>",
    ),
    *("<|endoftext|>", "é", "́", "\U0001fae0", "日本", "İ", " " * 20, "ab" * 12),
    *("\x1c", "\x85", "\N{NO-BREAK SPACE}", "\N{MONGOLIAN VOWEL SEPARATOR}"),
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def library_count(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def encoder(name):
    return ENCODERS[get_tokenizer_path(name).suffix](
        get_tokenizer_path(name).read_bytes()
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_chunked_counts_match_full_text_counts(spark, name):
    mixed_text = f"{generate_prose(2, 90)} {'7' * 3000} <|endoftext|>{' ' * 700}{generate_prose(3, 90)}"
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1, 900),
                mixed_text,
                mixed_text,
                "<|endoftext|>" * 99,
            ]
        )
    )
    docs_df = make_dirty_docs_df(spark, texts).selectExpr(
        "*", "'extra' AS n_tokens", "'extra' AS n_bytes"
    )
    counts_df = count_tokens(
        docs_df, get_tokenizer_path(name), chunk_size=301, overlap=80
    )
    assert set(counts_df.columns) == set(docs_df.columns)
    actual = counts_df.select("text", "n_bytes", "n_tokens").collect()
    assert len(actual) == docs_df.count()
    for text, n_bytes, n_tokens in actual:
        assert (n_bytes, n_tokens) == (
            len((text or "").encode()),
            library_count(name)(text or ""),
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=True))
def test_splice_is_exact_regardless_of_trailing_text(name, rng):
    text = "".join(rng.choices(TEXT_FRAGMENTS, k=60))
    boundary, end = sorted(rng.sample(range(1, len(text)), 2))
    count = library_count(name)
    assert encoder(name).count(text) == count(text)
    assert splice(encoder(name), text[:end], boundary, False) in (
        None,
        count(text) - count(text[boundary:]),
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splice_succeeds_on_prose_and_fails_on_single_long_word(name):
    assert splice(encoder(name), generate_prose(1, 200)[:656], 400, False) is not None
    assert splice(encoder(name), "x" * 656, 400, False) is None


def test_retry_reencodes_only_failed_span(spark, monkeypatch):
    chars_per_pass = []
    original_cut = token_counts._cut

    def spy_cut(*args):
        chunks_df = original_cut(*args)
        chars_per_pass.append(chunks_df.selectExpr("sum(length(excerpt))").first()[0])
        return chunks_df

    monkeypatch.setattr(token_counts, "_cut", spy_cut)
    text = f"{generate_prose(1, 5000)} {'q' * 1500} {generate_prose(2, 5000)}"
    counts_df = count_tokens(
        make_docs_df(spark, {1: text}),
        get_tokenizer_path(TOKENIZER_FILES[0]),
        chunk_size=1000,
    )
    assert counts_df.first().n_tokens == library_count(TOKENIZER_FILES[0])(text)
    assert len(chars_per_pass) == 2
    assert chars_per_pass[1] < len(text) / 10


def test_empty_table_and_unsupported_tokenizer_format(spark):
    assert (
        count_tokens(
            make_docs_df(spark, {}), get_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(make_docs_df(spark, {}), "ranks.txt")
