import random
from unittest.mock import patch

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fxspark.llm import byte_bpe
from fxspark.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_pieces,
    encode_texts,
)
from fxspark.llm.jobs import default_vocabulary
from tests.llm.corpora import make_docs_df, make_overlapping_texts, make_dirty_docs_df

MERGES = [b"aa", b"ab", b"aab", b"ba", b"aaaa", b"bab", b"abab", b"bbbbb"]
TINY_VOCABULARY = Vocabulary.from_ranks(
    {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *MERGES])
    }
)


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


def make_reference_encoding(vocabulary, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = make_overlapping_texts()
    texts |= {900: "It's <|endoftext|>  we'll\r\n\n 12345 日本語 \u0085x   "}
    # Letters and a digit added after Unicode 16.
    texts |= {901: "\u088f's a\U000323b0b 1\U00011de0'd"}
    docs_df = make_dirty_docs_df(spark, texts)
    rows = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary).collect()
    reference_encode = make_reference_encoding(vocabulary).encode_ordinary
    assert len(rows) == len(texts) + 3
    for row in rows:
        assert row.token_ids == reference_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("together_from", [1, 100])
@settings(deadline=None)
@given(pieces=st.lists(st.text("ab", min_size=1, max_size=70), max_size=8))
def test_ties_merge_leftmost_first(together_from, pieces):
    with patch.object(byte_bpe, "MIN_TREES_TOGETHER", together_from):
        actual = encode_pieces([piece.encode() for piece in pieces], TINY_VOCABULARY)
    expected = [
        make_reference_encoding(TINY_VOCABULARY, ".+").encode_ordinary(piece)
        for piece in pieces
    ]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in actual] == expected


def test_long_piece_is_encoded_without_splitting(vocabulary):
    long_piece = "".join(random.Random(0).choices("acgt", k=60_000))
    [ids] = encode_pieces([long_piece.encode()], vocabulary)
    assert np.frombuffer(ids, np.int32).tolist() == make_reference_encoding(
        vocabulary
    ).encode_ordinary(long_piece)


def test_decode_handles_empty_null_and_invalid_token_ids(spark):
    rows = [([97, 256],), ([],), (None,), ([97, None],), ([-1],), ([10**6],)]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), TINY_VOCABULARY
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"aaa",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert (
        decode_tokens(
            encode_texts(make_docs_df(spark, {}), TINY_VOCABULARY), TINY_VOCABULARY
        ).collect()
        == []
    )
