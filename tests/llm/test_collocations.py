"""Tests for collocation mining against a brute-force reference. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxspark.llm import collocations
from fxspark.llm import count_transducer as transducer
from fxspark.llm.collocations import (
    dice_millionths,
    mine_collocations,
    top_collocations,
)
from fxspark.llm.count_transducer import NO_WORD, Transducers
from fxspark.session import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS

DOCS_SCHEMA = "lang string, text string"
COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
ALPHABET = pa.array([b"a", b"b", b"c"], pa.large_binary())
SHARDS = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=3), min_size=1)


def make_phrase_rows():
    rng = random.Random(0)
    fragments = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "new york city",
        "ad hoc",
        "a b",
        "x.",
        "y,",
        "\n",
        "\t",
    ]
    languages = ["en", "en", "EN", None, "und", "", "two words"]
    rows = [
        (rng.choice(languages), " ".join(rng.choices(fragments, k=60)))
        for _ in range(70)
    ]
    return (
        rows
        + rows[:3]
        + [("en", text) for text in EDGE_CASE_TEXTS]
        + [("rare", "one two")]
    )


def built(ngrams):
    labels = np.array([[*ngram, *[NO_WORD] * 3][:3] for ngram in ngrams]).T
    layers = transducer.insert_sorted(
        np.zeros(len(ngrams), int), labels, np.ones_like(labels)
    )
    return pa.table(
        transducer.serialise(layers, ALPHABET, np.int32)[1:],
        list(transducer.ARC_COLUMNS),
    )


@pytest.mark.parametrize("range_words", [400_000, 150])
def test_collocations_match_brute_force(spark, range_words):
    rows = make_phrase_rows()
    conflicting_columns = dict.fromkeys(
        ["phrase", "a", "score", "rank", "path"], F.lit("extra")
    )
    docs_df = (
        create_literal_df(spark, rows, DOCS_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    phrases_df = mine_collocations(docs_df, min_count=4, range_words=range_words)
    expected = brute_force.find_collocations(rows, 4)
    assert phrases_df.count() == len(expected)
    top_df = top_collocations(phrases_df, 40).select(*COLUMNS)
    assert sorted(map(tuple, top_df.collect())) == [
        row for row in expected if row[1] <= 40
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "?!")]])
def test_input_without_words_has_no_collocations(spark, rows):
    assert (
        top_collocations(
            mine_collocations(create_literal_df(spark, rows, DOCS_SCHEMA)), 5
        ).collect()
        == []
    )


def test_skewed_bigram_prefix_is_balanced_across_ranges(spark):
    text = " ".join(f"of the w{n}" for n in range(3000)).encode()
    texts_df = create_literal_df(spark, [(b"x", text)], "lang binary, text binary")
    ranges = collocations._plan_prefix_ranges(texts_df, 4, range_words=300)
    *_, arc_column = collocations._count_shard(
        ranges, 4, pa.array([b"x"]), pa.array([text])
    )
    range_sizes = [len(row) for row in arc_column.to_pylist()]
    assert len(range_sizes) == 30
    assert max(range_sizes) < 1.5 * np.mean(range_sizes)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**63 - 1
    right_count = 2**63 - 3
    score = (
        spark.range(1)
        .select(dice_millionths(*map(F.lit, (phrase_count, left_count, right_count))))
        .first()[0]
    )
    assert score == 2_000_000 * phrase_count // (left_count + right_count)


def test_common_suffixes_share_states():
    arcs = Transducers.read(built([(0, 1, 2), (1, 1, 2), (2, 1, 2)]), np.int32)
    assert len(arcs.labels) == 3 + 1 + 1
    with pytest.raises(LookupError):
        transducer.compose(pa.array([b"a c"]), arcs)


@settings(deadline=None)
@given(st.lists(SHARDS, min_size=1, max_size=4), st.integers(1, 3))
def test_union_counts_all_frequent_prefixes(shards, min_count):
    counts = Counter(
        " ".join("abc"[label] for label in ngram[:length]).encode()
        for shard in shards
        for ngram in shard
        for length in range(1, len(ngram) + 1)
    )
    frequent = {phrase: count for phrase, count in counts.items() if count >= min_count}
    shard_transducers = Transducers.read(pa.concat_tables(map(built, shards)), np.int32)
    layers, alphabet = transducer.union(shard_transducers, min_count)
    assert sum(len(layer.labels) for layer in layers) == len(frequent)
    if frequent:
        serialised = pa.table(
            transducer.serialise(layers, alphabet, np.int64)[1:],
            list(transducer.ARC_COLUMNS),
        )
        actual = transducer.compose(
            pa.array(list(frequent)), Transducers.read(serialised, np.int64)
        )
        assert actual.tolist() == list(frequent.values())
