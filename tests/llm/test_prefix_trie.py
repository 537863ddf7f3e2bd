"""Test the prefix trie against a brute-force trie of all prefixes. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fxspark.llm import prefix_trie
from fxspark.llm.jobs import trie_report
from fxspark.llm.prefix_trie import build_prefix_trie
from fxspark.session import create_literal_df
from tests.llm import brute_force

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_branching_rows():
    """Return low-cardinality turns that share prefixes at every depth, plus edge-case rows."""
    rng = random.Random(0)
    rows = [
        (conv_id, turn * 10, "user", rng.choice(["a", "a", "a", "é", ""]))
        for conv_id in range(-20, 130)
        for turn in range(rng.randint(1, 9))
    ]
    rows += [
        (conv_id, turn, "user", "a") for conv_id in range(200, 260) for turn in range(6)
    ]
    rows += [
        (300, None, None, None),
        (300, 1, "b", "a"),
        (300, 1, "a", "b"),
        (300, 1, "a", "b"),
    ]
    rows += [(301, 0, "", ""), (302, 0, "us", "era"), (303, 0, "user", "x" * 200_000)]
    rows += [(304, 0, "user", "x" * 200_000), (None, 0, "user", "lost")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "layout",
    [{}, {"slices": 7, "fan_in": 3}, {"slices": 4, "fan_in": 4, "band_turns": 3}],
)
def test_nodes_match_brute_force(spark, monkeypatch, layout):
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", 13)
    rows = make_branching_rows()
    conflicting_columns = dict.fromkeys(
        ["key", "top", "place", "slice", "depth"], F.lit("extra")
    )
    conv_ids_df = create_literal_df(
        spark, [(-99,), (5,), (-99,), (None,)], "conv_id bigint"
    )
    trie = build_prefix_trie(
        create_literal_df(spark, rows, TURNS_SCHEMA).withColumns(conflicting_columns),
        conv_ids_df,
        **layout,
    )
    expected = brute_force.build_trie_nodes(
        brute_force.group_ordered_turns(rows) | {-99: ()}
    )
    assert sorted(map(tuple, trie_report(trie).collect())) == expected


def test_node_texts_and_metrics_match_hand_computed_values(spark):
    conversations = {1: ["hi", "yes"], 2: ["hi", "no"], 3: ["hi", "no"]}
    rows = [
        (n, turn, "user", text)
        for n, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_prefix_trie(create_literal_df(spark, rows, TURNS_SCHEMA))
    node_texts_df = trie.nodes.join(
        trie.turns.withColumnRenamed("turn", "depth"), ["conv_id", "depth"]
    )
    actual = node_texts_df.select(
        "text", "n_convs", "n_leaves", "saved_bytes"
    ).collect()
    assert sorted(actual) == [("hi", 3, 2, 6), ("no", 2, 1, 2), ("yes", 1, 1, 0)]


def test_conversations_branch_after_long_shared_prefix(spark):
    turns_df = spark.range(20_000).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        "if(id = 15001, 'no', 'ok') text",
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert nodes_df.count() == 1 + 7500 + 2 * 2500
    boundary_nodes_df = nodes_df.filter("depth = 0 OR n_children != 1")
    actual = boundary_nodes_df.select(
        "depth", "conv_id", "n_children", "n_leaves", "saved_bytes"
    ).collect()
    assert sorted(actual) == [
        (0, 0, 1, 2, 15_000),
        (7500, 0, 2, 2, 2),
        (10_000, 0, 0, 1, 0),
        (10_000, 1, 0, 1, 0),
    ]


def test_empty_table(spark):
    assert (
        trie_report(
            build_prefix_trie(create_literal_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
