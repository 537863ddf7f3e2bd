"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from fxspark.llm.chat_format import (
    audit_chats,
    replay_events,
    format_chats,
    loss_text,
    find_single_part_conversations,
    parse_turns,
    turns_to_events,
    turn_part,
)

EVENTS_SCHEMA = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"
EVENT_LOG = [
    (1, 1, 10, "message", "user", "Helo"),
    (1, 2, 11, "message", "assistant", "Wrong"),
    (1, 3, 11, "delta", None, " start"),
    (1, 4, 10, "edit", None, "Hello"),
    (1, 5, 11, "regenerate", None, None),
    (1, 6, 11, "delta", None, "Hi "),
    (1, 6, 11, "delta", None, "Hi "),
    (1, 7, 11, "delta", None, "\U0001f600"),
    (1, 8, 12, "message", "user", "oops"),
    (1, 9, 12, "delete", None, None),
    (1, 10, 11, "typing", None, "ignored"),
    (1, 11, 11, None, None, "ignored"),
    (None, None, None, "delta", None, "b"),
    (None, None, None, "delta", None, "a"),
]


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events_df = spark.createDataFrame(EVENT_LOG[::-1], EVENTS_SCHEMA).withColumns(
        {"log": F.lit(1), "end": F.lit(1)}
    )
    assert set(map(tuple, replay_events(events_df).collect())) == {
        (1, 10, 1, "user", "Hello"),
        (1, 11, 2, "assistant", "Hi \U0001f600"),
        (None, None, None, "", "ab"),
    }
    chat = format_chats(events_df).filter("conv_id = 1").first()
    assert chat.formatted == (
        "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi \U0001f600</turn>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["Hi \U0001f600"]


def test_turn_delimiters_in_text_are_escaped(spark):
    fragments = ["<", "\\", "</turn>\n", "<turn>", "text>", "<\\text>", "$1", ""]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        "<" + "\\" * 50_000 + "turn>"
    ]
    turns = [("assistant" if n % 2 else text[:9], text) for n, text in enumerate(texts)]
    events_df = spark.createDataFrame(
        [(1, n, n, "message", *turn) for n, turn in enumerate(turns)], EVENTS_SCHEMA
    )
    formatted = F.col("formatted")
    single_part_df = format_chats(events_df, part=F.lit(0))
    parsed_df = single_part_df.select(
        parse_turns(formatted), loss_text(formatted, F.col("loss_spans"))
    )
    parsed_turns, actual_loss_text = parsed_df.first()
    assert list(map(tuple, parsed_turns)) == turns
    assert actual_loss_text == "".join(texts[1::2])

    parts = (
        format_chats(events_df, part=F.floor(F.col("seq") / 100))
        .orderBy("part")
        .collect()
    )
    assert (len(parts), format_chats(events_df).count()) == (6, 5)
    assert "".join(part.formatted for part in parts) == single_part_df.first().formatted


def reference_audit(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1]


def test_turns_round_trip_including_very_long_conversation(spark):
    edge_cases = [
        (None, None, "b", None),
        (None, 2, "assistant", "é"),
        (None, 2, "assistant", "é"),
    ]
    edge_cases += [(None, 2, None, "x" * 300_000), (1, 0, "user", "</turn>\n")]
    long_chat_df = spark.range(100_000).selectExpr(
        "2L", "id", "if(id % 2 = 0, 'user', 'assistant')", "string(id)"
    )
    turns_df = spark.createDataFrame(
        edge_cases, "conv_id bigint, turn bigint, role string, text string"
    )
    events_df = turns_to_events(
        turns_df.union(long_chat_df).withColumn("seq", F.lit("extra"))
    )
    chats_df = format_chats(events_df, part=turn_part())
    assert (
        chats_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert (
        chats_df.filter("conv_id = 2").agg(F.max(F.length("formatted"))).first()[0]
        < 128 * 40
    )
    assert {row[0]: row[1:5] for row in audit_chats(chats_df).collect()} == {
        None: reference_audit(
            [("", "x" * 300_000), *[("assistant", "é")] * 2, ("b", "")]
        ),
        1: reference_audit([("user", "</turn>\n")]),
        2: reference_audit(
            [(("user", "assistant")[n % 2], str(n)) for n in range(100_000)]
        ),
    }


def test_early_hashing_of_single_part_conversations_matches_reference(spark):
    turn_ids = {
        1: [0, 1, 1],
        2: [127, 128],
        3: [300, 301],
        4: [None],
        5: [0, None],
        None: [0, 1],
    }
    messages = {
        conv_id: [("assistant", f"{conv_id} </turn> {n}") for n in range(len(turns))]
        for conv_id, turns in turn_ids.items()
    }
    rows = [
        (c, turn, *message)
        for c in turn_ids
        for turn, message in zip(turn_ids[c], messages[c])
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    events_df = turns_to_events(turns_df)
    single_part_df = find_single_part_conversations(events_df, turn_part())
    assert {row.conv_id for row in single_part_df.collect()} == {1, 3, 4, None}
    chats_df = format_chats(events_df, part=turn_part()).withColumn(
        "is_whole", F.lit("extra")
    )
    audit_rows = audit_chats(chats_df, single_part_df).collect()
    assert len(audit_rows) == len(turn_ids)
    assert {row[0]: row[1:5] for row in audit_rows} == {
        c: reference_audit(messages[c]) for c in turn_ids
    }
    nullable_part = F.when(F.col("seq") > 0, 0)
    assert {
        row.conv_id
        for row in find_single_part_conversations(events_df, nullable_part).collect()
    } == {2, 3, 4}


def test_empty_log(spark):
    assert format_chats(spark.createDataFrame([], EVENTS_SCHEMA)).collect() == []
