r"""Convert a chat service's event log to training text using only DataFrame functions.

An event has ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``. The kinds are:

- ``message``, ``edit`` or ``regenerate``: replaces the message's text with the event's text.
- ``delta``: appends the event's text.
- ``delete``: removes the message.

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text
contains one of these three control tags, it is escaped with a backslash after the ``<``. Tags that
already look escaped get an additional backslash, so escaping is always reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
# Conversations are split into parts of 2**PART_BITS sequence numbers each.
PART_BITS = 7
_CONTROL_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _CONTROL_TAG_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _CONTROL_TAG_LOOKAHEAD, "<")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert final messages to an event log with one event per row, using ``turn`` as ``seq``.

    Null turns sort last, duplicate rows become separate messages, and other columns are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    message_id = F.struct(
        turn.alias("turn"), F.monotonically_increasing_id().alias("row")
    )
    event_cols = {"seq": turn, "message_id": message_id, "kind": F.lit("message")}
    return turns.withColumns(event_cols).select("conv_id", *event_cols, "role", "text")


def turn_part() -> Column:
    """Return the part number of each message produced by `turns_to_events`."""
    return F.shiftright("message_id.turn", PART_BITS)


def replay_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replay the event log to get the final state of each message.

    Returns ``conv_id``, ``message_id``, ``seq``, ``role`` and ``text``. A message takes its first
    event's ``seq`` and its first non-null role. Events are partitioned by conversation and message
    to avoid skew from long conversations. Columns in `keep` are passed through and must be
    constant across a message's events.

    Events are applied in ``seq`` order, nulls first. Ties put resets before deltas, then sort by
    kind and text. Redelivered events are deduplicated, and events with a null or unknown kind are
    dropped. Null texts and roles become empty strings, null ids are valid grouping keys, other
    columns are ignored, and an empty log yields no messages.
    """
    event = F.struct(
        "seq",
        (F.col("kind") == "delta").alias("appends"),
        "kind",
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.col("role").cast("string").alias("role"),
    )
    event_log = F.col("log")
    # Keep the last reset and the deltas after it, or all deltas if no reset was logged.
    num_since_reset = F.array_position(F.reverse(event_log["appends"]), False).cast(
        "int"
    )
    tail_length = F.coalesce(F.nullif(num_since_reset, F.lit(0)), F.size(event_log))
    return (
        events.filter(F.col("kind").isin("delta", *RESET_EVENT_TYPES))
        .groupBy("conv_id", "message_id", *keep)
        .agg(F.sort_array(F.collect_set(event)).alias("log"))
        .withColumn("current", F.slice(event_log, -tail_length, tail_length))
        .filter(F.col("current")[0]["kind"] != "delete")
        .select(
            "conv_id",
            "message_id",
            event_log[0]["seq"].alias("seq"),
            F.coalesce(F.get(F.array_compact(event_log["role"]), 0), F.lit("")).alias(
                "role"
            ),
            F.array_join(F.col("current.text"), "").alias("text"),
            *keep,
        )
    )


def render_messages(
    messages: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render `messages` into ``formatted`` text and ``loss_spans`` per ``conv_id`` and ``part``.

    The spans locate the escaped texts of `loss_roles` within ``formatted``, as a zero-based
    ``start`` and a ``length`` in code points. Ties on ``seq`` are broken by role and text.
    """
    header = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(TEXT))
    turns = messages.select(
        "conv_id",
        "part",
        F.struct("seq", "role", "text").alias("place"),
        F.col("role").isin(*loss_roles).alias("has_loss"),
        F.concat(header, escape(F.col("text")), F.lit(CLOSE)).alias("rendered"),
        F.length(header).alias("head_length"),
    )
    window = Window.partitionBy("conv_id", "part").orderBy("place")
    end_offset = F.sum(F.length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("rendered") - F.col("head_length") - len(CLOSE)
    span = F.struct(
        (F.col("end") - len(CLOSE) - length).alias("start"), length.alias("length")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "rendered")))
    return (
        turns.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["rendered"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("has_loss"), span))).alias(
                "loss_spans"
            ),
        )
    )


def format_chats(
    events: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part: Column | None = None,
) -> DataFrame:
    """Apply `replay_events`, then `render_messages`, omitting conversations with no messages left.

    Conversations of any length are rendered in parts that concatenate to the full text, so only a
    single part must fit in a row. By default, a message's part is derived from its first event's
    ``seq``. If it can be computed from every event, pass `part` to shuffle the text once instead
    of twice.
    """
    if part is None:
        messages = replay_events(events).withColumn(
            "part", F.shiftright("seq", PART_BITS)
        )
    else:
        partitioned_events = events.withColumn("part", part).repartition(
            "conv_id", "part"
        )
        messages = replay_events(partitioned_events, keep=["part"])
    return render_messages(messages, loss_roles)


def parse_turns(formatted: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn from the rendered text."""
    turns = F.filter(F.split(formatted, CLOSE), lambda turn: turn != "")
    pairs = F.transform(
        turns, lambda turn: F.split(F.substr(turn, F.lit(len(OPEN) + 1)), TEXT)
    )
    return F.transform(
        pairs,
        lambda pair: F.struct(
            unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """Unescape the text of each loss span and concatenate the results without a separator."""
    texts = F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def find_single_part_conversations(events: DataFrame, part: Column) -> DataFrame:
    """Return ``conv_id`` and ``part`` for conversations whose `events` all fall in one `part`."""
    part_bounds = events.groupBy("conv_id").agg(
        F.min(part).alias("part"),
        F.max(part).alias("last"),
        F.max(part.isNull()).alias("unplaced"),
    )
    return part_bounds.filter("part = last AND NOT unplaced").select("conv_id", "part")


def audit_chats(
    chats: DataFrame, single_part_keys: DataFrame | None = None
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation to reconcile `chats` with their source.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. Parts are parsed
    independently. A conversation must fit in one row only for hashing, which Spark can't do
    incrementally. Conversations in `single_part_keys` (see `find_single_part_conversations`) are
    hashed before aggregation to avoid shuffling their text.
    """
    is_single_part = F.col("is_whole")
    formatted = F.col("formatted")

    def hash_if_single_part(text: Column) -> Column:
        return F.when(is_single_part, F.sha2(text, 256)).otherwise(text)

    def finalize_digest(name: str) -> Column:
        concatenated = F.array_join(F.col("parts")[name], "")
        return F.when(is_single_part, concatenated).otherwise(F.sha2(concatenated, 256))

    chats = chats.select("conv_id", "part", "formatted", "loss_spans")
    if single_part_keys is None:
        chats = chats.withColumn("is_whole", F.lit(False))
    else:
        flags = single_part_keys.select(
            "conv_id", "part", F.lit(True).alias("is_whole")
        )
        chats = chats.join(flags.hint("shuffle_hash"), ["conv_id", "part"], "left")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed_part = F.struct(
        "part",
        hash_if_single_part(F.array_join(lines, "")).alias("lines"),
        hash_if_single_part(F.col("loss")).alias("loss"),
    )
    counts = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss"),
        "formatted_chars": F.length(formatted),
    }
    return (
        chats.withColumn("turns", parse_turns(formatted))
        .withColumn("loss", loss_text(formatted, F.col("loss_spans")))
        .withColumns({**counts, "read_back": parsed_part})
        .groupBy("conv_id", "is_whole")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.sort_array(F.collect_list("read_back")).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            finalize_digest("lines").alias("turns_sha256"),
            "loss_chars",
            finalize_digest("loss").alias("loss_sha256"),
            "formatted_chars",
        )
    )
