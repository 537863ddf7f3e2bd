"""Detecting license notices with an ordered table of signatures, in DataFrame functions only.

A text becomes a list of lower-case words. Of the signatures in ``license_signatures.txt``, only
those whose keyword is among these words are tried, and only where their first word stands.
Overlapping detections are then resolved by containment and priority.
"""

import re
from collections.abc import Sequence
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.runtime import dedupe_by_doc_id
from fxspark.llm.words import PLAIN_WORD_PATTERN

BASE_SECTION = "base"
FRAGMENTS = {
    "<license>": "licen[cs]e",
    "<v>": "(version |ver |v ?)?",
    "<0>": "( 0)?",
    "<later>": "or (at your option )?(any )?(later|newer)( version)?",
    "<gpl>": "general public licen[cs]e",
    "<fsf>": "( as published by the free software foundation)?( either)?",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(s|atives|ative works)",
}
# One element of a pattern, and how often it may repeat.
_REGEX_ELEMENT = re.compile(
    r"(\((?:\?<?[:=!])?|\[(?:\\.|[^]])+]|\\x..|\\.|.)(?:([?*+]|\{[\d,]+})[?+]?)?"
)


class Signature(NamedTuple):
    """`pattern` is matched against words joined by single spaces, and begins with `first_words`."""

    label: str
    keyword: str
    first_words: tuple[str, ...]
    pattern: str
    confidence: float
    is_base: bool

    @property
    def most_words(self) -> int:
        """No match has more words. A pattern that repeats spaces without limit is refused."""
        # Per open group, the most spaces in each of its alternatives so far.
        groups = [[0]]
        for element, repeat in _REGEX_ELEMENT.findall(self.pattern):
            if element.startswith("("):
                groups.append([0])
            elif element == "|":
                groups[-1].append(0)
            elif spaces := (
                max(groups.pop()) if element == ")" else _matches_space(element)
            ):
                times = (
                    re.split("[{,]", repeat)[-1].rstrip("}")
                    if repeat not in ("", "?")
                    else "1"
                )
                if not times.isdigit():
                    raise ValueError(
                        f"A signature must bound its number of words: {self.pattern}"
                    )
                groups[-1][-1] += spaces * int(times)
        return max(groups[0]) + 1


def parse_signatures(table: str) -> list[Signature]:
    """Read signatures in the format that ``license_signatures.txt`` describes."""
    signatures = []
    for line in map(str.strip, table.splitlines()):
        if heading := re.fullmatch(r"\[(\S+) (\S+)\]", line):
            section = heading[1]
            confidence = float(heading[2])
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            for name, fragment in FRAGMENTS.items():
                pattern = pattern.replace(name, fragment)
            first = re.match(r"(?:(\w+)|\(([\w|]+)\))(?= |\( |$)", pattern)
            if not first:
                raise ValueError(
                    f"A signature must begin with a word or a choice of words: {line}"
                )
            words = tuple((first[1] or first[2]).split("|"))
            is_base = section == BASE_SECTION
            signatures.append(
                Signature(label, keyword, words, pattern, confidence, is_base)
            )
    _max_signature_words(signatures)
    return signatures


def default_signatures() -> list[Signature]:
    return parse_signatures(
        files(__package__).joinpath("license_signatures.txt").read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """One row per document with the licenses that it names. Runs a job over the ids.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case, counted
    from 0. A detection that lies inside another is suppressed. Of those left, so is one that
    overlaps a detection by an earlier signature. Returns ``doc_id``, ``n_words`` and:

    - ``detections``: ``start``, exclusive ``end`` and ``label`` of those that stand.
    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the number, extreme starts and
      labels of all matches of base signatures, suppressed or not.
    - ``labels``: the base labels and those of the detections, distinct and sorted.
    - ``score``: the highest confidence of a detection, or 0.

    A null text is empty. Rows without an id are left out, of rows with one id the greatest text
    counts, other columns are ignored, and an empty table gives an empty result. A text of any
    length is scanned whole, and its words must fit one row.
    """
    signatures = signatures or default_signatures()
    width = _max_signature_words(signatures)
    matches = _find_matches(dedupe_by_doc_id(docs), signatures, width)
    document = Window.partitionBy("doc_id", "n_words")
    outer_first = document.orderBy("start", F.desc("end"), "priority")
    reach = F.max("end").over(outer_first.rowsBetween(Window.unboundedPreceding, -1))
    outermost = F.when(
        F.col("end") > F.coalesce(reach, F.lit(0)), F.struct("start", "end", "priority")
    )
    rivals = F.collect_list("outermost").over(
        document.orderBy("start").rangeBetween(-width, width)
    )
    outranked = F.exists(
        "rivals",
        lambda rival: (rival["priority"] < F.col("priority"))
        & (rival["start"] < F.col("end"))
        & (rival["end"] > F.col("start")),
    )

    def of_base(column: str) -> Column:
        return F.when(F.col("is_base"), F.col(column))

    def if_stands(value: Column) -> Column:
        return F.when(F.col("stands"), value)

    base_labels = F.collect_set(of_base("label"))
    labels = F.array_union(base_labels, F.collect_set(if_stands(F.col("label"))))
    detections = F.collect_list(if_stands(F.struct("start", "end", "label")))
    return (
        matches.withColumn("outermost", outermost)
        .withColumn("rivals", rivals)
        .withColumn("stands", F.col("outermost").isNotNull() & ~outranked)
        .groupBy("doc_id", "n_words")
        .agg(
            F.sort_array(detections).alias("detections"),
            F.count(of_base("start")).alias("n_base"),
            F.min(of_base("start")).alias("first_word"),
            F.max(of_base("start")).alias("last_word"),
            F.sort_array(base_labels).alias("base_labels"),
            F.sort_array(labels).alias("labels"),
            F.coalesce(F.max(if_stands(F.col("confidence"))), F.lit(0.0)).alias(
                "score"
            ),
        )
    )


def _matches_space(element: str) -> bool:
    return re.fullmatch(element, " ") is not None


def _max_signature_words(signatures: Sequence[Signature]) -> int:
    return max((signature.most_words for signature in signatures), default=1)


def _find_matches(
    docs: DataFrame, signatures: Sequence[Signature], width: int
) -> DataFrame:
    """One row per match of any signature, or one with nulls for a document without any."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text = F.translate(text, ascii_uppercase, ascii_lowercase)
    keywords = _sql_string_array(
        sorted({signature.keyword for signature in signatures})
    )
    gated = F.filter(
        _signatures_literal(signatures),
        lambda rule: F.array_contains("keywords", rule["keyword"]),
    )
    openings = F.filter(
        F.transform(
            "words", lambda word, at: F.when(F.array_contains("first_words", word), at)
        ),
        Column.isNotNull,
    )

    def matches_of(rule: Column) -> Column:
        def match_at(at: Column) -> Column:
            context = F.array_join(F.slice("words", at + 1, width), " ")
            found = F.call_function(
                "regexp_extract", context, rule["pattern"], F.lit(0)
            )
            return F.struct(
                at.cast("bigint").alias("start"),
                (
                    at.cast("bigint") + F.size(F.array_remove(F.split(found, " "), ""))
                ).alias("end"),
                *(
                    rule[name].alias(name)
                    for name in ("priority", "label", "confidence", "is_base")
                ),
            )

        starts = F.filter(
            "openings",
            lambda at: F.array_contains(rule["first_words"], F.col("words")[at]),
        )
        return F.filter(
            F.transform(starts, match_at), lambda match: match["end"] > match["start"]
        )

    return (
        docs.select(
            "doc_id",
            F.regexp_extract_all(text, F.lit(PLAIN_WORD_PATTERN), 0).alias("words"),
        )
        .transform(
            _with_non_inlined_column,
            "keywords",
            F.array_intersect("words", F.expr(keywords)),
        )
        .transform(
            _with_non_inlined_column, "rules", F.when(F.size("keywords") > 0, gated)
        )
        .transform(
            _with_non_inlined_column,
            "first_words",
            F.array_distinct(F.flatten("rules.first_words")),
        )
        .transform(
            _with_non_inlined_column,
            "openings",
            F.when(F.col("rules").isNotNull(), openings),
        )
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            F.inline_outer(F.flatten(F.transform("rules", matches_of))),
        )
    )


def _with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst would paste a plain column into the lambda that uses it, and compute it per element.
    """
    return rows.withColumn(name, F.explode_outer(F.array(value)))


def _signatures_literal(signatures: Sequence[Signature]) -> Column:
    rules = (
        f"struct({priority} AS priority, {_sql_string(rule.label)} AS label, "
        f"{_sql_string(rule.keyword)} AS keyword, {_sql_string_array(rule.first_words)} AS first_words, "
        f"{_sql_string(f'^(?:{rule.pattern})(?![^ ])')} AS pattern, "
        f"{rule.confidence}D AS confidence, {rule.is_base} AS is_base)"
        for priority, rule in enumerate(signatures)
    )
    return F.expr(f"array({', '.join(rules)})")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_string_array(values: Sequence[str]) -> str:
    return f"array({', '.join(map(_sql_string, values))})"
