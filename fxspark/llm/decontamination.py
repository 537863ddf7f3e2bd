"""Finding benchmark text in training documents by winnowing (Schleimer et al., 2003).

Of every few consecutive word grams, only the one with the smallest hash is kept as a
fingerprint. Two texts that share a whole window select the same gram inside it, so joining the
fingerprints finds every shared window. Each hit is then extended to the few windows around it, and
these are compared word for word with the benchmark's distinct windows. Item ids are attached last,
so a stem that many questions share costs no more than one question.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm import words
from fxspark.llm.runtime import (
    select_id_and_bytes,
    map_batches,
    dedupe_by_doc_id,
    checkpoint_to_storage,
    text_bytes,
)
from fxspark.operators.skew import salted_join

# A fingerprint with the windows that hold its gram, of which the first begins at `start`.
FINGERPRINT_SCHEMA = (
    "struct<fingerprint: bigint, span: int, start: bigint, windows: array<binary>>"
)


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, filter_bits: int = 24
) -> DataFrame:
    """Per document, the words that stand in a window of a `benchmark` item. Runs jobs.

    A window is `window` consecutive words of an item's ``text``, or the whole of a shorter item.
    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. Returns:

    - ``doc_id`` and ``n_words``.
    - ``hit_words``: the positions, from 0, of the words inside any occurrence of a window.
    - ``item_ids``: the items that occur, as sorted strings.
    - ``contaminated``: whether there are any.

    A broadcast filter of 2**`filter_bits` bits keeps most fingerprints out of the shuffle. With
    a benchmark too large for it, more of them pass, and the result is the same.

    Null texts have no words and match nothing. A null ``item_id`` is reported as an empty string,
    and rows with the same one are one item. Documents without an id are left out, and of those
    with one id the greatest text counts. Other columns are ignored, and either table may be empty.
    A text of any length is searched whole, and must fit a task at about 60 bytes per byte.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    item_marks = map_batches(
        benchmark.select(item_id, text_bytes()),
        partial(_fingerprint_items, window),
        f"item_id string, marks array<{FINGERPRINT_SCHEMA}>",
    )
    item_marks = checkpoint_to_storage(
        item_marks.select("item_id", F.inline("marks")).drop("start").distinct()
    )
    spans = sorted(row.span for row in item_marks.select("span").distinct().collect())
    wanted = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_marks, filter_bits)
    )

    marked = checkpoint_to_storage(
        map_batches(
            select_id_and_bytes(dedupe_by_doc_id(docs)),
            lambda ids, texts: (
                ids,
                *_fingerprint_documents(spans, wanted.value, texts),
            ),
            f"doc_id bigint, n_words bigint, marks array<{FINGERPRINT_SCHEMA}>",
        )
    )
    windows, rosters = _build_window_index(item_marks)
    matches = checkpoint_to_storage(
        _extended_hits(marked.select("doc_id", F.inline("marks")), windows)
    )
    covered = F.transform(F.collect_set(F.struct("start", "span")), _positions)
    hit_words = F.sort_array(F.array_distinct(F.flatten(covered))).alias("hit_words")
    found = matches.select("doc_id", "roster").distinct()
    named = salted_join(found, rosters, on=["roster"], spread_by=["doc_id"])
    item_ids = named.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = matches.groupBy("doc_id").agg(hit_words).join(item_ids, "doc_id")
    return (
        marked.drop("marks")
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("hit_words", F.array().cast("array<bigint>")).alias("hit_words"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("item_ids").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows of `docs` in which `find_benchmark_overlap` finds nothing, with all columns."""
    docs = dedupe_by_doc_id(docs)
    found = find_benchmark_overlap(docs, benchmark, window).filter("contaminated")
    return docs.join(
        checkpoint_to_storage(found.select("doc_id")).hint("shuffle_hash"),
        "doc_id",
        "left_anti",
    )


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, flat position and hash of the grams selected from all runs of `span` word `hashes`."""
    grams = words.gram_hashes(hashes, _gram_size(span))
    owners, starts = words.window_starts(bounds, span)
    chosen = words.window_minima(grams, span - _gram_size(span) + 1)[starts]
    first = words.run_starts(chosen)
    return owners[first], chosen[first], grams[chosen[first]].view(np.int64)


def _build_window_index(marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct windows by fingerprint, each with its ``roster``, and the items of each roster.

    A roster is a hash of the set of items that have a window. All windows of a passage that the
    same items share have the same one.
    """
    each = marks.select("item_id", "fingerprint", F.explode("windows").alias("window"))
    owners = checkpoint_to_storage(each.distinct())
    roster = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("item_id"))).alias("roster")
    windows = checkpoint_to_storage(owners.groupBy("fingerprint", "window").agg(roster))
    rosters = owners.join(windows, ["fingerprint", "window"]).select(
        "roster", "item_id"
    )
    return windows, rosters.distinct()


def _extended_hits(marks: DataFrame, windows: DataFrame) -> DataFrame:
    """The benchmark `windows` around the documents' `marks`. Each meets one row at most."""
    hits = marks.join(
        windows.select("fingerprint").distinct(), "fingerprint", "left_semi"
    )
    extended = hits.select("*", F.posexplode("windows").alias("shift", "window"))
    return extended.join(windows, ["fingerprint", "window"]).selectExpr(
        "doc_id", "start + shift AS start", "span", "roster"
    )


def _gram_size(span: int) -> int:
    """Just over half a window: long enough to be rare, short enough to need few fingerprints."""
    return span // 2 + 1


def _fingerprint_items(window: int, item_ids: pa.Array, texts: pa.Array) -> tuple:
    flat, bounds = words.split_words(texts, words.PLAIN_WORD_PATTERN, lower=True)
    hashes = words.word_hashes(flat)
    spans = np.minimum(np.diff(bounds), window)
    marks = [[] for _ in range(len(texts))]
    for span in np.unique(spans[spans > 0]).tolist():
        selected = winnow(hashes, bounds, span)
        for owner, mark in _marks(
            flat, bounds, span, selected, spans[selected[0]] == span
        ):
            marks[owner].append(mark)
    return item_ids, marks


def _fingerprint_documents(
    spans: list[int], wanted: np.ndarray, texts: pa.Array
) -> tuple:
    flat, bounds = words.split_words(texts, words.PLAIN_WORD_PATTERN, lower=True)
    hashes = words.word_hashes(flat)
    marks = [[] for _ in range(len(texts))]
    for span in spans:
        selected = winnow(hashes, bounds, span)
        fingerprints = selected[2]
        passes = (
            wanted[(fingerprints >> 6) % len(wanted)] >> (fingerprints & 63)
        ) & 1 == 1
        for owner, mark in _marks(flat, bounds, span, selected, passes):
            marks[owner].append(mark)
    return np.diff(bounds), marks


def _marks(
    flat: pa.Array, bounds: np.ndarray, span: int, selected: tuple, keep: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Each `selected` gram to `keep`, with the windows that hold it."""
    width = _gram_size(span)
    for owner, at, fingerprint in zip(*(column[keep].tolist() for column in selected)):
        start = max(at + width - span, bounds[owner])
        near = flat[start : min(at + span, bounds[owner + 1])].to_pylist()
        windows = [
            b" ".join(near[shift : shift + span])
            for shift in range(len(near) - span + 1)
        ]
        yield owner, (fingerprint, span, start - bounds[owner], windows)


def _build_bloom_filter(marks: DataFrame, bits: int) -> np.ndarray:
    """2**`bits` bits in longs, with one set for each fingerprint of `marks`."""
    wanted = np.zeros(2 ** max(bits - 6, 0), np.int64)
    cells = (
        marks.groupBy(
            F.pmod(F.shiftright("fingerprint", 6), F.lit(len(wanted))).alias("cell")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    wanted[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return wanted


def _positions(hit: Column) -> Column:
    return F.sequence(hit["start"], hit["start"] + hit["span"] - 1)
