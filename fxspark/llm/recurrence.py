"""Bringing together the windows of a corpus that might be equal, for the exact deduplicators.

A window is a fixed number of consecutive units (words or bytes) of one text. Its anchor is the
smallest hash of the shorter grams inside it, so equal windows have equal anchors. Neighbouring
windows mostly share their anchor, and such a run is cut out as one excerpt.

1. Only anchors are shuffled, to find the suspects: the windows whose anchor occurs twice.
2. The suspects are cut into excerpts, which are grouped by anchor, copies included.
3. An anchor with a crowd of different excerpts is split by cutting them again with longer grams.
   One with a crowd of copies is dealt into tiles, and every tile also gets the first copies.
4. A judge reads shards of whole groups and says which windows are repeats.

Hashes and groups only route the text. Nothing is removed unless the judge has found it repeated.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm import words
from fxspark.llm.runtime import (
    Groups,
    select_id_and_bytes,
    map_batches,
    map_groups,
    dedupe_by_doc_id,
    checkpoint_to_storage,
    text_bytes,
)
from fxspark.session import temporary_steps, unique_name

# A periodic text has the same excerpt again and again. From its third occurrence on, only the
# distances from the second are listed, as that row's echoes.
EXCERPT_SCHEMA = (
    "anchor bigint, doc_id bigint, start int, echoes array<int>, lead int, text binary"
)
REMOVAL_SCHEMA = "n_units bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept binary"


class TextUnit(NamedTuple):
    """How a text is taken apart into what windows are made of, and put together again."""

    values: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    offsets: Callable[[bytes], Sequence[int]]


class Shard(NamedTuple):
    """Excerpts in the order of the corpus. `leads` are the numbers of units before the anchors."""

    texts: pa.Array
    leads: np.ndarray


def _word_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, bounds = words.split_words(texts)
    return words.word_hashes(flat), bounds


WORDS = TextUnit(_word_values, bytes.split, b" ".join, words.word_offsets)
BYTES = TextUnit(words.flat_bytes, bytes, bytes, lambda text: range(len(text) + 1))

# A judge returns whether each window of a shard is a repeat, and the excerpts' bounds in units.
RepeatDetector = Callable[[Shard], tuple[np.ndarray, np.ndarray]]


def remove_repeats(
    docs: DataFrame,
    outputs: Callable[[Column], dict[str, Column]],
    judge: RepeatDetector,
    unit: TextUnit,
    window: int,
    gram: int,
    shard_size: int,
    crowd: int,
) -> DataFrame:
    """Remove all units under the windows that `judge` finds repeated. Runs jobs.

    `outputs` turns each document's `CUT` into the columns to add. A shard has `shard_size`
    excerpts, plus about twice `crowd` at most to complete its last group.
    """
    if not 1 <= gram <= window:
        raise ValueError("The gram must be between 1 and the window long.")
    docs = dedupe_by_doc_id(docs)
    texts = select_id_and_bytes(docs)
    ranges = unique_name("ranges")
    cut = unique_name("cut")
    with temporary_steps() as keep:
        passages = texts.join(
            _find_candidate_ranges(texts, unit, window, gram).hint("shuffle_hash"),
            "doc_id",
        )
        excerpts = map_batches(
            passages,
            partial(_extract_candidate_excerpts, unit, window, gram),
            EXCERPT_SCHEMA,
        )
        groups = _split_skewed_groups(
            checkpoint_to_storage(excerpts), unit, window, gram, crowd
        )
        work = partial(_detect_shard_repeats, judge, window, shard_size)
        repeats = map_groups(groups, "anchor", [], work, "doc_id bigint, packed bigint")
        repeats = keep(
            checkpoint_to_storage(
                repeats.groupBy("doc_id").agg(F.collect_set("packed").alias(ranges))
            )
        )

    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        cuts = map(
            partial(_remove_ranges, unit, window), texts.to_pylist(), ranges.to_pylist()
        )
        spans = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        fields = {"n_units": pa.int64(), "n_removed": pa.int64(), "spans": spans}
        return pa.array(list(cuts), pa.struct({**fields, "kept": pa.binary()}))

    return (
        docs.join(repeats.hint("shuffle_hash"), "doc_id", "left")
        .withColumn(cut, F.arrow_udf(remove, REMOVAL_SCHEMA)(text_bytes(), ranges))
        .withColumns(outputs(F.col(cut)))
        .drop(ranges, cut)
    )


def _find_candidate_ranges(
    texts: DataFrame, unit: TextUnit, window: int, gram: int
) -> DataFrame:
    """Per document, the edges of the ranges of windows whose anchor occurs more than once."""

    def anchors(doc_ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, ...]:
        owners, starts, ends, _, hashes = _anchor_runs(unit, window, gram, texts)
        # A periodic text has one run per period. Merging them keeps its rows few.
        first = words.run_starts(owners, hashes)
        places = np.diff(first, append=len(owners))
        ids = doc_ids.to_numpy()[owners[first]]
        return hashes[first], ids, starts[first], ends[first + places - 1], places

    runs = map_batches(
        texts, anchors, "anchor bigint, doc_id bigint, start int, end int, places int"
    )
    recurring = checkpoint_to_storage(
        runs.groupBy("anchor")
        .agg(F.sum("places").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    suspect = runs.drop("places").join(
        recurring.hint("shuffle_hash"), "anchor", "left_semi"
    )
    edges = F.flatten(F.collect_list(F.array("start", "end")))
    return checkpoint_to_storage(suspect.groupBy("doc_id").agg(edges.alias("edges")))


def _split_skewed_groups(
    excerpts: DataFrame, unit: TextUnit, window: int, gram: int, crowd: int
) -> DataFrame:
    """The same windows, under anchors that about twice `crowd` excerpts share at most."""
    settled = []
    while True:
        tiles = F.ceil(F.count("*") / crowd).alias("tiles")
        crowded = checkpoint_to_storage(
            excerpts.groupBy("anchor").agg(tiles).filter("tiles > 1")
        )
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, settled, excerpts)
        crowds = checkpoint_to_storage(excerpts.join(crowded, "anchor"))
        firsts = checkpoint_to_storage(
            crowds.groupBy("anchor", "tiles", "lead", "text")
            .agg(F.min(F.struct("doc_id", "start")).alias("first"))
            .select("anchor", "tiles", "lead", "text", "first.*")
        )
        can_split = (F.col("count") > crowd) & F.lit(gram < window)
        varied = checkpoint_to_storage(
            firsts.groupBy("anchor").count().filter(can_split)
        )
        copies = (rows.join(varied, "anchor", "left_anti") for rows in (crowds, firsts))
        settled += [
            excerpts.join(crowded, "anchor", "left_anti"),
            _salt_hot_anchors(*copies),
        ]
        if varied.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        gram = window - (window - gram) // 4
        again = crowds.join(varied, "anchor", "left_semi")[
            "doc_id", "start", "echoes", "text"
        ]
        excerpts = checkpoint_to_storage(
            map_batches(
                again, partial(_resplit_excerpts, unit, window, gram), EXCERPT_SCHEMA
            )
        )


def _salt_hot_anchors(crowds: DataFrame, firsts: DataFrame) -> DataFrame:
    """Deal `crowds` into tiles with anchors of their own, each of which also gets all `firsts`."""
    dealt = crowds.withColumn("tile", F.pmod(F.xxhash64("doc_id", "start"), "tiles"))
    shared = firsts.withColumn("tile", F.expr("explode(sequence(0L, tiles - 1))"))
    together = dealt.unionByName(shared, allowMissingColumns=True)
    return together.withColumn("anchor", F.xxhash64("anchor", "tile")).drop(
        "tile", "tiles"
    )


def _anchor_runs(
    unit: TextUnit, window: int, gram: int, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """The runs of windows around one anchor: text, first window, end, lead and anchor."""
    values, bounds = unit.values(texts)
    hashes = words.gram_hashes(values, gram)
    owners, starts = words.window_starts(bounds, window)
    chosen = words.window_minima(hashes, window - gram + 1)[starts]
    first = words.run_starts(chosen)
    owners = owners[first]
    starts = starts[first]
    chosen = chosen[first]
    own_starts = starts - bounds[owners]
    ends = own_starts + np.diff(
        first, append=np.maximum(np.diff(bounds) - window + 1, 0).sum()
    )
    return owners, own_starts, ends, chosen - starts, hashes[chosen].view(np.int64)


def _edges_to_ranges(edges: Sequence[int]) -> np.ndarray:
    """The ranges, as rows of start and end, that are left when equal `edges` cancel in pairs."""
    points, counts = np.unique(edges, return_counts=True)
    return points[counts % 2 == 1].reshape(-1, 2)


def _extract_candidate_excerpts(
    unit: TextUnit, window: int, gram: int, *columns: pa.Array
) -> list[Sequence]:
    passages = []
    for doc_id, text, edges in zip(*(column.to_pylist() for column in columns)):
        units = unit.split(text)
        for start, end in _edges_to_ranges(edges).tolist():
            passages.append((doc_id, start, None, units[start : end + window - 1]))
    return _build_excerpts(unit, window, gram, passages)


def _resplit_excerpts(
    unit: TextUnit, window: int, gram: int, *columns: pa.Array
) -> list[Sequence]:
    rows = zip(*(column.to_pylist() for column in columns))
    return _build_excerpts(
        unit, window, gram, [(*row[:3], unit.split(row[3])) for row in rows]
    )


def _build_excerpts(
    unit: TextUnit, window: int, gram: int, passages: list[tuple]
) -> list[Sequence]:
    """Cut `passages` (document, start, echoes, units) into the columns of `EXCERPT`."""
    texts = pa.array([unit.join(passage[3]) for passage in passages], pa.large_binary())
    runs = (column.tolist() for column in _anchor_runs(unit, window, gram, texts))
    places: dict[tuple, list[int]] = {}
    for owner, start, end, lead, anchor in zip(*runs):
        doc_id, offset, echoes, units = passages[owner]
        text = unit.join(units[start : end + window - 1])
        starts = places.setdefault((anchor, doc_id, lead, text), [])
        starts.append(offset + start)
        if echoes:
            starts += [offset + start + echo for echo in echoes]
    rows = []
    for (anchor, doc_id, lead, text), starts in places.items():
        starts.sort()
        rows.append((anchor, doc_id, starts[0], None, lead, text))
        if len(starts) > 1:
            echoes = [start - starts[1] for start in starts[2:]]
            rows.append((anchor, doc_id, starts[1], echoes, lead, text))
    return list(zip(*rows)) or [()] * 6


def _detect_shard_repeats(
    judge: RepeatDetector, window: int, shard_size: int, groups: Groups
) -> Iterator[tuple]:
    """The ranges of repeated windows: the document, and start and end packed into one long."""
    for rows in _batch_into_shards(groups, shard_size):
        _, doc_ids, offsets, echoes, leads, texts = zip(*rows)
        repeated, bounds = judge(
            Shard(pa.array(texts, pa.large_binary()), np.array(leads))
        )
        owners, starts = words.window_starts(bounds, window)
        first = words.run_starts(owners, repeated)
        lengths = np.diff(first, append=len(repeated))[repeated[first]]
        first = first[repeated[first]]
        starts = starts[first] + (np.array(offsets) - bounds[:-1])[owners[first]]
        ranges = starts << 32 | starts + lengths
        for owner, packed in zip(owners[first].tolist(), ranges.tolist()):
            yield doc_ids[owner], packed
            for echo in echoes[owner] or ():
                yield doc_ids[owner], packed + (echo << 32 | echo)


def _batch_into_shards(
    groups: Iterable[Iterable[tuple]], shard_size: int
) -> Iterator[list[tuple]]:
    """Whole groups in the order of the corpus. A first copy that came twice is kept once."""
    rows: dict[tuple[int, int], tuple] = {}
    for group in groups:
        rows.update((row[1:3], row) for row in group)
        if len(rows) >= shard_size:
            yield [rows.pop(place) for place in sorted(rows)]
    if rows:
        yield [rows[place] for place in sorted(rows)]


def _remove_ranges(
    unit: TextUnit, window: int, text: bytes, ranges: list[int] | None
) -> tuple:
    """The `CUT` of one text, given its packed `ranges` of repeated windows, which may overlap."""
    if not ranges:
        return len(unit.split(text)), 0, [], text
    spans: list[tuple[int, int]] = []
    for packed in sorted(ranges):
        start, end = packed >> 32, packed % 2**32 + window - 1
        if spans and start <= spans[-1][1]:
            start, reached = spans.pop()
            end = max(end, reached)
        spans.append((start, end))
    offsets = unit.offsets(text)
    cuts = [0, *(offsets[edge] for span in spans for edge in span), len(text)]
    kept = b"".join(text[start:end] for start, end in zip(cuts[::2], cuts[1::2]))
    return len(offsets) - 1, sum(end - start for start, end in spans), spans, kept
