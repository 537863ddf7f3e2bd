"""Collocation mining with count transducers.

1. Each shard of texts sorts its n-grams and builds one transducer per prefix range. The language is
   the first label of every n-gram.
2. The transducers of each range are merged by summing weights, and infrequent phrases are pruned.
3. Each remaining phrase is split at every word boundary. The count of each subphrase is looked up
   by composing it with the transducer of its own range.

Phrases are partitioned into ranges by the hash of their shortest prefix that isn't hot. This avoids
skew: phrases that start with a very common word or word pair are spread over all ranges. Hashes are
only used for partitioning; words are compared by value.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm import count_transducer as transducer
from fxspark.llm.count_transducer import NO_WORD, Transducers
from fxspark.llm.runtime import map_batches, checkpoint_to_storage, text_bytes
from fxspark.llm.words import byte_class, flat_bytes, split_words, word_hashes
from fxspark.operators.skew import rank_within_groups, salted_join

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
SEGMENT_DELIMITERS = r"[.,;:!?\x0A-\x0D]"
# Caps the hot prefix hashes sent to the tasks at 1 MB.
MAX_HOT_PREFIXES = 2**17
# Approximate number of words to sample per range when planning the ranges.
SAMPLED_WORDS_PER_RANGE = 10_000

_IS_DELIMITER = byte_class(SEGMENT_DELIMITERS)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A shard has fewer than 2**31 words, but corpus-wide counts can overflow int32.
_SHARD_WEIGHT, _CORPUS_WEIGHT = np.int32, np.int64
_LOOKUP_SCHEMA = "prefix_range int, part binary, path binary, a bigint, cut int"


class _PrefixRanges(NamedTuple):
    """The number of prefix ranges and the sorted hashes of hot prefixes, which span several."""

    count: int
    crowded: np.ndarray

    def route(
        self, labels: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range id of each column of `labels` and the depth of the prefix hashed."""
        prefixes = hashes[labels[0]]
        depths = np.zeros(labels.shape[1], np.int8)
        active = np.arange(labels.shape[1])
        for depth in range(1, len(labels)):
            active = active[labels[depth, active] != NO_WORD]
            prefixes[active] = _extend_prefix_hashes(
                prefixes[active], hashes[labels[depth, active]]
            )
            depths[active] = depth
            candidates = self.crowded.take(
                np.searchsorted(self.crowded, prefixes[active]), mode="clip"
            )
            active = active[candidates == prefixes[active]]
        shift = np.uint64(32)
        return ((prefixes >> shift) * np.uint64(self.count) >> shift).view(
            np.int64
        ), depths


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_pct: int = 80,
    range_words: int = 400_000,
) -> DataFrame:
    """Find phrases of 2 to `max_words` words that occur at least `min_count` times per ``lang``.

    Triggers Spark jobs. ASCII letters are lowercased, texts are split into segments on
    `SEGMENT_DELIMITERS`, and segments are tokenised on spaces and tabs. Occurrences may overlap.
    Returns ``lang``, ``phrase`` and:

    - ``a``: the phrase count, and ``n``: the total word count of the language.
    - ``l`` and ``r``: the subphrase counts at the lowest-scoring split (the first one on ties).
    - ``score``: the Dice coefficient at that split, 2a / (l + r), in millionths, rounded down.

    A phrase is dropped if a longer phrase containing it has at least `subsumed_pct` percent of its
    occurrences.

    Each task merges the n-grams of about `range_words` words at a time. As in Spark's range
    partitioning, ranges are planned from a sample, which never affects the counts. Each text must
    fit in task memory, at about 100 bytes per input byte.

    All rows are counted, including those with null or duplicate ids. Null texts are treated as
    empty and null languages as `UNKNOWN_LANGUAGE`. Other columns are ignored, and empty input
    produces an empty result.
    """
    if min_count < 1 or max_words < 2 or range_words < 1:
        raise ValueError(
            "Phrases need two words, and counts and ranges must be positive."
        )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    # Hex-encode the language so that its label is always a single token.
    texts = docs.select(
        F.concat(F.lit("x"), F.hex(language)).cast("binary"), text_bytes()
    )
    ranges = _plan_prefix_ranges(texts, max_words, range_words)
    shards = map_batches(
        texts, partial(_count_shard, ranges, max_words), transducer.SCHEMA
    )

    def merge_transducers(table: pa.Table) -> pa.Table:
        merged = transducer.union(Transducers.read(table, _SHARD_WEIGHT), min_count)
        _, *arcs = transducer.serialise(*merged, _CORPUS_WEIGHT)
        return pa.table(
            [table["prefix_range"][: len(arcs[0])], *arcs], table.column_names
        )

    # Ranges are few and equally sized, so round-robin balances the tasks where hashing wouldn't.
    partitioned = shards.repartitionById(_num_shuffle_partitions(docs), "prefix_range")
    counts = checkpoint_to_storage(
        partitioned.groupBy("prefix_range").applyInArrow(
            merge_transducers, transducer.SCHEMA
        )
    )
    lookups = checkpoint_to_storage(
        map_batches(counts, partial(_split_phrases, ranges), _LOOKUP_SCHEMA)
    )
    scored = checkpoint_to_storage(
        _select_weakest_splits(
            _lookup_counts(lookups.filter("cut != 0"), counts, range_words)
        )
    )
    totals = lookups.filter("cut = 0").select(
        _extract_language(F.col("path")), F.col("a").alias("n")
    )
    phrases = salted_join(
        _drop_subsumed(scored, subsumed_pct), totals, ["lang"], ["phrase"]
    )
    return phrases.select("lang", "phrase", "a", "l", "r", "n", "score")


def top_collocations(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` phrases per language with a 1-based ``rank``. Triggers Spark jobs.

    Phrases are ranked by score and count, both descending, then by phrase in byte order.
    """
    ranked = rank_within_groups(
        phrases, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")]
    )
    return ranked.filter(F.col("place") <= top_n).withColumnRenamed("place", "rank")


def _ngrams(
    max_words: int, languages: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the n-gram label matrix and its alphabet.

    There is one column per word, holding the language, the word and the words that follow it.
    """
    data, text_bounds = flat_bytes(texts)
    is_delimiter = _IS_DELIMITER.take(data)
    offsets = np.union1d(text_bounds, np.flatnonzero(is_delimiter))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.where(is_delimiter, np.uint8(32), data)),
    ]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    words, bounds = split_words(segments, lower=True)
    encoded = pc.dictionary_encode(
        pa.concat_arrays([words, languages.cast(words.type)])
    )
    word_ids, language_ids = np.split(encoded.indices.to_numpy(), [len(words)])

    lengths = np.diff(bounds)
    remaining_words = np.repeat(bounds[1:], lengths) - np.arange(len(words))
    text_indices = np.searchsorted(text_bounds, offsets[:-1], "right") - 1
    shifted_ids = (
        np.where(remaining_words > i, np.roll(word_ids, -i), NO_WORD)
        for i in range(max_words)
    )
    return (
        np.vstack([np.repeat(language_ids[text_indices], lengths), *shifted_ids]),
        encoded.dictionary,
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray, next_hashes: np.ndarray
) -> np.ndarray:
    return (
        (prefix_hashes >> np.uint64(29))
        ^ prefix_hashes * _HASH_MULTIPLIER
        ^ next_hashes
    ) * _HASH_MULTIPLIER


def _plan_prefix_ranges(
    texts: DataFrame, max_words: int, range_words: int
) -> _PrefixRanges:
    """Sample the corpus to choose the number of ranges and detect hot prefixes.

    A prefix is hot if it would fill more than a quarter of a range.
    """

    def count_prefixes(*columns: pa.Array) -> tuple[np.ndarray, ...]:
        labels, alphabet = _ngrams(max_words, *columns)
        hashes, prefix_counts = word_hashes(alphabet), []
        prefixes = hashes[labels[0]]
        for depth in range(1, max_words):
            prefixes = _extend_prefix_hashes(prefixes, hashes[labels[depth]])
            distinct, counts = np.unique(
                prefixes[labels[depth] != NO_WORD], return_counts=True
            )
            prefix_counts.append(
                (distinct.view(np.int64), counts, counts * (depth == 1))
            )
        return tuple(map(np.concatenate, zip(*prefix_counts)))

    fraction = min(1.0, SAMPLED_WORDS_PER_RANGE / range_words)
    schema = "prefix bigint, seen bigint, words bigint"
    sample = checkpoint_to_storage(
        map_batches(texts.sample(fraction, seed=0), count_prefixes, schema)
    )
    sampled_words = sample.agg(F.sum("words")).first()[0] or 0
    num_ranges = max(
        ceil(sampled_words / fraction / range_words), 2 * _num_shuffle_partitions(texts)
    )
    hot_prefixes = (
        sample.groupBy("prefix")
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") > max(sampled_words / num_ranges / 4, 1))
        .orderBy(F.desc("seen"))
        .limit(MAX_HOT_PREFIXES)
        .toArrow()
    )
    return _PrefixRanges(
        num_ranges,
        np.unique(np.append(hot_prefixes["prefix"].to_numpy(), 0).view(np.uint64)),
    )


def _count_shard(
    ranges: _PrefixRanges, max_words: int, *columns: pa.Array
) -> list[pa.Array]:
    """Count the n-grams in a batch of texts and return one serialised transducer per range."""
    labels, alphabet = _ngrams(max_words, *columns)
    hashes = word_hashes(alphabet)
    depths = np.arange(len(labels))[:, None]
    range_ids, routing_depths = ranges.route(labels, hashes)
    ngrams = [(range_ids, labels, (depths >= routing_depths).astype(_SHARD_WEIGHT))]
    # A hot prefix's n-grams span several ranges, so count the prefix separately in its own range.
    prefixes, active = np.zeros(len(range_ids), np.int64), np.arange(len(range_ids))
    for depth in range(routing_depths.max(initial=0)):
        prefixes, active = (
            column[routing_depths[active] > depth] for column in (prefixes, active)
        )
        keys = prefixes * len(alphabet) + labels[depth, active]
        _, first_indices, prefixes, counts = np.unique(keys, True, True, True)
        hot_prefixes = np.where(
            depths <= depth, labels[:, active[first_indices]], NO_WORD
        )
        weights = ((depths == depth) * counts).astype(_SHARD_WEIGHT)
        ngrams.append((ranges.route(hot_prefixes, hashes)[0], hot_prefixes, weights))
    layers = transducer.insert_sorted(*map(np.hstack, zip(*ngrams)))
    return transducer.serialise(layers, alphabet, _SHARD_WEIGHT)


def _split_phrases(
    ranges: _PrefixRanges, _: pa.Array, *arcs: pa.Array
) -> list[pa.Array]:
    """Build the subphrase lookup rows for every phrase in the merged transducers.

    ``cut`` is the number of words before the split: negative for the left subphrase and positive
    for the right. A language-only path produces a single row with ``cut`` 0.
    """
    table = pa.table(list(arcs), list(transducer.ARC_COLUMNS))
    lookups = []
    for i in range(len(table)):
        layers, alphabet = transducer.union(
            Transducers.read(table[i : i + 1], _CORPUS_WEIGHT), 1
        )
        hashes = word_hashes(alphabet)
        for labels, weights in transducer.iter_paths(layers):
            labels = labels[:, weights > 0]
            weights = weights[weights > 0]
            parts = {} if len(labels) > 1 else {0: labels}
            for cut in range(1, len(labels) - 1):
                parts[-cut] = labels[: cut + 1]
                parts[cut] = np.vstack([labels[:1], labels[cut + 1 :]])
            path = _decode_labels(labels, alphabet)
            for cut, part in parts.items():
                range_ids = ranges.route(part, hashes)[0]
                cuts = np.full(len(weights), cut, np.int32)
                columns = range_ids, _decode_labels(part, alphabet), path, weights, cuts
                lookups.append(map(pa.array, columns))
    return [pa.concat_arrays(column) for column in zip(*lookups)]


def _decode_labels(labels: np.ndarray, alphabet: pa.Array) -> pa.Array:
    words = (alphabet.take(row).cast(pa.binary()) for row in labels)
    return pc.binary_join_element_wise(*words, b" ")


def _lookup_counts(lookups: DataFrame, counts: DataFrame, block_size: int) -> DataFrame:
    """Look up the ``count`` of each subphrase.

    To limit skew, ranges with many lookups are salted into blocks of about `block_size` rows, and
    the range's transducer is replicated to each block.
    """
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    block_counts = checkpoint_to_storage(
        lookups.groupBy("prefix_range").agg(num_blocks)
    )
    salted_lookups = lookups.join(block_counts, "prefix_range").selectExpr(
        "prefix_range AS home",
        "pmod(xxhash64(path), blocks) AS block",
        "part",
        "path",
        "a",
        "cut",
    )
    replicated_counts = counts.join(block_counts, "prefix_range").selectExpr(
        "prefix_range AS home",
        "explode(sequence(0L, blocks - 1)) AS block",
        *transducer.ARC_COLUMNS,
    )

    def lookup_block(lookup_table: pa.Table, count_table: pa.Table) -> pa.Table:
        range_transducer = Transducers.read(count_table, _CORPUS_WEIGHT)
        part_counts = transducer.compose(
            lookup_table["part"].combine_chunks(), range_transducer
        )
        return lookup_table.select(["path", "a", "cut"]).append_column(
            "count", [part_counts]
        )

    cogrouped = salted_lookups.groupBy("home", "block").cogroup(
        replicated_counts.groupBy("home", "block")
    )
    return cogrouped.applyInArrow(
        lookup_block, "path binary, a bigint, cut int, count bigint"
    )


def dice_millionths(joint: Column, left: Column, right: Column) -> Column:
    """Compute floor(2,000,000 * joint / (left + right)) exactly, avoiding 64-bit overflow."""
    decimals = [count.cast("decimal(20, 0)") for count in (joint, left, right)]
    return F.call_function("div", decimals[0] * 2_000_000, decimals[1] + decimals[2])


def _select_weakest_splits(part_counts: DataFrame) -> DataFrame:
    """Select each phrase's lowest-scoring split from at most 2 * (words - 1) subphrase counts."""

    def score_split(cut: Column) -> Column:
        left = F.col("counts")[-cut]
        right = F.col("counts")[cut]
        score = dice_millionths(F.col("a"), left, right)
        return F.struct(
            score.alias("score"), cut.alias("cut"), left.alias("l"), right.alias("r")
        )

    path = F.col("path").cast("string")
    cuts = F.sequence(F.lit(1), F.shiftright(F.size("counts"), 1))
    return (
        part_counts.groupBy("path", "a")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cut", "count"))).alias("counts")
        )
        .select(
            _extract_language(path),
            F.substr(path, F.instr(path, " ") + 1).alias("phrase"),
            "a",
            F.inline(F.array(F.array_min(F.transform(cuts, score_split)))),
        )
    )


def _extract_language(path: Column) -> Column:
    label = F.substring_index(path.cast("string"), " ", 1)
    return F.unhex(F.substr(label, F.lit(2))).cast("string").alias("lang")


def _drop_subsumed(phrases: DataFrame, subsumed_pct: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least `subsumed_pct` percent of their count.

    Only one-word extensions need checking, since longer extensions can't be more frequent.
    """
    num_spaces = "(size(split(phrase, ' ')) - 1)"
    prefix, suffix = (
        f"substring_index(phrase, ' ', {sign}{num_spaces})" for sign in "+-"
    )
    subphrases = f"array({prefix}, {suffix})"
    extension_counts = (
        phrases.selectExpr("lang", f"explode({subphrases}) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").cast("decimal(20, 0)").alias("longer"))
    )
    phrase_count = F.col("a").cast("decimal(20, 0)")
    not_subsumed = F.isnull("longer") | (
        F.col("longer") * 100 < phrase_count * subsumed_pct
    )
    return checkpoint_to_storage(
        phrases.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )
