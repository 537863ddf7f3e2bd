"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper bitmaps would be all
ones. So Spark first splits the documents into groups such that every similar pair shares a group:

1. Prefix filtering: similar sets share at least one of their rarest shingles. Documents with the
   same prefix shingle form a block.
2. Positional filtering (Xiao et al., 2008): shingles before the first shared one can't overlap,
   which bounds the size of a document's matches in a block (``reach``). The smaller document of a
   similar pair must be an anchor: one with the shingle in its index prefix, so that its ``reach``
   is at least its own size. Blocks without an anchor and members that no anchor can match are
   dropped, and blocks with the same smallest anchor id are merged.
3. Candidate generation: trees over hashed bitmaps find the candidate pairs in each block. The
   connected components of these pairs are the candidate clusters.
4. Verification: texts are joined only to the candidate clusters, where trees over exact bitmaps
   find the true links.

Blocks and candidate clusters, both keyed by ``hood``, are split into tiles and compared in the same
way regardless of size. No step drops a pair that could change the connected components.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.runtime import (
    Groups,
    select_id_and_bytes,
    map_batches,
    map_groups,
    dedupe_by_doc_id,
    checkpoint_to_storage,
    use_small_batches,
)
from fxspark.llm.signature_tree import (
    UnionFind,
    Node,
    count_similar,
    make_leaf,
    link_similar,
)
from fxspark.llm.words import gram_hashes, split_words, word_hashes
from fxspark.operators.network import find_connected_components
from fxspark.session import temporary_steps

LINK_SCHEMA = "doc_id bigint, root bigint"
# The frequency sketch has about four counters per document, clamped to these powers of two.
MIN_SKETCH_BITS, MAX_SKETCH_BITS = 18, 22
# Sketches are merged in groups of this many tasks, and split into the same number of slices.
SKETCH_PARTS = 64
# Minimum document weight in shingles, which limits a tile's row count as well as its word count.
MIN_WEIGHT = 500


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    crowd: int = 1024,
    sketch_bits: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per document. Triggers Spark jobs.

    Each document is represented by its set of shingles: `shingle_words` consecutive words, split on
    ASCII whitespace, with A-Z lowercased, compared by 64-bit hash. Two documents are linked if
    their Jaccard similarity is at least `threshold`. A component's id is its smallest ``doc_id``.

    Each task compares about 2 * `crowd` documents at once. Shingle frequencies are estimated with a
    broadcast sketch of 2**`sketch_bits` counters, sized from the input by default. Neither setting
    affects the result.

    A text with too few words becomes a single shingle. Null texts and texts without words are never
    linked. Rows with a null id are dropped, duplicate ids keep the greatest text, other columns are
    ignored, and empty input gives an empty result. Texts are never split or truncated, so each must
    fit in a task's memory at about 60 bytes per input byte.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_similarity = Fraction(str(threshold))
    texts = select_id_and_bytes(dedupe_by_doc_id(docs))
    if sketch_bits is None:
        sketch_bits = min(
            max(texts.count().bit_length() + 2, MIN_SKETCH_BITS), MAX_SKETCH_BITS
        )
    with temporary_steps() as keep:
        profiles = _profiles(texts, shingle_words, min_similarity, sketch_bits)
        blocks = _build_candidate_blocks(profiles, min_similarity)
        bitmaps = profiles.select("doc_id", "bitmap")
        candidates = _link_within_blocks(
            blocks, bitmaps, partial(_link_bitmaps, min_similarity), crowd
        )
        size_bounds = blocks.groupBy("doc_id", "n_shingles").agg(
            F.max("reach").alias("reach")
        )
        clusters = checkpoint_to_storage(
            candidates.withColumnRenamed("root", "hood").join(size_bounds, "doc_id")
        )
        roots = _link_within_blocks(
            clusters, texts, partial(_link_texts, shingle_words, min_similarity), crowd
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        components = profiles.join(roots, "doc_id", "left").select(
            "doc_id", "n_shingles", component_id
        )
        return keep(checkpoint_to_storage(components))


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, with all its columns."""
    docs = dedupe_by_doc_id(docs)
    duplicates = near_duplicate_components(docs, **settings).filter(
        "doc_id != component_id"
    )
    return docs.join(
        checkpoint_to_storage(duplicates.select("doc_id")).hint("shuffle_hash"),
        "doc_id",
        "left_anti",
    )


def with_link_counts(
    docs: DataFrame,
    components: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    crowd: int = 1024,
) -> DataFrame:
    """Add ``n_links``, the number of other documents that each is similar to. Triggers Spark jobs.

    `components` must be the `near_duplicate_components` of `docs` with the same settings. Identical
    texts are compared only once, and pairs are never materialized. Unlike finding the components,
    counting compares every pair of tiles in a component, so it is quadratic in the component's
    number of distinct texts.
    """
    components = checkpoint_to_storage(components)
    component_sizes = components.groupBy("component_id").count().filter("count > 1")
    linked_docs = components.join(component_sizes, "component_id", "left_semi")
    members = checkpoint_to_storage(
        select_id_and_bytes(dedupe_by_doc_id(docs))
        .join(linked_docs.withColumnRenamed("component_id", "hood"), "doc_id")
        .withColumn("digest", F.sha2("text", 256))
    )
    distinct_texts = checkpoint_to_storage(
        members.groupBy("digest", "hood", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.max("text").alias("text"),
        )
    )
    low = F.least("tile", "other").alias("low")
    high = F.greatest("tile", "other").alias("high")
    tile_pairs = (
        distinct_texts.join(_count_tiles(distinct_texts, crowd), "hood")
        .withColumn("tile", _tile_id())
        .withColumn("other", _explode_tile_ids("tiles"))
        .select(
            F.struct("hood", low, high).alias("meeting"),
            "tile",
            "doc_id",
            "copies",
            "text",
        )
    )
    count_links = partial(
        _count_tile_pair_links, shingle_words, Fraction(str(threshold))
    )
    partial_counts = map_groups(
        tile_pairs, "meeting", [], count_links, "doc_id bigint, links bigint"
    )
    links_by_text = distinct_texts.join(
        partial_counts.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id"
    )
    links_by_text = links_by_text.select(
        "digest", F.expr("links + copies - 1").alias("n_links")
    )
    links_by_doc = (
        members.select("doc_id", "digest").join(links_by_text, "digest").drop("digest")
    )
    return components.join(links_by_doc, "doc_id", "left").fillna({"n_links": 0})


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = split_words(texts, lower=True)
    hashes = word_hashes(words)
    shingles = gram_hashes(hashes, width)
    shingle_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= width:
            ordered = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            shingle_sets.append(gram_hashes(hashes[start:end], max(end - start, 1)))
    return shingle_sets


def _rarity_ranks(texts: DataFrame, width: int, sketch_bits: int) -> np.ndarray:
    """Rank the 2**`sketch_bits` shingle hash buckets by ascending document frequency."""
    schema = "part bigint, counts binary"

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**sketch_bits, np.float32)
        for batch in batches:
            shingles = np.concatenate(_shingle_sets(batch["text"], width))
            np.add.at(counts, shingles >> np.uint64(64 - sketch_bits), np.float32(1))
        parts = [part.tobytes() for part in np.array_split(counts, SKETCH_PARTS)]
        yield pa.record_batch({"part": list(range(SKETCH_PARTS)), "counts": parts})

    def merge_sketches(groups: Groups) -> Iterator[tuple]:
        for group in groups:
            total = 0
            for part, counts in group:
                total = total + np.frombuffer(counts, np.float32)
            yield part % SKETCH_PARTS, total.tobytes()

    use_small_batches(texts.sparkSession)
    group_offset = F.spark_partition_id() - F.spark_partition_id() % SKETCH_PARTS
    sketches = texts.select("text").mapInArrow(build_sketch, schema)
    task_sketches = sketches.withColumn("part", group_offset + F.col("part"))
    group_sketches = map_groups(task_sketches, "part", [], merge_sketches, schema)
    parts = sorted(
        checkpoint_to_storage(
            map_groups(group_sketches, "part", [], merge_sketches, schema)
        ).collect()
    )
    counts = np.frombuffer(b"".join(part.counts for part in parts), np.float32)
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)


def _bitmap_width(size: int) -> int:
    """Return a power-of-two width with at least eight bits per token, to keep collisions rare."""
    return max(64, 1 << (8 * size - 1).bit_length())


def _profiles(
    texts: DataFrame, width: int, least: Fraction, sketch_bits: int
) -> DataFrame:
    """Compute each document's shingle count, hashed bitmap and prefix of rarest shingles."""
    ranks = texts.sparkSession.sparkContext.broadcast(
        _rarity_ranks(texts, width, sketch_bits)
    )
    shift = np.uint64(64 - sketch_bits)

    def profile_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        sizes, bitmaps, prefixes = [], [], []
        for shingles in _shingle_sets(texts, width):
            size = len(shingles)
            bitmap = np.zeros(_bitmap_width(size), bool)
            bitmap[shingles & np.uint64(len(bitmap) - 1)] = True
            # Replace the bucket bits with the bucket's rank, so distinct shingles stay distinct.
            buckets = shingles >> shift
            keys = np.sort(shingles ^ ((buckets ^ ranks.value[buckets]) << shift))
            sizes.append(size)
            bitmaps.append(np.packbits(bitmap, bitorder="little").tobytes())
            # Flip the sign bit to preserve the sort order in Spark's signed integers.
            prefixes.append(
                keys[: size - ceil(size * least) + 1].view(np.int64) ^ -(2**63)
            )
        return doc_ids, sizes, bitmaps, prefixes

    schema = "doc_id bigint, n_shingles bigint, bitmap binary, prefix array<bigint>"
    return checkpoint_to_storage(map_batches(texts, profile_batch, schema))


def _build_candidate_blocks(profiles: DataFrame, least: Fraction) -> DataFrame:
    """Return the members of each block (``hood``) with their ``n_shingles`` and ``reach``."""
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    # Upper bound on the sum of both set sizes if only shingles from this position on overlap. The
    # epsilon prevents floating-point rounding from lowering the bound.
    max_combined_size = F.floor((size - F.col("place")) * float(1 + 1 / least) + 1e-3)
    postings = profiles.select(
        "doc_id", size, F.posexplode("prefix").alias("place", "token")
    )
    postings = postings.withColumn("reach", max_combined_size - size).drop("place")
    # Near-duplicates share many tokens, so keep only the first of the blocks with the same members.
    blocks = checkpoint_to_storage(
        postings.groupBy("token")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
            F.min(F.when(_is_in_index_prefix(), F.col("doc_id"))).alias("hood"),
            F.min(F.when(_is_in_index_prefix(), size)).alias("smallest"),
            F.max(F.when(_is_in_index_prefix(), max_match_size)).alias("widest"),
        )
        .filter("members > 1 AND hood IS NOT NULL")
        .groupBy("members", "roster")
        .agg(F.min(F.struct("token", "hood", "smallest", "widest")).alias("first"))
        .select("first.*")
    )
    return checkpoint_to_storage(
        postings.join(blocks.hint("shuffle_hash"), "token")
        .filter("reach >= smallest AND n_shingles <= widest")
        .groupBy("hood", "doc_id", size)
        .agg(F.max(max_match_size).alias("reach"))
    )


def _is_in_index_prefix() -> Column:
    return F.col("reach") >= F.col("n_shingles")


def _link_within_blocks(
    members: DataFrame,
    contents: DataFrame,
    link_fn: Callable[[Groups], Iterator],
    crowd: int,
) -> DataFrame:
    """Apply `link_fn` to the `contents` of each block, and return each linked document's root.

    The first pass compares each tile with the next, which is enough to connect a large cluster of
    near-duplicates. The second pass handles only documents outside the block's largest component:
    anchors are compared with all tiles, and the rest only with the anchors' tiles.
    """

    def link_tile_pairs(df: DataFrame, *keys: str) -> DataFrame:
        group_key = F.struct("hood", *keys).alias("meeting")
        keyed_df = df.select(
            group_key, "doc_id", "root", "n_shingles", "reach", contents.columns[1]
        )
        return checkpoint_to_storage(
            map_groups(keyed_df, "meeting", [], link_fn, LINK_SCHEMA)
        )

    tiled = members.join(_count_tiles(members, crowd), "hood")
    tiled = checkpoint_to_storage(contents.join(tiled.hint("shuffle_hash"), "doc_id"))
    # Two tiles are each other's only neighbour, so a single comparison is enough.
    ring_pair_ids = F.when(
        F.col("tiles") > 2, F.array(_tile_id(), (_tile_id() + 1) % F.col("tiles"))
    )
    pair_id = F.explode(F.coalesce(ring_pair_ids, F.array(F.lit(0).cast("bigint"))))
    adjacent_pairs = tiled.withColumn("root", F.col("doc_id")).withColumn(
        "turn", pair_id
    )
    roots = _connected_components(link_tile_pairs(adjacent_pairs, "turn"))

    # With three tiles or fewer, the ring already covers every tile pair.
    large_blocks = tiled.filter("tiles > 3")
    if large_blocks.isEmpty():
        return roots
    large_blocks = large_blocks.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    component_sizes = large_blocks.groupBy("hood", "root").count()
    largest_components = component_sizes.groupBy("hood").agg(
        F.max_by("root", F.struct("count", "root")).alias("main")
    )
    remaining = checkpoint_to_storage(
        large_blocks.join(largest_components, "hood")
        .filter("root != main")
        .drop("main")
    )
    if remaining.isEmpty():
        return roots
    anchor_pairs = _pair_tiles(
        remaining.filter(_is_in_index_prefix()), large_blocks, crowd
    )
    non_anchor_pairs = _pair_tiles(
        remaining.filter(~_is_in_index_prefix()),
        large_blocks.filter(_is_in_index_prefix()),
        crowd,
    )
    return _connected_components(
        link_tile_pairs(
            anchor_pairs.unionByName(non_anchor_pairs), "party", "turn"
        ).unionByName(roots)
    )


def _pair_tiles(left_df: DataFrame, right_df: DataFrame, crowd: int) -> DataFrame:
    """Pair every left tile (``party``) with every right tile (``turn``) within each block."""
    left_counts = _count_tiles(left_df, crowd, "parties")
    right_counts = _count_tiles(right_df, crowd, "turns")
    tile_counts = left_counts.join(right_counts, "hood")
    left_tiled = left_df.join(tile_counts, "hood").withColumn(
        "party", _tile_id("parties")
    )
    right_tiled = right_df.join(tile_counts, "hood").withColumn(
        "turn", _tile_id("turns")
    )
    return left_tiled.withColumn("turn", _explode_tile_ids("turns")).unionByName(
        right_tiled.withColumn("party", _explode_tile_ids("parties"))
    )


def _link_bitmaps(least: Fraction, meetings: Groups) -> Iterator[tuple[int, int]]:
    """Yield candidate links, using one signature tree per bitmap width.

    Wider bitmaps are OR-folded and also added to the narrower trees that may contain a match.
    """
    for group in meetings:
        leaves_by_width = defaultdict(list)
        components = UnionFind()
        for root, size, max_match_size, bitmap in {
            row[1]: row[2:] for row in group
        }.values():
            bits = int.from_bytes(bitmap, "little")
            width = len(bitmap) * 8
            min_width = _bitmap_width(size * least.numerator // least.denominator)
            while width >= min_width:
                leaves_by_width[width].append(
                    make_leaf(
                        root, size, bits, size - bits.bit_count(), reach=max_match_size
                    )
                )
                width //= 2
                bits = (bits >> width) | (bits & ((1 << width) - 1))
        for leaves in leaves_by_width.values():
            link_similar(_sort_leaves(leaves), least, components)
        yield from components.links()


def _link_texts(
    width: int, least: Fraction, meetings: Groups
) -> Iterator[tuple[int, int]]:
    for group in meetings:
        roots, _, max_match_sizes, texts = zip(
            *{row[1]: row[2:] for row in group}.values()
        )
        entries = zip(roots, _exact_bitmaps(texts, width), max_match_sizes)
        leaves = [
            make_leaf(root, *signature, reach=max_match_size)
            for root, signature, max_match_size in entries
        ]
        components = UnionFind()
        link_similar(_sort_leaves(leaves), least, components)
        yield from components.links()


def _sort_leaves(leaves: list[Node]) -> list[Node]:
    """Sort leaves by size, keeping known components contiguous to skip comparisons within them."""
    set_size_by_root = {node.member: node.smallest for node in leaves}
    return sorted(
        leaves,
        key=lambda node: (set_size_by_root[node.member], node.member, node.smallest),
    )


def _count_tile_pair_links(
    width: int, least: Fraction, meetings: Groups
) -> Iterator[tuple[int, int]]:
    for group in meetings:
        keys, tiles, doc_ids, copy_counts, texts = zip(*group)
        leaves_by_tile = defaultdict(list)
        for tile, doc_id, weight, signature in zip(
            tiles, doc_ids, copy_counts, _exact_bitmaps(texts, width)
        ):
            leaves_by_tile[tile].append(make_leaf(doc_id, *signature, weight=weight))
        sorted_tiles = [
            sorted(leaves, key=lambda node: node.smallest)
            for leaves in leaves_by_tile.values()
        ]
        if keys[0]["low"] == keys[0]["high"]:
            yield from count_similar(sorted_tiles[0], None, least)
        elif len(sorted_tiles) == 2:
            yield from count_similar(*sorted_tiles, least)


def _exact_bitmaps(texts: Sequence[bytes], width: int) -> Iterator[tuple[int, int]]:
    """Yield each text's shingle count and exact bitmap. Only shared shingles are assigned a bit."""
    shingle_sets = _shingle_sets(pa.array(texts, pa.large_binary()), width)
    tokens, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    is_shared = counts > 1
    bit_positions = np.cumsum(is_shared) - 1
    for shingles in shingle_sets:
        indices = np.searchsorted(tokens, shingles)
        bitmap = np.zeros(bit_positions[-1] + 1, bool)
        bitmap[bit_positions[indices[is_shared[indices]]]] = True
        yield len(shingles), int.from_bytes(np.packbits(bitmap), "big")


def _count_tiles(df: DataFrame, crowd: int, output_col: str = "tiles") -> DataFrame:
    """Compute the number of tiles needed for each block (``hood``)."""
    total_weight = F.sum(F.greatest("n_shingles", F.lit(MIN_WEIGHT)))
    n_tiles = F.least(F.ceil(total_weight / (crowd * MIN_WEIGHT)), F.count("*"))
    return checkpoint_to_storage(df.groupBy("hood").agg(n_tiles.alias(output_col)))


def _tile_id(count: str = "tiles") -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count))


def _explode_tile_ids(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))


def _connected_components(links: DataFrame) -> DataFrame:
    """Map each linked document to the smallest id in its connected component."""
    return find_connected_components(
        links.select("doc_id", "root").toDF("base", "quote")
    ).toDF("doc_id", "root")
