"""Prefix trie over conversation turns, used to measure the savings from prefix caching.

Conversations are sorted as sequences of turns. Adjacent conversations are connected by an edge
weighted by the length of their longest common prefix (LCP), and a union-find processes the edges
in descending order of weight. Each union of two components is a branching node of the trie.

Each partition processes its own range of the sort order. Nodes on the paths to its first and last
conversation may have more conversations in other partitions, so they stay open, with their closed
(finalised) subtrees contracted to aggregates. The open nodes of adjacent partitions are then
merged in the same way, level by level, until one range remains.

Depths are split into bands, each with its own tries, so no row or task has to hold a long
conversation in full. Turns are compared by their SHA-256 digests, truncated to 128 bits.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.llm.runtime import Groups, map_groups, checkpoint_to_storage
from fxspark.llm.signature_tree import UnionFind
from fxspark.llm.turns import number_turns
from fxspark.operators.skew import assign_range_slices, salted_join

# A key is one hash of this size for all turns before its band, followed by one per turn in the band.
SYMBOL_BYTES = 16
# Number of sorted rows from which a task builds a forest at a time.
BLOCK_ROWS = 10_000

_STATS_SCHEMA = "conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"
_OPEN_NODE_SCHEMA = (
    f"key binary, sizes array<int>, top bigint, {_STATS_SCHEMA}, is_outermost boolean"
)
_NODE_SCHEMA = f"node_id binary, parent_id binary, depth bigint, parent_conv_id bigint, {_STATS_SCHEMA}"
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_bytes")


class Trie(NamedTuple):
    """A prefix trie. `nodes` has one row per distinct conversation prefix, plus the root:

    - ``node_id`` and ``depth``: the prefix's ID and its number of turns.
    - ``conv_id`` and ``n_convs``: the minimum ID and the count of conversations with the prefix.
    - ``parent_conv_id``: the parent's ``conv_id``, or null for the root.
    - ``n_children`` and ``n_leaves``: the child count and subtree leaf count (1 for a leaf).
    - ``saved_bytes``: each text's UTF-8 size times ``n_convs - 1``, summed over the subtree.

    `ends` maps each ``conv_id`` to the ``node_id`` of its terminal node. `turns` holds the role and
    text of each node, keyed by the node's ``conv_id`` and by its depth as ``turn``.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = 256,
    fan_in: int = 64,
    slices: int | None = None,
) -> Trie:
    """Build a `Trie` from `turns` (``conv_id``, ``turn``, ``role``, ``text``). Triggers Spark jobs.

    `conversations` may list additional ``conv_id``s, which end at the root if they have no turns.
    `band_turns`, `fan_in` (forests merged per task) and `slices` (the partition count, chosen by
    Spark by default) only affect how the work is distributed.

    Null turn numbers sort first, and ties are broken by role and text. Duplicate rows count as
    separate turns, and null roles and texts are treated as empty. Rows with a null ``conv_id`` are
    dropped and other columns are ignored. Each text must fit in a row. If there are no
    conversations, the trie has no nodes, not even a root.
    """
    if band_turns < 1 or fan_in < 2:
        raise ValueError("A band needs a turn, and a merge needs two forests.")
    content = F.concat_ws(":", F.octet_length("role"), "role", "text")
    turns = number_turns(
        turns, symbol=F.hex(_digest(content)), size=F.octet_length("text")
    )
    segments = checkpoint_to_storage(_build_segments(turns, conversations, band_turns))
    build_forest = partial(
        _build_forest, band_turns=band_turns, fan_in=fan_in, slices=slices
    )

    segments_with_stats = segments.withColumns(
        dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0).cast("bigint"))
    )
    deep_segments = segments_with_stats.filter("top > 0")
    if not deep_segments.isEmpty():
        subtree_stats = _aggregate_subtree_stats(
            deep_segments,
            build_forest(deep_segments).filter("parent_id IS NULL"),
            band_turns,
        )
        segments_with_stats = segments.join(
            subtree_stats, ["conv_id", "top"], "left"
        ).fillna(0, list(_SUBTREE_COLUMNS))

    # Drop the roots of deeper bands, since each duplicates a terminal node of the previous band.
    nodes = (
        build_forest(segments_with_stats)
        .filter("parent_id IS NOT NULL OR depth = 0")
        .drop("parent_id")
    )
    ends = (
        segments.filter("top = 0 OR size(sizes) > 0")
        .groupBy("conv_id")
        .agg(F.max_by(_digest(F.col("key")), "top").alias("node_id"))
    )
    return Trie(nodes, ends, turns.drop("symbol", "size"))


def _digest(data: Column) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 2 * SYMBOL_BYTES))


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Build one row per conversation and band: start depth (``top``), ``key`` and text ``sizes``.

    A conversation that ends on a band boundary gets an empty segment in the next band, so it
    counts towards that band's root.
    """
    turn = F.col("turn")
    band_start = turn - 1 - (turn - 1) % band_turns
    step = F.struct(turn, "symbol", "size")
    steps = turns.select("conv_id", band_start.alias("top"), step.alias("step"))
    empty_segments = turns.filter(turn % band_turns == 0).select(
        "conv_id", turn.alias("top")
    )
    if conversations is not None:
        root_segments = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS top"
        ).dropna()
        empty_segments = empty_segments.unionByName(root_segments)
    paths = checkpoint_to_storage(
        steps.unionByName(empty_segments, allowMissingColumns=True)
        .groupBy("conv_id", "top")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .withColumn("path", F.unhex(F.array_join("steps.symbol", "")))
        .select("conv_id", "top", "path", F.col("steps.size").alias("sizes"))
    )
    depth_window = Window.partitionBy("conv_id").orderBy("top")
    preceding_bands = depth_window.rowsBetween(Window.unboundedPreceding, -1)
    hash_halves = (
        F.coalesce(
            F.bit_xor(F.xxhash64(F.lit(seed), "top", "path")).over(preceding_bands),
            F.lit(0),
        )
        for seed in range(2)
    )
    prefix_hash = F.unhex(
        F.concat(*(F.lpad(F.hex(half), SYMBOL_BYTES, "0") for half in hash_halves))
    )
    prefix_hashes = paths.select("conv_id", "top", prefix_hash.alias("origin"))
    return paths.join(prefix_hashes, ["conv_id", "top"]).select(
        F.concat("origin", "path").alias("key"), "sizes", "top", "conv_id"
    )


def _aggregate_subtree_stats(
    deep_segments: DataFrame, roots: DataFrame, band_turns: int
) -> DataFrame:
    """Roll up deeper tries' stats to preceding segments, crediting each trie's minimum ``conv_id``."""
    root_stats = roots.select("conv_id", F.col("depth").alias("top"), *_SUBTREE_COLUMNS)
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("top"))
    return (
        deep_segments.select("conv_id", "top")
        .join(root_stats, ["conv_id", "top"], "left")
        .withColumns(
            {name: F.sum(name).over(bottom_up_window) for name in _SUBTREE_COLUMNS[1:]}
        )
        .withColumn("top", F.col("top") - band_turns)
    )


def _build_forest(
    segments: DataFrame, band_turns: int, fan_in: int, slices: int | None
) -> DataFrame:
    """Build the tries for `segments` and return all their nodes, including the roots."""
    terminal_node = F.expr(
        f"struct(key, sizes, top, conv_id, 1L, {', '.join(_SUBTREE_COLUMNS)}, true)"
    )
    ranges = assign_range_slices(segments, ["key", "conv_id"], slices).select(
        "slice",
        F.expr(f"position DIV {BLOCK_ROWS}").alias("block"),
        terminal_node.alias("open"),
    )
    last_slice = ranges.agg(F.max("slice")).first()[0] or 0
    levels = []
    while True:
        merge_fn = partial(_merge_ranges, band_turns, not last_slice)
        schema = (
            f"slice int, open struct<{_OPEN_NODE_SCHEMA}>, node struct<{_NODE_SCHEMA}>"
        )
        open_nodes = ranges.select("slice", "block", "open.*")
        level = checkpoint_to_storage(
            map_groups(open_nodes, "slice", ["block"], merge_fn, schema)
        )
        levels.append(level.filter("node IS NOT NULL").select("node.*"))
        if not last_slice:
            break
        last_slice //= fan_in
        ranges = level.filter("open IS NOT NULL").selectExpr(
            f"int(slice DIV {fan_in}) AS slice", "slice AS block", "open"
        )

    nodes = reduce(DataFrame.unionByName, levels)
    # Backfill parent_conv_id for nodes that closed before their parent's minimum conv_id was known.
    is_unresolved = F.col("parent_id").isNotNull() & F.col("parent_conv_id").isNull()
    parents = nodes.filter("n_convs > 1 AND n_children > 0").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    unresolved = nodes.filter(is_unresolved).drop("parent_conv_id")
    resolved = salted_join(unresolved, parents, on=["parent_id"], spread_by=["conv_id"])
    return nodes.filter(~is_unresolved).unionByName(resolved)


@dataclass(slots=True)
class _Node:
    """A branching or terminal node, with totals over its closed children and segments ending at it."""

    key: bytes
    sizes: list[int]
    top: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    is_outermost: bool = False

    def add(self, other: "_Node", children: int) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += children
        self.n_leaves += other.n_leaves
        self.saved_bytes += other.saved_bytes

    def ancestor(self, length: int) -> "_Node":
        return _Node(
            self.key[:length],
            self.sizes[: length // SYMBOL_BYTES - 1],
            self.top,
            self.conv_id,
        )


def _merge_ranges(band_turns: int, closes_all: bool, groups: Groups) -> Iterator[tuple]:
    """Merge each slice's blocks in order, yielding its closed nodes followed by its open nodes."""
    for group in groups:
        open_nodes: list[_Node] = []
        for (slice_id, _), block in groupby(group, itemgetter(0, 1)):
            nodes = open_nodes + [_Node(*row[2:]) for row in block]
            nodes.sort(key=attrgetter("key"))
            boundary_keys = [node.key for node in nodes if node.is_outermost]
            closed_rows, open_nodes = _contract(
                nodes, (boundary_keys[0], boundary_keys[-1]), band_turns
            )
            yield from ((slice_id, None, row) for row in closed_rows)
        if closes_all:
            closed_rows, open_nodes = _contract(open_nodes, (), band_turns)
            yield from ((slice_id, None, row) for row in closed_rows)
        yield from ((slice_id, astuple(node), None) for node in open_nodes)


def _contract(
    nodes: list[_Node], boundary_keys: tuple[bytes, ...], band_turns: int
) -> tuple[Iterator[tuple], list[_Node]]:
    """Close all nodes not on a path to `boundary_keys`. Return their rows and the open nodes."""
    closed_edges, open_nodes = [], []

    def is_open(node: _Node) -> bool:
        return any(key.startswith(node.key) for key in boundary_keys)

    for node, parent in _link_parents(nodes):
        if is_open(node):
            node.is_outermost = node.key in boundary_keys
            open_nodes.append(node)
            continue
        # If a node ends a full band, the next band determines whether it is a leaf.
        if not node.n_children and len(node.sizes) < band_turns:
            node.n_leaves = 1
        if parent:
            parent.add(node, children=1)
            parent.saved_bytes += (node.n_convs - 1) * sum(
                node.sizes[len(parent.sizes) :]
            )
        closed_edges.append((node, parent, parent is None or is_open(parent)))
    rows = (row for edge in closed_edges for row in _expand_edge(*edge))
    return rows, sorted(open_nodes, key=attrgetter("key"))


def _link_parents(nodes: list[_Node]) -> Iterator[tuple[_Node, _Node | None]]:
    """Yield every (node, parent) pair of the forest over the sorted `nodes`, children first.

    Edges of equal depth are processed left to right, so only the left component can already have a
    node at that depth, unless both keys are equal.
    """
    depths = [
        _common_prefix_length(left.key, right.key) for left, right in pairwise(nodes)
    ]
    components = UnionFind()
    subtree_roots = dict(enumerate(nodes))
    for i in sorted(range(len(depths)), key=lambda edge: -depths[edge]):
        if not (depth := depths[i]):
            break
        component_id = components.root(i)
        left, right = subtree_roots[component_id], subtree_roots.pop(
            components.root(i + 1)
        )
        components.unite(i, i + 1)
        if len(left.key) > depth:
            subtree_roots[component_id] = left.ancestor(depth)
            yield left, subtree_roots[component_id]
        if len(right.key) > depth:
            yield right, subtree_roots[component_id]
        else:
            left.add(right, right.n_children)
    for root in subtree_roots.values():
        if root.sizes:
            yield root, (root := root.ancestor(SYMBOL_BYTES))
        yield root, None


def _common_prefix_length(one: bytes, other: bytes) -> int:
    """Return the byte length of two keys' longest common prefix, counting only whole symbols."""
    length = 0
    while (
        length < len(one)
        and one[length : length + SYMBOL_BYTES] == other[length : length + SYMBOL_BYTES]
    ):
        length += SYMBOL_BYTES
    return length


def _expand_edge(
    node: _Node, parent: _Node | None, parent_is_open: bool
) -> Iterator[tuple]:
    """Yield rows for `node` and the single-child nodes between it and its `parent`."""

    def compute_node_id(depth: int) -> bytes:
        return sha256(node.key[: (depth + 1) * SYMBOL_BYTES]).digest()[:SYMBOL_BYTES]

    node_id = compute_node_id(len(node.sizes))
    n_children = node.n_children
    saved_bytes = node.saved_bytes
    conv_stats = node.conv_id, node.n_convs
    if parent is None:
        yield node_id, None, node.top, None, *conv_stats, n_children, node.n_leaves, saved_bytes
        return
    for depth in range(len(node.sizes), len(parent.sizes), -1):
        saved_bytes += (node.n_convs - 1) * node.sizes[depth - 1]
        parent_conv_id = node.conv_id
        parent_id = compute_node_id(depth - 1)
        if depth - 1 == len(parent.sizes):
            parent_conv_id = None if parent_is_open else parent.conv_id
        yield node_id, parent_id, node.top + depth, parent_conv_id, *conv_stats, n_children, node.n_leaves, saved_bytes
        node_id, n_children = parent_id, 1
