"""Signature trees for set similarity search within one group, for use inside tasks.

A leaf represents one set by its size and token bitmap. An internal node stores the bitwise OR of
the bitmaps and the range of set sizes in its subtree. A pair of nodes is pruned unless the upper
bound on the overlap between their sets meets the threshold.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product
from math import inf


@dataclass(slots=True)
class Node:
    """A signature tree node that summarises the sets in its subtree.

    `bits` is the OR of their bitmaps, `shared` is the AND, and `weight` is the document count.
    `hidden` is the maximum number of tokens lost to bit collisions within any one set, and
    `reach` is the largest set size that a set in the subtree is known to be able to match.
    """

    member: int
    bits: int
    shared: int
    smallest: int
    largest: int
    hidden: int
    weight: int
    reach: float
    children: tuple["Node", ...] = ()
    joined: bool = True
    links: int = 0


class UnionFind:
    """Union-find over ids. The smallest id of a component is its root."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root(self, member: int) -> int:
        parents = self._parents
        while member in parents:
            parent = parents[member]
            parents[member] = parents.get(parent, parent)
            member = parents[member]
        return member

    def unite(self, left: int, right: int) -> None:
        low, high = sorted((self.root(left), self.root(right)))
        if low != high:
            self._parents[high] = low

    def links(self) -> Iterator[tuple[int, int]]:
        """Return an (id, root) pair for every non-root id."""
        return ((member, self.root(member)) for member in list(self._parents))


def make_leaf(
    member: int,
    size: int,
    bits: int,
    collisions: int = 0,
    weight: int = 1,
    reach: float = inf,
) -> Node:
    return Node(member, bits, bits, size, size, collisions, weight, reach)


def link_similar(
    leaves: Sequence[Node], threshold: Fraction, components: UnionFind
) -> None:
    """Merge the components of `leaves` whose Jaccard similarity may reach `threshold`.

    The result is exact if every shared token has a unique bit. Subtrees already in the same
    component are skipped, so a group of near-duplicates takes linear time.
    """
    ratio = _overlap_ratio(threshold)

    def in_same_component(left: Node, right: Node) -> bool:
        find_root = components.root
        return (
            left.joined
            and right.joined
            and find_root(left.member) == find_root(right.member)
        )

    def traverse(left: Node, right: Node) -> None:
        if in_same_component(left, right) or not _may_be_similar(left, right, *ratio):
            return
        if not left.children and not right.children:
            components.unite(left.member, right.member)
            return
        for pair in _child_pairs(left, right):
            traverse(*pair)

    def compare(left: Node, right: Node) -> bool:
        traverse(left, right)
        return in_same_component(left, right)

    if leaves:
        _build_tree(leaves, compare)


def count_similar(
    leaves: Sequence[Node], other_leaves: Sequence[Node] | None, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield each leaf's member id and the total weight of similar leaves on the other side.

    If `other_leaves` is None, `leaves` is self-joined. Bitmaps must be exact. When the lower bound
    on the overlap of two subtrees meets the threshold, all their pairs are counted in bulk.
    """
    numerator, denominator = _overlap_ratio(threshold)

    def traverse(left: Node, right: Node) -> None:
        min_overlap = (left.shared & right.shared).bit_count()
        if min_overlap * denominator >= numerator * (left.largest + right.largest):
            left.links += right.weight
            right.links += left.weight
        elif _may_be_similar(left, right, numerator, denominator):
            for pair in _child_pairs(left, right):
                traverse(*pair)

    def iter_leaf_totals(node: Node, ancestor_links: int) -> Iterator[tuple[int, int]]:
        if not node.children:
            yield node.member, ancestor_links + node.links
        for child in node.children:
            yield from iter_leaf_totals(child, ancestor_links + node.links)

    if other_leaves is None:
        trees = [_build_tree(leaves, traverse)]
    else:
        trees = [
            _build_tree(side, lambda left, right: None)
            for side in (leaves, other_leaves)
        ]
        traverse(*trees)
    for tree in trees:
        yield from iter_leaf_totals(tree, 0)


def _overlap_ratio(threshold: Fraction) -> tuple[int, int]:
    """Return (p, p + q), since Jaccard >= p / q iff overlap * (p + q) >= p * (sum of sizes)."""
    return threshold.numerator, threshold.numerator + threshold.denominator


def _may_be_similar(left: Node, right: Node, numerator: int, denominator: int) -> bool:
    if left.reach < right.smallest or right.reach < left.smallest:
        return False
    target = numerator * (left.smallest + right.smallest)
    if min(left.largest, right.largest) * denominator < target:
        return False
    return (
        (left.bits & right.bits).bit_count() + min(left.hidden, right.hidden)
    ) * denominator >= target


def _child_pairs(left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
    return product(left.children or (left,), right.children or (right,))


def _build_tree(
    leaves: Sequence[Node], compare: Callable[[Node, Node], bool | None]
) -> Node:
    """Build a balanced tree. `compare` reports whether each sibling pair is now one component."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    left = _build_tree(leaves[:mid], compare)
    right = _build_tree(leaves[mid:], compare)
    return Node(
        left.member,
        left.bits | right.bits,
        left.shared & right.shared,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        max(left.hidden, right.hidden),
        left.weight + right.weight,
        max(left.reach, right.reach),
        (left, right),
        joined=bool(compare(left, right)),
    )
