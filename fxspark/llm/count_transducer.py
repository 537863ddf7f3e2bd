"""Count transducers: weighted acyclic automata over words, for use inside tasks.

A path spells a phrase, and the weight of its last arc is the phrase's count. A weight of 0 says
that the arc only leads on, because another transducer counts that phrase.

Transducers travel as rows of four binary columns, with one entry per arc. A state is a run of
arcs, and a target is the distance to the first arc of a state, or 0. So rows can be laid end to end
and worked on together, with one array operation for all arcs of the same depth.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fxspark.llm.words import flat_bytes, factorize, run_starts, split_words

ARC_COLUMNS = ("labels", "weights", "targets", "firsts")
SCHEMA = "prefix_range int, " + ", ".join(f"{name} binary" for name in ARC_COLUMNS)
# Fills a row of labels beyond the end of its phrase.
NO_WORD = -1


class Layer(NamedTuple):
    """The arcs of one depth, by the arc before them. Those of the first depth go by range."""

    parents: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class Transducers(NamedTuple):
    """Several transducers end to end. `starts` are their start states, `firsts` all states."""

    labels: pa.Array
    weights: np.ndarray
    targets: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table, weight: type) -> "Transducers":
        labels, *numbers = (rows[name].combine_chunks() for name in ARC_COLUMNS)
        words, bounds = split_words(labels)
        weights, targets, firsts = (
            flat_bytes(column)[0].view(kind)
            for column, kind in zip(numbers, (weight, np.int32, bool))
        )
        states = np.append(np.flatnonzero(firsts), len(words))
        return cls(words, weights, targets, states, bounds[:-1])

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs that leave `states`, and for each the index of its state in that list."""
        counts = self.firsts[np.searchsorted(self.firsts, states, "right")] - states
        owners = np.repeat(np.arange(len(states)), counts)
        return (
            np.arange(len(owners)) + (states - np.cumsum(counts) + counts)[owners],
            owners,
        )


def insert_sorted(
    ranges: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[Layer]:
    """Build a transducer for each range from n-grams, which are the columns of `labels`.

    The n-grams are sorted and added in that order: each follows the arcs of its predecessor as far
    as they agree, adding its `weights` to them, and gets new arcs for the rest.
    """
    order = np.lexsort(_pack_sort_keys([ranges, *(labels + 1)])[::-1])
    parents, layers = ranges[order], []
    for words, counts in zip(labels, weights):
        goes_on = words[order] != NO_WORD
        order, parents = order[goes_on], parents[goes_on]
        if not len(order):
            break
        words = words[order]
        new = run_starts(parents, words)
        layers.append(
            Layer(parents[new], words[new], np.add.reduceat(counts[order], new))
        )
        parents = np.repeat(np.arange(len(new)), np.diff(new, append=len(order)))
    return layers


def union(parts: Transducers, least: int) -> tuple[list[Layer], pa.Array]:
    """The deterministic union of `parts` with summed weights, and its alphabet.

    Each new state is the set of old states that one phrase leads to. Arcs that count less than
    `least` are dropped without being followed, since no longer phrase can count more.
    """
    states = parts.starts
    parents = np.zeros(len(parts.starts), np.int64)
    layers, alphabets = [], []
    while len(states):
        arcs, owners = parts.arcs_from(states)
        words = pc.dictionary_encode(parts.labels.take(arcs))
        size = len(words.dictionary)
        steps = parents[owners] * size + words.indices.to_numpy()
        keys, merged = np.unique(steps, return_inverse=True)
        weights = np.zeros(len(keys), np.int64)
        np.add.at(weights, merged, parts.weights[arcs].astype(np.int64))
        kept = (weights >= least) | (weights == 0)
        if not kept.any():
            break
        labels = sum(map(len, alphabets)) + keys[kept] % size
        layers.append(Layer(keys[kept] // size, labels, weights[kept]))
        alphabets.append(words.dictionary)
        followed = kept[merged] & (parts.targets[arcs] > 0)
        states = (arcs + parts.targets[arcs])[followed]
        parents = (np.cumsum(kept) - 1)[merged[followed]]
    return layers, pa.concat_arrays([parts.labels[:0], *alphabets])


def iter_paths(layers: Sequence[Layer]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth by depth: the phrases, as columns of labels, and their weights."""
    spelled = np.zeros((0, 1), np.int64)
    for parents, labels, weights in layers:
        spelled = np.vstack([spelled[:, parents], labels])
        yield spelled, weights


def compose(phrases: pa.Array, counts: Transducers) -> np.ndarray:
    """The weight of each of the `phrases` in the one transducer `counts`, which must accept them.

    Each phrase is a linear acceptor. The states of the composition pair a place in a phrase with a
    state of the transducer, and all of them advance one word at a time.
    """
    words, bounds = split_words(phrases)
    numbers = factorize(pa.concat_arrays([counts.labels, words]))
    labels, wanted = np.split(numbers, [len(counts.labels)])
    sources = np.repeat(counts.firsts[:-1], np.diff(counts.firsts))
    keys = sources * len(numbers) + labels
    by_key = np.argsort(keys)

    weights = np.zeros(len(phrases), np.int64)
    lengths = np.diff(bounds)
    states = np.zeros(len(phrases), np.int64)
    for depth in range(lengths.max(initial=0)):
        live = np.flatnonzero(lengths > depth)
        steps = states[live] * len(numbers) + wanted[bounds[live] + depth]
        arcs = by_key.take(np.searchsorted(keys, steps, sorter=by_key), mode="clip")
        if (keys[arcs] != steps).any():
            raise LookupError(
                "A phrase was looked up in a transducer that doesn't count it."
            )
        weights[live] = counts.weights[arcs]
        states[live] = np.where(
            counts.targets[arcs] > 0, arcs + counts.targets[arcs], -1
        )
    return weights


def serialise(
    layers: Sequence[Layer], alphabet: pa.Array, weight: type
) -> list[pa.Array]:
    """The columns of `SCHEMA`: one minimal transducer per range. Labels hold no white space."""
    if not layers:
        return [
            pa.array([], pa.int64()),
            *(pa.array([], pa.binary()) for _ in ARC_COLUMNS),
        ]
    ranges, labels, weights, targets, firsts = map(
        np.concatenate, zip(*_minimise(layers))
    )
    order = np.argsort(ranges.astype(np.min_scalar_type(ranges.max())), kind="stable")
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    distances = np.where(targets < 0, places[targets] - places, 0).astype(np.int32)
    bounds = np.append(run_starts(ranges[order]), len(order))
    spelled = pa.ListArray.from_arrays(
        bounds, alphabet.cast(pa.binary()).take(labels[order])
    )
    columns = weights.astype(weight), distances, firsts
    numbers = (_as_binary(column[order], bounds) for column in columns)
    return [
        pa.array(ranges[order[bounds[:-1]]]),
        pc.binary_join(spelled, b" "),
        *numbers,
    ]


def _minimise(layers: Sequence[Layer]) -> list[tuple[np.ndarray, ...]]:
    """Keep one of the states with the same arcs, from the last depth back (Daciuk et al., 2000).

    Per depth, returns the range, label, weight and target of each arc that is left, and whether it
    is the first of its state. Targets count back from the end of all arcs, and 0 is none.
    """
    ranges = [layers[0].parents]
    for layer in layers[1:]:
        ranges.append(ranges[-1][layer.parents])
    targets = np.zeros(len(ranges[-1]), np.int64)
    later = 0
    kept = []
    for depth in reversed(range(len(layers))):
        parents, labels, weights = layers[depth]
        arcs = np.column_stack([ranges[depth], labels, weights, targets])
        bounds = np.append(run_starts(parents), len(parents))
        register = factorize(_as_binary(arcs, bounds))
        is_new = np.diff(np.maximum.accumulate(register), prepend=-1) > 0
        sizes = np.diff(bounds)
        arcs = arcs[np.repeat(is_new, sizes)]
        starts = np.cumsum(sizes[is_new]) - sizes[is_new]
        firsts = np.zeros(len(arcs), bool)
        firsts[starts] = True
        kept.append((*arcs.T, firsts))
        later += len(arcs)
        if depth:
            targets = np.zeros(len(ranges[depth - 1]), np.int64)
            targets[parents[bounds[:-1]]] = starts[register] - later
    return kept[::-1]


def _as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the rows of `values` between each two `bounds`."""
    values = np.ascontiguousarray(values)
    buffers = [None, pa.py_buffer(bounds * values[0].nbytes), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _pack_sort_keys(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """As few longs as hold the non-negative `columns` and sort like them."""
    keys, free = [], 0
    for column in columns:
        width = int(column.max(initial=0)).bit_length()
        if not keys or width > free:
            keys.append(np.zeros(len(column), np.int64))
            free = 63
        keys[-1] = keys[-1] << width | column
        free -= width
    return keys
