"""Burrows-Wheeler transform (BWT) of a string collection, for use inside Spark tasks.

The BWT is built column by column following Bauer, Cox and Rosone (2013), along with the longest
common prefix (LCP) array (Cox et al., 2016) and the suffix array. Each iteration inserts one more
symbol of every string, from right to left: one pass over the files finds the insertion points of
the extended suffixes, and a second copies the files with those rows inserted. Only `BUFFER_ROWS`
rows are read at a time.
"""

import os
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fxspark.llm.words import factorize, run_starts

# Terminates each string. End markers sort in string order and never match one another.
END_MARKER = 0
BUFFER_ROWS = 16_384

_INT_DTYPE = np.dtype(np.int32)
_INT_MAX = np.iinfo(_INT_DTYPE).max


class Collection(NamedTuple):
    """Concatenated strings, each terminated by `END_MARKER`. Symbols index rows of `alphabet`."""

    symbols: np.ndarray
    starts: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes], width: int) -> "Collection":
        """Split `strings` into `width`-byte symbols, zero-padding each string's last symbol."""
        padded = [string + bytes(-len(string) % width + width) for string in strings]
        ends = np.cumsum([len(string) // width for string in padded])
        data = pa.py_buffer(b"".join(padded))
        blocks = pa.Array.from_buffers(pa.binary(width), ends[-1], [None, data])
        encoded = pc.dictionary_encode(blocks)
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        symbols = (np.argsort(order) + 1)[encoded.indices.to_numpy()]
        symbols[ends - 1] = END_MARKER
        symbol_bytes = np.frombuffer(
            encoded.dictionary.buffers()[1], np.uint8, len(order) * width
        )
        alphabet = np.vstack(
            [np.zeros(width, np.uint8), symbol_bytes.reshape(-1, width)[order]]
        )
        return cls(symbols, np.append(0, ends[:-1]), alphabet)


class BwtFiles(NamedTuple):
    """File-backed BWT, LCP array and suffix array, with one integer per suffix in sorted order.

    `preceding` stores the symbol before each suffix, `common` its LCP length in bytes with the
    previous suffix, and `positions` its position in the collection.
    """

    preceding: BinaryIO
    common: BinaryIO
    positions: BinaryIO

    def append(self, *columns: np.ndarray) -> None:
        for file, column in zip(self, columns, strict=True):
            file.write(column.astype(_INT_DTYPE, copy=False).tobytes())

    def rewind(self) -> None:
        for file in self:
            file.seek(0)

    def buffers(self) -> Iterator[list[np.ndarray]]:
        """Read the files from start to end in batches of up to `BUFFER_ROWS` rows."""
        self.rewind()
        while all(
            chunks := [file.read(BUFFER_ROWS * _INT_DTYPE.itemsize) for file in self]
        ):
            yield [np.frombuffer(chunk, _INT_DTYPE) for chunk in chunks]


@contextmanager
def build_transform(collection: Collection) -> Iterator[BwtFiles]:
    """Build the BWT of `collection` and yield its files.

    These are anonymous temporary files in Spark's local spill directory. Only the current task
    reads them, and a task retry rebuilds them.
    """
    symbols = collection.symbols
    tmp_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    num_strings = len(collection.starts)
    width = collection.alphabet.shape[1]
    alphabet_lcp = np.append(0, _common_prefix_lengths(collection.alphabet[1:]))
    with ExitStack() as stack:
        current, scratch = (
            BwtFiles(
                *(
                    stack.enter_context(TemporaryFile(dir=tmp_dir or None))
                    for _ in range(3)
                )
            )
            for _ in range(2)
        )
        positions = np.flatnonzero(symbols == END_MARKER)
        rows = np.arange(len(positions))
        current.append(symbols[positions - 1], np.zeros_like(rows), positions)
        while len(active_rows := rows[symbols[positions - 1] != END_MARKER]):
            rows, positions, *lcp_updates = _extend_suffixes(
                current, active_rows, num_strings, alphabet_lcp, width
            )
            insert_values = symbols[positions - 1], np.zeros_like(rows), positions
            _copy_with_inserts(current, scratch, rows, insert_values, *lcp_updates)
            current, scratch = scratch, current
        yield current


def find_repeated_windows(
    bwt: BwtFiles, collection: Collection, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a boolean mask of the duplicates among the windows at byte offsets `starts`.

    Two windows that start `offset` bytes before a symbol boundary are equal if their BWT symbols
    end in the same `offset` bytes and the suffixes at the boundary share the rest of the window.
    Duplicates are therefore detected when they have the same alignment within a symbol.
    """
    alphabet_size, width = collection.alphabet.shape
    reversed_symbols = np.ascontiguousarray(collection.alphabet[:, ::-1])
    colex_order = np.argsort(reversed_symbols.view(f"S{width}").ravel())
    reversed_lcp = _common_prefix_lengths(reversed_symbols[colex_order])
    colex_ranks = np.argsort(colex_order)
    is_window_start, is_repeated = np.zeros((2, len(collection.symbols) * width), bool)
    is_window_start[starts] = True
    for preceding, lcp, positions in _runs_sharing(bwt, window - width + 1):
        for offset in range(width):
            rows = np.flatnonzero(is_window_start[positions * width - offset])
            interval_ids = np.cumsum(lcp < window - offset)[rows]
            symbol_suffix_ids = np.cumsum(reversed_lcp < offset)[
                colex_ranks[preceding[rows]]
            ]
            groups = factorize(interval_ids * (alphabet_size + 1) + symbol_suffix_ids)
            is_repeated[
                positions[rows[np.bincount(groups)[groups] > 1]] * width - offset
            ] = True
    return is_repeated[starts]


def _extend_suffixes(
    bwt: BwtFiles,
    newest: np.ndarray,
    num_strings: int,
    alphabet_lcp: np.ndarray,
    width: int,
) -> tuple[np.ndarray, ...]:
    """Extend each suffix at the row indices `newest` by its preceding symbol.

    Returns the rows and positions of the new suffixes, then the rows and values of the LCP updates.
    Uses LF mapping: the n-th occurrence of a symbol in the BWT corresponds to the n-th suffix that
    starts with it. That suffix's LCP is derived from the minimum LCP since the symbol's previous
    occurrence.
    """
    totals = np.zeros(len(alphabet_lcp), np.int64)
    prev_is_new = np.zeros(len(alphabet_lcp), bool)
    running_min = np.full(len(alphabet_lcp), _INT_MAX)
    inserts, updates, offset = [], [], 0
    for preceding, lcp, positions in bwt.buffers():
        size = len(preceding)
        keys = np.sort(preceding.astype(np.int64) << 32 | np.arange(size))
        symbols, order = keys >> 32, keys & (2**32 - 1)
        first_idx = run_starts(symbols)
        present = symbols[first_idx]
        counts = np.diff(first_idx, append=size)
        ranks = np.arange(size) + np.repeat(totals[present] - first_idx, counts)

        is_new = np.zeros(size, bool)
        is_new[newest[_range_slice(newest, offset, offset + size)] - offset] = True
        is_new = is_new[order]
        inserts.append((symbols[is_new], ranks[is_new], positions[order[is_new]] - 1))

        follows_new = np.roll(is_new, 1)
        gap_starts = np.roll(order, 1) + 1
        follows_new[first_idx], gap_starts[first_idx] = prev_is_new[present], 0
        affected = np.flatnonzero((is_new | follows_new) & (ranks > 0))
        min_lcp = _range_minima(lcp, gap_starts[affected], order[affected] + 1)
        prev_min = np.where(
            gap_starts[affected] == 0, running_min[symbols[affected]], _INT_MAX
        )
        updates.append(
            (symbols[affected], ranks[affected], np.minimum(min_lcp, prev_min) + width)
        )

        last_idx = first_idx + counts - 1
        tail_min = np.minimum.accumulate(np.append(lcp, _INT_MAX)[::-1])[::-1]
        np.minimum(running_min, tail_min[0], out=running_min)
        running_min[present], prev_is_new[present] = (
            tail_min[order[last_idx] + 1],
            is_new[last_idx],
        )
        totals[present] += counts
        offset += size

    # The first suffix in a symbol's bucket can share only part of that symbol with its predecessor.
    totals[END_MARKER] = num_strings
    present = np.flatnonzero(totals)
    boundary_lcp = np.minimum.reduceat(
        alphabet_lcp[: present[-1] + 1], present[:-1] + 1
    )
    updates.append((present[1:], np.zeros_like(boundary_lcp), boundary_lcp))
    bucket_starts = np.cumsum(totals) - totals

    def map_to_sorted_rows(
        entries: list[tuple[np.ndarray, ...]],
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols, ranks, values = map(np.concatenate, zip(*entries))
        rows = bucket_starts[symbols] + ranks
        order = np.argsort(rows)
        return rows[order], values[order]

    return *map_to_sorted_rows(inserts), *map_to_sorted_rows(updates)


def _copy_with_inserts(
    source: BwtFiles,
    target: BwtFiles,
    insert_rows: np.ndarray,
    insert_values: Sequence[np.ndarray],
    lcp_rows: np.ndarray,
    lcp_values: np.ndarray,
) -> None:
    """Copy `source` to `target`, inserting rows at `insert_rows` and updating LCP at `lcp_rows`."""
    target.rewind()
    source_offsets = insert_rows - np.arange(len(insert_rows))
    rows_read = 0
    rows_written = 0
    for columns in source.buffers():
        inserts = _range_slice(
            source_offsets, rows_read + 1, rows_read + len(columns[0]) + 1
        )
        offsets = source_offsets[inserts] - rows_read
        merged = [
            np.insert(old, offsets, new[inserts])
            for old, new in zip(columns, insert_values)
        ]
        updates = _range_slice(lcp_rows, rows_written, rows_written + len(merged[0]))
        merged[1][lcp_rows[updates] - rows_written] = lcp_values[updates]
        target.append(*merged)
        rows_read = rows_read + len(columns[0])
        rows_written = rows_written + len(merged[0])


def _runs_sharing(bwt: BwtFiles, min_lcp: int) -> Iterator[np.ndarray]:
    """Yield batches of rows whose LCP with a neighbour is at least `min_lcp`, with runs intact."""
    pending = np.zeros((3, 0), np.int64)
    for columns in bwt.buffers():
        rows = np.hstack([pending, columns])
        continues_run = rows[1] >= min_lcp
        last_run = np.flatnonzero(~continues_run)[-1]
        pending = rows[:, last_run:]
        yield rows[
            :,
            np.flatnonzero(continues_run[:last_run] | continues_run[1 : last_run + 1]),
        ]
    yield pending


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each row with the previous row."""
    return np.append(
        0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Process ranges right to left so the reduceat slices between them are empty and cost nothing.
    order = np.argsort(-starts)
    minima = np.empty(len(starts), np.int64)
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    minima[order] = np.minimum.reduceat(np.append(values, values[:1]), bounds)[::2]
    return minima


def _range_slice(sorted_values: np.ndarray, low: int, high: int) -> slice:
    return slice(*np.searchsorted(sorted_values, [low, high]))
