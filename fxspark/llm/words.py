"""Vectorized word splitting and hashing over batches of texts, for use inside tasks.

A batch is represented as one flat array of bytes or words. `bounds` holds the start offset of
each text, followed by the total length.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of anything but ASCII whitespace, or a run of letters, digits and non-ASCII.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def byte_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table of which of the 256 byte values match `pattern`."""
    return np.array(
        [re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)]
    )


_WORD_BYTE_MASKS = {
    pattern: byte_class(pattern)
    for pattern in (SPACED_WORD_PATTERN, PLAIN_WORD_PATTERN)
}


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the text bounds."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(
    texts: pa.Array, pattern: str = SPACED_WORD_PATTERN, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all `texts` and the text bounds. `lower` lowercases A-Z first."""
    data, bounds = flat_bytes(texts)
    if lower:
        data = _ASCII_LOWER.take(data)
    in_word = _WORD_BYTE_MASKS[pattern].take(data)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[bounds] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), bounds)


def word_offsets(text: bytes) -> np.ndarray:
    """Return the start offset of each whitespace-delimited word, followed by the text's length."""
    in_word = _WORD_BYTE_MASKS[SPACED_WORD_PATTERN].take(np.frombuffer(text, np.uint8))
    return np.append(np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode `values` as 0-based integer ids, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    encoded = pc.dictionary_encode(words)
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a position-independent 64-bit rolling hash of every `width` consecutive `values`."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        _powers(_BASE, len(values)) * values.astype(np.uint64, copy=False), out=sums[1:]
    )
    hashes = sums[width:] - sums[:count]
    hashes *= _powers(_INVERSE_BASE, count)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_BASE)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of size `width`."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & index_mask).view(np.int64)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and flat offset of each window of size `width` within a single text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    skipped = bounds[:-1] - (np.cumsum(counts) - counts)
    starts = np.repeat(skipped, counts)
    starts += np.arange(len(starts))
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts), starts


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
