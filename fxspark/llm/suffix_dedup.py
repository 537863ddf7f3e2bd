"""Removing repeated byte strings with Burrows-Wheeler transforms of collections.

Each shard of excerpts (see `recurrence`) is a collection of strings, copies included. All its
suffixes are sorted by column-wise construction (see `collection_bwt`), and the transform and its
common prefixes alone decide what is a repeat.

Every round rewrites the whole transform, so the work grows with the square of a string's symbols.
A symbol is therefore several bytes. Excerpts are padded so that their anchors begin a symbol, which
makes equal windows fall into equal symbols. Prefixes are still measured, and cut, in bytes.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.collection_bwt import (
    Collection,
    build_transform,
    find_repeated_windows,
)
from fxspark.llm.recurrence import BYTES, Shard, remove_repeats
from fxspark.llm.words import flat_bytes, window_starts

STRINGS_PER_COLLECTION = 2048


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, crowd: int = 1024, symbol_bytes: int = 32
) -> DataFrame:
    """Remove the bytes under any `window` bytes that also start anywhere else. Runs jobs.

    Texts count as UTF-8. All occurrences go, also the first and those that overlap each other.
    Matches never cross documents, and all are judged on the input. `crowd` bounds the excerpts
    that one anchor may add to a collection. Neither it nor `symbol_bytes` changes the result.

    Adds these columns, replacing any of the same names and passing all others through:

    - ``n_bytes`` and ``n_removed``: the bytes before the cut, and those cut.
    - ``removed_spans``: the maximal removed runs, in bytes from 0, with exclusive ends.
    - ``kept_bytes``: the rest. It is binary, since a cut may fall inside a character.

    A null text is empty. Texts shorter than the window stay whole. Rows without an id are left
    out, of rows with one id the greatest text counts, and an empty table stays empty. A text of
    any length is handled whole, and must fit a task at about 60 bytes per byte.
    """
    if symbol_bytes < 1:
        raise ValueError("A symbol needs at least one byte.")
    return remove_repeats(
        docs,
        _output_columns,
        partial(_flag_repeated_windows, window, min(symbol_bytes, window)),
        BYTES,
        window,
        gram=max(1, window // 6),
        shard_size=STRINGS_PER_COLLECTION,
        crowd=crowd,
    )


def _output_columns(cut: Column) -> dict[str, Column]:
    return {
        "n_bytes": cut["n_units"],
        "n_removed": cut["n_removed"],
        "removed_spans": cut["spans"],
        "n_spans": F.size(cut["spans"]).cast("bigint"),
        "kept_bytes": cut["kept"],
    }


def _flag_repeated_windows(
    window: int, width: int, shard: Shard
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window of `shard` also starts anywhere else in it."""
    indents, (_, bounds) = -shard.leads % width, flat_bytes(shard.texts)
    texts = shard.texts.to_pylist()
    strings = [bytes(indent) + text for indent, text in zip(indents.tolist(), texts)]
    collection = Collection.of(strings, width)
    owners, starts = window_starts(bounds, window)
    starts += (collection.starts * width + indents - bounds[:-1])[owners]
    with build_transform(collection) as transform:
        return find_repeated_windows(transform, collection, starts, window), bounds
