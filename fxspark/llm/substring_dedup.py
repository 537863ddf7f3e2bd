"""Removing repeated passages of words with sharded Aho-Corasick automata.

Text is spread over shards by its anchors (see `recurrence`). Each shard confirms the phrases that
recur in it and compiles them into an automaton. Then all of its text streams through that
automaton, every copy included, and the automaton alone locates what is removed. So a stretch of
text meets only the automaton that can hold its phrases, and none if its anchor occurs nowhere else.
"""

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.recurrence import WORDS, Shard, remove_repeats
from fxspark.llm.words import gram_hashes, factorize, split_words, window_starts
from fxspark.session import unique_name

# An automaton reads one letter per word. The code points from here on include no surrogates.
FIRST_LETTER = 0x10000
# A state's transitions are searched one by one, so small automata are much faster.
EXCERPTS_PER_AUTOMATON = 64


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, crowd: int = 1000
) -> DataFrame:
    """Remove the words under any `window` consecutive words that also start earlier. Runs jobs.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. All
    windows are judged on the input. Words lie between ASCII white space and are compared
    exactly. An automaton takes the phrases of about `crowd` excerpts at most.

    Adds these columns, replacing any of the same names and passing all others through:

    - ``n_words`` and ``n_removed``: the words before the cut, and those cut.
    - ``removed_spans``: the maximal removed runs, in words from 0, with exclusive ends.
    - ``kept_text``: the text without these words and the white space that follows each.

    A null text is empty. Texts shorter than the window stay whole. Rows without an id are left
    out, of rows with one id the greatest text counts, and an empty table stays empty. A text of
    any length is handled whole, and must fit a task at about 60 bytes per byte.
    """
    return remove_repeats(
        docs,
        _output_columns,
        partial(_flag_later_occurrences, window),
        WORDS,
        window,
        gram=max(1, window * 2 // 5),
        shard_size=EXCERPTS_PER_AUTOMATON,
        crowd=crowd,
    )


def dedupe_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """`docs` with the same columns, after `remove_repeated_passages` has had its effect.

    Texts without a repeat stay exactly as they are, null ones too. The others are replaced, along
    with ``n_chars`` if there is such a column. Documents that lose all their words are dropped.
    """
    row = unique_name("row")
    rest = F.struct("*").alias(row)
    cut = remove_repeated_passages(docs.select("doc_id", "text", rest), window)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}

    def column(name: str) -> Column:
        before = F.col(row)[name]
        if name not in changed:
            return before.alias(name)
        after = changed[name].cast(docs.schema[name].dataType)
        return F.when(F.col("n_removed") > 0, after).otherwise(before).alias(name)

    return cut.filter("n_removed = 0 OR n_removed < n_words").select(
        *map(column, docs.columns)
    )


def _output_columns(cut: Column) -> dict[str, Column]:
    return {
        "n_words": cut["n_units"],
        "n_removed": cut["n_removed"],
        "removed_spans": cut["spans"],
        "kept_text": cut["kept"].cast("string"),
    }


def _flag_later_occurrences(window: int, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window of `shard` has a phrase that also stands earlier."""
    words, bounds = split_words(shard.texts)
    letters = factorize(words) + FIRST_LETTER
    stream = letters.astype("<u4").tobytes().decode("utf-32-le")
    _, starts = window_starts(bounds, window)

    phrases = gram_hashes(letters, window)[starts]
    _, first, counts = np.unique(phrases, return_index=True, return_counts=True)
    repeated = np.zeros(len(letters), bool)
    if automaton := _compile(stream, starts[first[counts > 1]], window):
        matches = np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64)
        found = matches[::2] - window + 1
        earliest = matches[1::2]
        repeated[found[found > earliest]] = True
    return repeated[starts], bounds


def _compile(stream: str, starts: np.ndarray, window: int) -> ahocorasick.Automaton:
    """An automaton of the distinct phrases at `starts` that reports each with that start."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for start in starts.tolist():
        automaton.add_word(stream[start : start + window], start)
    automaton.make_automaton()
    return automaton
