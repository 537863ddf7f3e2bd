"""Per-document text statistics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.runtime import text_bytes, use_small_batches
from fxspark.llm.words import byte_class, factorize, split_words, window_starts
from fxspark.session import unique_name

# Characters are counted by their leading UTF-8 byte.
CHARACTER_CLASSES = {
    "word_chars": r"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"[A-Za-z\xC0-\xFF]",
    "n_capitals": r"[A-Z]",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!?]",
}
WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_stutters",
    "n_repeat_words",
)
LINE_COUNTS = ("n_lines", "n_dup_lines", "n_closed_lines")
STATISTICS = (*WORD_COUNTS, *CHARACTER_CLASSES, *LINE_COUNTS)

_CHARACTER_CLASS_MASKS = np.array(
    [byte_class(pattern) for pattern in CHARACTER_CLASSES.values()], np.int64
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Append the `STATISTICS` of each row's ``text``, replacing columns of the same names.

    Words are separated by ASCII whitespace. Besides the `CHARACTER_CLASSES`, the counts include:

    - ``n_short_words``: words of at most three bytes, a proxy for function words in prose.
    - ``n_stutters``: words identical to the preceding word.
    - ``n_repeat_words``: words in any trigram that occurs more than once in the text.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line and
      ``n_closed_lines`` end in terminal punctuation or a quote.

    Rows are processed independently. All counts are zero for a null or empty text.
    """
    use_small_batches(docs.sparkSession)
    stats_udf = F.arrow_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
    stats_col = unique_name("counts")
    return (
        docs.withColumn(stats_col, stats_udf(text_bytes()))
        .withColumns({name: F.col(stats_col)[name] for name in STATISTICS})
        .drop(stats_col)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    text_list = texts.to_pylist()
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in text_list
    ]
    char_counts = _CHARACTER_CLASS_MASKS @ np.reshape(histograms, (-1, 256)).T
    line_counts = np.reshape(
        [_line_counts(text) for text in text_list], (-1, len(LINE_COUNTS))
    ).T
    columns = [
        pa.array(column, pa.int64())
        for column in (*_word_counts(texts), *char_counts, *line_counts)
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_punctuated = sum(line.rstrip()[-1] in b".!?\"'" for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_punctuated


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    words, bounds = split_words(texts)
    word_ids, n_words = factorize(words), len(words)
    text_indices, _ = window_starts(bounds, 1)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(texts))

    # Factorizing (text, word), then (that id, next word) and so on gives collision-free n-gram ids.
    unigram_ids = factorize(text_indices.astype(np.int64) * n_words + word_ids)
    is_first_occurrence = np.diff(np.maximum.accumulate(unigram_ids), prepend=-1) > 0
    _, starts = window_starts(bounds, 3)
    bigram_ids = factorize(unigram_ids[starts] * n_words + word_ids[starts + 1])
    trigram_ids = factorize(bigram_ids * n_words + word_ids[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(n_words, bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return [
        np.diff(bounds),
        count_per_text(is_first_occurrence),
        count_per_text(pc.binary_length(words).to_numpy() <= 3),
        count_per_text(np.diff(unigram_ids, prepend=-1) == 0),
        count_per_text(is_repeated),
    ]
