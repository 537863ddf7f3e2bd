"""Compute exact token counts without encoding a very long text in a single call.

A long text is split into chunks, which are distributed across tasks. Each chunk is encoded with
the start of the next one, and that overlap is encoded again on its own, as the next chunk would
see it. The two encodings are spliced at a boundary that is stable in both: tokens after it depend
only on the text that follows, and tokens before it don't depend on where the excerpt ends.

Each splice gives the exact difference in token count between the suffixes at two consecutive split
points, and these differences sum to the total. If there is no common boundary, for example inside
a very long word, the chunk is retried with a larger overlap. The end of the text is always a
common boundary.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fxspark.llm.runtime import (
    map_batches,
    checkpoint_to_storage,
    text_bytes,
    use_small_batches,
)
from fxspark.session import unique_name

# Multiplier applied to the overlap on each retry.
OVERLAP_GROWTH_FACTOR = 8
# Within this many characters of a split point, normalisation may differ from that of the full text.
CUT_MARGIN = 16
# Limits of the per-task token count cache: number of words, and word length in characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 64

_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_CHUNK_SCHEMA = "row bigint, start int, end int, excerpt string, ends_text boolean"


class Encoder(Protocol):
    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""

    def stable_boundaries(self, excerpt: str) -> dict[int, int]:
        """Map the character offset of each stable boundary to the number of tokens before it."""


class PreTokenEncoder:
    """Encoder backed by the ``tokenizers`` library.

    The library scans left to right for added tokens and pre-tokens, and encodes each independently.
    The start of a pre-token is therefore stable, unless the excerpt ends close enough to truncate
    an added token or shift the last pre-token boundaries.

    In a plain byte-level tokenizer, a space after a word always starts a pre-token, so token
    counts are cached per word.
    """

    def __init__(self, model: bytes) -> None:
        # A task gets one core, regardless of how many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._margin = max(
            [CUT_MARGIN, *(len(token.content) for token in added_tokens)]
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._words_add_up = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )
        self._remembered: dict[str, int] = {}

    def count(self, text: str) -> int:
        first, *words = _SPACE_AFTER_WORD.split(text) if self._words_add_up else [text]
        if len(self._remembered) > REMEMBERED_WORDS:
            self._remembered.clear()
        total = self._count_whole(first)
        cache = self._remembered
        for word in words:
            if (n_tokens := cache.get(word)) is None:
                n_tokens = self._count_whole(" " + word)
                if len(word) <= REMEMBERED_LENGTH:
                    cache[word] = n_tokens
            total += n_tokens
        return total

    def _count_whole(self, text: str) -> int:
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def stable_boundaries(self, excerpt: str) -> dict[int, int]:
        encoding = self._tokenizer.encode(excerpt, add_special_tokens=False)
        offsets = encoding.offsets
        max_offset = len(excerpt) - self._margin
        starts = [
            (offsets[i][0], i)
            for i, (prev_id, word_id) in enumerate(pairwise(encoding.word_ids), 1)
            if prev_id != word_id
            and self._margin <= offsets[i - 1][1] <= offsets[i][0] <= max_offset
        ]
        return dict(starts[1:-2])


class PieceEncoder:
    """Encoder backed by a SentencePiece model.

    SentencePiece has no pre-tokens. Instead, the boundary between two characters is stable if they
    are never adjacent in any vocabulary piece, because no piece can span it.
    """

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self._joinable = {pair for piece in pieces for pair in pairwise(piece)}

    def count(self, text: str) -> int:
        return len(self._model.encode(text))

    def stable_boundaries(self, excerpt: str) -> dict[int, int]:
        encoding = self._model.encode(excerpt, return_type="offset_mapping")
        offsets = encoding["offsets"]
        max_offset = len(excerpt) - CUT_MARGIN
        # With byte fallback, an unknown character is represented by its last byte token.
        token_texts = [
            excerpt[start:end] if self._model.is_byte(token_id) else piece
            for token_id, piece, (start, end) in zip(
                encoding["ids"], encoding["pieces"], offsets
            )
        ]
        adjacent_pairs = zip(token_texts, token_texts[1:], offsets[1:])
        return {
            start: i
            for i, (prev_piece, piece, (start, _)) in enumerate(adjacent_pairs, 1)
            if prev_piece
            and CUT_MARGIN <= start <= max_offset
            and (prev_piece[-1], (piece or excerpt[start])[0]) not in self._joinable
        }


ENCODERS = {".json": PreTokenEncoder, ".model": PieceEncoder}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_size: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` columns. Triggers Spark jobs.

    `tokenizer_path` is a local ``.json`` file for ``tokenizers`` or a ``.model`` file for
    SentencePiece, and its contents are broadcast. No BOS, EOS or padding tokens are added, nothing
    is truncated, and special tokens in a text get the library's default handling. Pre-tokenizers
    with lookbehind patterns are not supported.

    `chunk_size` and `overlap` are in characters and never affect the counts. Single-chunk texts
    aren't shuffled. A longer text must fit in a row, and its longest unbroken word must fit in
    memory during encoding, at about 200 bytes per token.

    Every row is counted, even with a null or duplicate id. Null texts have zero tokens, invalid
    UTF-8 bytes are treated as U+FFFD, and empty input gives empty output.
    """
    tokenizer_path = Path(tokenizer_path)
    if tokenizer_path.suffix not in ENCODERS:
        raise ValueError(f"A tokenizer file must end in one of {', '.join(ENCODERS)}.")
    if chunk_size < 1 or overlap < 1:
        raise ValueError("The chunk size and the overlap must be positive.")
    spark = docs.sparkSession
    use_small_batches(spark)
    model = spark.sparkContext.broadcast(
        (tokenizer_path.suffix, tokenizer_path.read_bytes())
    )

    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _load_encoder(model)
        for texts in batches:
            decoded = (text.decode(errors="replace") for text in texts.to_pylist())
            yield pa.array(map(encoder.count, decoded), pa.int64())

    sized = docs.drop("n_tokens").withColumn(
        "n_bytes", F.length(text_bytes()).cast("bigint")
    )
    is_short = F.col("n_bytes") <= chunk_size
    id_col = unique_name("row")
    n_tokens = F.arrow_udf(count_unchunked, "bigint")(text_bytes())
    short_docs = sized.filter(is_short).withColumn("n_tokens", n_tokens)
    # Checkpoint so that the generated row ids can't change on recomputation.
    long_docs = checkpoint_to_storage(
        sized.filter(~is_short).withColumn(id_col, F.monotonically_increasing_id())
    )
    texts = long_docs.select(F.col(id_col).alias("row"), text_bytes().alias("text"))
    counts = _count_in_chunks(texts, model, chunk_size, overlap).toDF(
        id_col, "n_tokens"
    )
    return short_docs.unionByName(long_docs.join(counts, id_col).drop(id_col))


def splice(
    encoder: Encoder, excerpt: str, split_at: int, ends_text: bool
) -> int | None:
    """Return the text's token count from the start of `excerpt` minus its count from `split_at`.

    Returns None if the overlap, ``excerpt[split_at:]``, has no boundary stable in both encodings.
    """
    if ends_text:
        return encoder.count(excerpt) - encoder.count(excerpt[split_at:])
    next_bounds = encoder.stable_boundaries(excerpt[split_at:])
    bounds = encoder.stable_boundaries(excerpt) if next_bounds else {}
    deltas = (
        bounds[split_at + pos] - count
        for pos, count in next_bounds.items()
        if split_at + pos in bounds
    )
    return next(deltas, None)


def _count_in_chunks(
    texts: DataFrame, model: Broadcast, size: int, overlap: int
) -> DataFrame:
    """Count the tokens per ``row``, retrying only the intervals that failed to splice."""

    def splice_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = _load_encoder(model)
        for columns in batches:
            chunks = zip(*(column.to_pylist() for column in columns))
            yield pa.array([splice(encoder, *chunk) for chunk in chunks], pa.int64())

    n_tokens = F.arrow_udf(splice_batches, "bigint")(
        "excerpt", F.expr("end - start"), "ends_text"
    )
    full_range = F.array(
        F.struct(F.lit(0).alias("start"), F.length("text").alias("end"))
    )
    pending = texts.withColumn("stretches", full_range)
    spliced = None
    while True:
        chunks = _cut(pending, max(size, overlap), overlap).repartition("row", "start")
        counts = checkpoint_to_storage(
            chunks.select("row", "start", "end", n_tokens.alias("tokens"))
        )
        spliced = counts if spliced is None else spliced.unionByName(counts)
        failed = counts.filter("tokens IS NULL")
        if failed.isEmpty():
            return spliced.groupBy("row").agg(F.sum("tokens"))
        intervals = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
            "stretches"
        )
        pending = texts.join(failed.groupBy("row").agg(intervals), "row")
        overlap *= OVERLAP_GROWTH_FACTOR


def _cut(pending: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split the intervals in ``stretches`` into chunks, each extended by `overlap` characters."""

    def split_batch(*columns: pa.Array) -> Sequence[Sequence]:
        chunks = []
        for row_id, data, intervals in zip(*(column.to_pylist() for column in columns)):
            text = data.decode(errors="replace")
            for interval_start, interval_end in _merge_intervals(intervals):
                for start in range(interval_start, min(interval_end, len(text)), size):
                    end = min(start + size, interval_end, len(text))
                    excerpt = text[start : end + overlap]
                    chunks.append(
                        (row_id, start, end, excerpt, end + overlap >= len(text))
                    )
        return list(zip(*chunks)) or [()] * 5

    return map_batches(pending, split_batch, _CHUNK_SCHEMA)


def _merge_intervals(intervals: Sequence[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge adjacent intervals so that the chunk size can grow with the overlap."""
    merged: list[tuple[int, int]] = []
    for interval in intervals:
        is_adjacent = merged and merged[-1][1] == interval["start"]
        merged.append(
            (merged.pop()[0] if is_adjacent else interval["start"], interval["end"])
        )
    return merged


def _load_encoder(model: Broadcast) -> Encoder:
    suffix, content = model.value
    return ENCODERS[suffix](content)
