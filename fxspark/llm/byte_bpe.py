"""Byte-level byte-pair encoding (BPE) and decoding, for rank files in tiktoken's format.

Encoding repeatedly merges the lowest-ranked pair of adjacent parts, leftmost first on ties, until
no pair has a rank. A segment tree over the byte positions of a piece stores that pair at its root,
and each merge updates three leaves, so a piece of n bytes takes O(n log n) time instead of O(n^2).
Trees of similar-length pieces are stored as rows of one array and updated as a vectorized batch.
Pieces with too few others of similar length, such as long unbroken blobs, are merged individually.
"""

import base64
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.runtime import release_memory, text_bytes, use_small_batches

# Pre-tokenization pattern that the 50,000-token byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken doesn't classify as either.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_CLASS = "[%s]" % regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS
)

NO_PART = -1
NO_RANK = 2**31 - 1
# Each task clears its cache of encoded pieces once it exceeds this many entries.
PIECE_CACHE_SIZE = 300_000
# Minimum batch size: one vectorized merge step costs about this many single-tree steps.
MIN_TREES_TOGETHER = 12


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their ranks, which also serve as token ids.

    `pair_keys` holds the sorted token pairs that merge into a token, and `pair_ranks` their ranks.
    """

    ranks: dict[bytes, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from `ranks`, which must contain all 256 single-byte tokens."""
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, NO_RANK)]
        ).T.copy()
        return cls(
            ranks,
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            keys,
            pair_ranks,
        )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of ids. Pairs containing `NO_PART` get `NO_RANK`."""
        keys = left << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_RANK
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each text, adding or replacing the ``token_ids`` column without a shuffle.

    Each match of `pattern` is encoded separately, with no special tokens. Rows are encoded
    independently, regardless of id. Null text yields no tokens, invalid UTF-8 is replaced with
    U+FFFD, and empty input yields empty output. The entire vocabulary is broadcast.

    Letters and digits follow Unicode 16, as in tiktoken. Texts are encoded whole regardless of
    length, and each must fit in task memory at about 60 bytes per input byte.
    """
    use_small_batches(docs.sparkSession)
    # Broadcasts pickle classes by name, which would require the package on the executors.
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = Vocabulary(**broadcast_vocab.value)
        cache = {}
        for texts in batches:
            pretokenized = _pretokenize(pattern, texts)
            if len(cache) > PIECE_CACHE_SIZE:
                cache.clear()
            misses = list(set(chain.from_iterable(pretokenized)).difference(cache))
            cache.update(
                zip(misses, encode_pieces([piece.encode() for piece in misses], vocab))
            )
            packed = [
                b"".join(map(cache.__getitem__, pieces)) for pieces in pretokenized
            ]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = np.frombuffer(b"".join(packed), np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        cache.clear()
        release_memory()

    return docs.withColumn("token_ids", F.arrow_udf(encode, "array<int>")(text_bytes()))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    The output is binary because a slice of token ids may end mid-character. A null list, or one
    containing a null or unknown id, decodes to null.
    """
    use_small_batches(df.sparkSession)
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    lookup = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(lookup)

    def decode(id_lists: pa.Array) -> pa.Array:
        unk_id = len(broadcast_lookup.value) - 1
        ids = id_lists.values.fill_null(unk_id).to_numpy()
        tokens = broadcast_lookup.value.take(
            np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_null(), None, decoded)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Encode each piece as packed int32 ids. Pieces already in the vocabulary skip merging."""
    ranks = vocabulary.ranks
    packed = {
        piece: np.int32(ranks[piece]).tobytes() for piece in pieces if piece in ranks
    }
    to_merge = sorted((piece for piece in pieces if piece not in ranks), key=len)
    for depth, batch in groupby(
        to_merge, lambda piece: max(len(piece) - 1, 1).bit_length()
    ):
        batch = list(batch)
        if len(batch) < MIN_TREES_TOGETHER:
            packed.update(
                (piece, _merge_single_piece(piece, 1 << depth, ranks))
                for piece in batch
            )
            continue
        parts = _merge_piece_batch(batch, 1 << depth, vocabulary)
        mask = parts != NO_PART
        ids, ends = (
            parts[mask].astype(np.int32).tobytes(),
            (mask.sum(axis=1).cumsum() * 4).tolist(),
        )
        packed.update(
            zip(batch, (ids[start:end] for start, end in zip([0, *ends], ends)))
        )
    return [packed[piece] for piece in pieces]


def _merge_single_piece(piece: bytes, width: int, ranks: dict[bytes, int]) -> bytes:
    """Encode one piece of at most `width` bytes as packed token ids.

    Uses the same segment tree layout as `_merge_piece_batch`.
    """
    size = len(piece)
    next_pos = array("q", range(1, size + 2))
    prev_pos = array("q", range(-1, size))
    tree = array("q", [NO_RANK * width]) * (2 * width)

    def set_rank(pos: int, rank: int) -> None:
        node, min_key = width + pos, rank * width + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    def update_pair_rank(pos: int) -> None:
        end = next_pos[next_pos[pos]]
        set_rank(pos, ranks.get(piece[pos:end], NO_RANK) if end <= size else NO_RANK)

    for pos in range(size - 1):
        update_pair_rank(pos)
    while tree[1] < NO_RANK * width:
        pos = tree[1] % width
        right_pos = next_pos[pos]
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        set_rank(right_pos, NO_RANK)
        update_pair_rank(pos)
        if pos:
            update_pair_rank(prev_pos[pos])

    ids, pos = array("i"), 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids.tobytes()


def _merge_piece_batch(
    pieces: list[bytes], width: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE merges to a batch of pieces, each at most `width` bytes long.

    Returns one row per piece, with each token id at the position of the token's first byte.

    Each piece has a row of 2 * `width` entries in every array. In the segment tree, node 1 is the
    root, node i has children 2i and 2i + 1, and each node stores rank * `width` + position. In the
    other arrays, index `width` is a sentinel that never merges and terminates the linked list at
    both ends.
    """
    num_pieces = len(pieces)
    positions = np.arange(2 * width)
    parts = np.full((num_pieces, 2 * width), NO_PART)
    has_byte = positions < np.array([len(piece) for piece in pieces])[:, None]
    parts[has_byte] = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    next_pos = np.tile(positions + 1, num_pieces)
    prev_pos = np.tile(positions - 1, num_pieces)
    prev_pos[:: 2 * width] = width

    tree = np.full((num_pieces, 2 * width), NO_RANK * width)
    rows, pair_starts = np.nonzero(has_byte[:, 1:])
    ranks = vocabulary.rank_of(parts[rows, pair_starts], parts[rows, pair_starts + 1])
    tree[rows, width + pair_starts] = ranks * width + pair_starts
    level_size = width
    while level_size > 1:
        children = tree[:, level_size : 2 * level_size]
        tree[:, level_size // 2 : level_size] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
        level_size //= 2

    tree = tree.ravel()
    parts = parts.ravel()
    rows = np.arange(num_pieces) * 2 * width
    while len(rows := rows[tree[rows + 1] < NO_RANK * width]):
        rank, pos = np.divmod(tree[rows + 1], width)
        predecessor = prev_pos[rows + pos]
        right_pos = next_pos[rows + pos]
        successor = next_pos[rows + right_pos]
        parts[rows + pos], parts[rows + right_pos] = rank, NO_PART
        next_pos[rows + pos], prev_pos[rows + successor] = successor, pos

        # The last position never starts a pair, so use it as a dummy for a missing predecessor.
        updated_pos = np.stack([np.minimum(predecessor, width - 1), pos, right_pos])
        ranks = np.full(updated_pos.shape, NO_RANK)
        ranks[0] = vocabulary.rank_of(parts[rows + predecessor], rank)
        ranks[1] = vocabulary.rank_of(rank, parts[rows + successor])
        nodes = updated_pos + width
        tree[rows + nodes] = ranks * width + updated_pos
        for _ in range(width.bit_length() - 1):
            child = rows + nodes
            nodes >>= 1
            tree[rows + nodes] = np.minimum(tree[child], tree[child ^ 1])
    return parts.reshape(num_pieces, -1)


def _pretokenize(pattern: str, texts: pa.Array) -> list[list[str]]:
    """Split each text into pieces, treating `NEWER_CODE_POINTS` as non-alphanumeric symbols."""
    splitter = regex.compile(pattern)

    def split_text(text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return splitter.findall(text)
        masked = regex.sub(_NEWER_CHAR_CLASS, "\ufffd", text)
        return [
            text[match.start() : match.end()] for match in splitter.finditer(masked)
        ]

    needs_masking = pc.match_substring_regex(
        texts.cast(pa.large_binary()).view(pa.large_string()), _NEWER_CHAR_CLASS
    )
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    return list(map(split_text, decoded, needs_masking.to_pylist()))
