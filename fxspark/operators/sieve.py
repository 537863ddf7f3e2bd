"""Bloom filters that prune a large table's non-matching rows before a join's shuffle.

Spark shuffles both sides in full when there are too many join keys to broadcast. A Bloom filter of
the keys has a bounded size, so it can always be broadcast. It has no false negatives, but an exact
join must follow to remove false positives. Excess keys only increase the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets one bit in every word of its block. The bitset is at most 16 MB, with a false
# positive rate of about 1% at 12 million keys and 7% at 24 million.
BLOOM_BLOCKS = 2**19
_BLOOM_WORD_COLUMNS = ("sieve_a", "sieve_b", "sieve_c", "sieve_d")


def filter_bloom_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that match `keys` in the `on` columns, plus any false positives.

    Matching is null-safe. Rows with the same key are kept or dropped together, and `df` is not
    shuffled.
    """
    return _probe_bloom_filter(df, keys, on, "left_semi")


def exclude_bloom_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows that `filter_bloom_matches` drops, none of which match `keys`."""
    return _probe_bloom_filter(df, keys, on, "left_anti")


def bloom_semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join, shuffling only the rows of `df` that pass a Bloom filter. Scans `keys` twice."""
    return (
        filter_bloom_matches(df, keys, on)
        .join(keys, list(on), "left_semi")
        .select(df.columns)
    )


def bloom_left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join, skipping the shuffle for most unmatched `left` rows. Scans both sides twice."""
    joined = filter_bloom_matches(left, right, on).join(right, list(on), "left")
    return joined.unionByName(
        exclude_bloom_matches(left, right, on), allowMissingColumns=True
    )


def _probe_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # Cast to common types, because equal numbers of different widths hash differently.
    common_schema = df.select(*on).union(keys.select(*on)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    block = F.shiftrightunsigned(key_hash, 32) % BLOOM_BLOCKS
    masks = {
        word: _bit_mask(key_hash, index)
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    bloom_filter = keys.groupBy(block.alias("sieve_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    bit_checks = [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    return df.join(
        F.broadcast(bloom_filter), [block == F.col("sieve_block"), *bit_checks], how
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = F.shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
