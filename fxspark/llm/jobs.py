"""Jobs that run the operators on a directory of tables. Most report one row per document.

Large outputs such as texts and token ids are reported as SHA-256 digests, so that runs can be
compared cheaply. Call the operators directly for the full outputs. Multi-step jobs delete their
intermediate checkpoints and keep only the result in shared storage.
"""

import os
from collections.abc import Callable, Iterator
from functools import wraps
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts
from fxspark.llm.chat_format import (
    audit_chats,
    format_chats,
    find_single_part_conversations,
    turns_to_events,
    turn_part,
)
from fxspark.llm.collocations import mine_collocations, top_collocations
from fxspark.llm.decontamination import find_benchmark_overlap
from fxspark.llm.jaccard_join import near_duplicate_components
from fxspark.llm.license_scan import scan_licenses
from fxspark.llm.prefix_trie import Trie, build_prefix_trie
from fxspark.llm.quality_classifier import fit_quality_model
from fxspark.llm.quality_rules import judge_by_rules
from fxspark.llm.runtime import Groups, map_groups, checkpoint_to_storage
from fxspark.llm.sharding import assign_shards
from fxspark.llm.statistics import with_statistics
from fxspark.llm.substring_dedup import remove_repeated_passages
from fxspark.llm.suffix_dedup import remove_repeated_bytes
from fxspark.llm.token_counts import count_tokens
from fxspark.session import temporary_steps

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap `job` to checkpoint its result to shared storage and delete intermediate checkpoints."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with temporary_steps() as keep:
            return keep(checkpoint_to_storage(job(*args, **kwargs)))

    return wrapper


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(_tokenizer_file(tokenizer_dir, RANK_FILE))


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


@leaves_only_its_result
def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected by a weighted vote of the quality rules."""
    return judge_by_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        F.array_join("objections", ",").alias("objections"),
    )


@leaves_only_its_result
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the labels outside the holdout set."""
    features = checkpoint_to_storage(
        with_statistics(_read_documents(spark, data_dir)).drop("text")
    )
    model = fit_quality_model(features, training_labels(spark, data_dir))
    return model.score(features).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all conversations with a loss mask, and audit what can be parsed back."""
    events = turns_to_events(read_table(spark, data_dir, "conversations"))
    return audit_chats(
        format_chats(events, part=turn_part()),
        find_single_part_conversations(events, turn_part()),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity on four-word shingles."""
    return near_duplicate_components(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


@leaves_only_its_result
def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal size, co-locating identical texts.

    ``law`` is the metric on which the shards are guaranteed to be balanced. Adding a shard to a
    bin-packed layout requires repacking, so ``grown_shard`` is null.
    """
    return assign_shards(_read_documents(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


@leaves_only_its_result
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram shared with a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(
        _read_documents(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


@leaves_only_its_result
def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence of each."""
    # Single spaces are already normalized, and skipping them avoids most replacements.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = F.trim(F.regexp_replace("kept_text", whitespace_pattern, " "))
    return remove_repeated_passages(_read_documents(spark, data_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


@leaves_only_its_result
def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of any 400-byte substring that appears more than once.

    In ``kept_text``, partially removed UTF-8 characters are replaced with U+FFFD.
    """
    return remove_repeated_bytes(_read_documents(spark, data_dir), window=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("kept_text"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as byte-level tokens, and decode them again."""
    vocabulary = default_vocabulary(tokenizer_dir)
    encoded = encode_texts(_read_documents(spark, data_dir), vocabulary).drop("text")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@leaves_only_its_result
def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count tokens per document, and flag documents that exceed the context length `limit`."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, TOKENIZER_FILE)
    return count_tokens(_read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


@leaves_only_its_result
def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix and the savings from sharing it."""
    return trie_report(build_prefix_trie(read_table(spark, data_dir, "conversations")))


def trie_report(trie: Trie) -> DataFrame:
    """Return one row per trie node. ``saved_tokens`` counts each byte as one token.

    ``ends_sha256`` hashes the ascending, comma-separated ids of the conversations that end at the
    node. Partial digests can't be merged, so each node's ids are streamed through a single task.
    """

    def hash_conv_ids(groups: Groups) -> Iterator[tuple[bytes, str]]:
        for group in groups:
            digest, separator = sha256(), b""
            for node_id, conv_id in group:
                digest.update(b"%s%d" % (separator, conv_id))
                separator = b","
            yield node_id, digest.hexdigest()

    conv_ends = trie.ends.select("node_id", "conv_id")
    digests = map_groups(
        conv_ends, "node_id", ["conv_id"], hash_conv_ids, "node_id binary, ends string"
    )
    return trie.nodes.join(digests, "node_id", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


@leaves_only_its_result
def leading_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return each language's top collocations of two to four words, ranked by association score."""
    phrases = mine_collocations(
        read_table(spark, data_dir, "documents"), min_count=30, max_words=4
    )
    return top_collocations(phrases, per_language).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
