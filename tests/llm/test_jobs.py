"""Test the jobs on the sample tables against brute-force results and held-out labels."""

import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from fxspark.llm import jobs
from fxspark.llm.words import PLAIN_WORD_PATTERN
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id
from tests.llm.test_byte_bpe import make_reference_encoding
from tests.llm.test_chat_format import reference_audit
from tests.llm.test_token_counts import library_count


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(autouse=True)
def only_the_result_is_left(steps_left):
    yield
    assert len(steps_left()) <= 1


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def labels(sample_dir):
    return dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))


def test_rule_verdicts_match_labels(spark, sample_dir, labels):
    actual = collect_by_id(
        jobs.quality_rule_verdicts(spark, sample_dir), "base_failed", "kept"
    )
    label_matches = [
        actual[n][1] == quality for n, quality in labels.items() if not actual[n][0]
    ]
    assert np.mean(label_matches) > 0.99


def test_quality_predictions_match_held_out_labels(spark, sample_dir, labels):
    actual = collect_by_id(
        jobs.quality_scores(spark, sample_dir), "held_out", "predicted"
    )
    assert (
        np.mean(
            [actual[n][1] == quality for n, quality in labels.items() if actual[n][0]]
        )
        > 0.97
    )


def test_formatted_chats(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    actual = {
        row[0]: row[1:5] for row in jobs.formatted_chats(spark, sample_dir).collect()
    }
    assert actual == {
        n: reference_audit(turns)
        for n, turns in brute_force.group_ordered_turns(rows).items()
    }


def test_near_duplicate_groups(spark, sample_dir, texts):
    actual = collect_by_id(
        jobs.near_duplicate_groups(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force.find_jaccard_components(texts, 4, 85)


def test_base_licenses(spark, sample_dir, texts):
    def summarize_license_matches(text):
        words = brute_force.split_words(text, PLAIN_WORD_PATTERN, lower=True)
        pattern = re.compile(
            "(under the mit license|apache license version 2|cc by nc) "
        )
        positions = [
            n
            for n in range(len(words))
            if pattern.match(" ".join(words[n : n + 4]) + " ")
        ]
        return (
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )

    report_df = jobs.license_report(spark, sample_dir)
    actual = collect_by_id(report_df, "n_words", "n_base", "first_word", "last_word")
    assert actual == {
        doc_id: summarize_license_matches(text) for doc_id, text in texts.items()
    }


def test_benchmark_overlap(spark, sample_dir, texts):
    hits = brute_force.find_benchmark_hits(
        texts, read_table_rows(sample_dir, "benchmark", "item_id", "text"), 10
    )
    actual = collect_by_id(
        jobs.benchmark_overlap(spark, sample_dir), "n_words", "n_hit", "items_sha256"
    )
    assert actual == {
        n: (n_words, len(doc_hits), digest(",".join(item_ids)))
        for n, (n_words, doc_hits, item_ids) in hits.items()
    }


def test_repeated_passages(spark, sample_dir, texts):
    actual = collect_by_id(
        jobs.repeated_passage_report(spark, sample_dir),
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    expected = brute_force.remove_duplicate_passages(texts, 20)
    assert actual == {
        n: (*counts, digest(deduped_text))
        for n, (*counts, deduped_text) in expected.items()
    }


def test_repeated_bytes(spark, sample_dir, texts):
    report_df = jobs.repeated_byte_report(spark, sample_dir)
    actual = collect_by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
    expected = brute_force.remove_duplicate_bytes(texts, 400)
    assert actual == {
        n: (*counts, digest(deduped_bytes))
        for n, (*counts, deduped_bytes) in expected.items()
    }


def test_token_round_trip(spark, sample_dir, texts):
    encode = make_reference_encoding(jobs.default_vocabulary()).encode_ordinary
    actual = collect_by_id(
        jobs.token_round_trip(spark, sample_dir), "ids_sha256", "decoded_sha256"
    )
    for doc_id, text in texts.items():
        assert actual[doc_id] == (
            digest(" ".join(map(str, encode(text or "")))),
            digest(text or ""),
        )


def test_token_counts(spark, sample_dir, texts):
    count_reference_tokens = library_count(jobs.TOKENIZER_FILE)
    actual = collect_by_id(
        jobs.token_count_report(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    )
    token_counts = {n: count_reference_tokens(text) for n, text in texts.items()}
    assert actual == {
        n: (len(text.encode()), token_counts[n], token_counts[n] > 512)
        for n, text in texts.items()
    }


def test_shared_prefixes(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    actual = sorted(map(tuple, jobs.shared_prefixes(spark, sample_dir).collect()))
    assert actual == brute_force.build_trie_nodes(brute_force.group_ordered_turns(rows))


def test_leading_collocations(spark, sample_dir):
    expected = brute_force.find_collocations(
        read_table_rows(sample_dir, "documents", "lang", "text"), 30
    )
    actual = sorted(map(tuple, jobs.leading_collocations(spark, sample_dir).collect()))
    assert actual == [row for row in expected if row[1] <= 2000] != []
