from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxspark.llm import collection_bwt, recurrence, substring_dedup
from fxspark.llm.collection_bwt import (
    Collection,
    build_transform,
    find_repeated_windows,
)
from fxspark.llm.substring_dedup import dedupe_passages, remove_repeated_passages
from fxspark.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    make_overlapping_texts,
    generate_prose,
    make_dirty_docs_df,
)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_removes_repeated_passages_after_first_occurrence(spark, crowd):
    texts = make_overlapping_texts()
    result_df = remove_repeated_passages(make_dirty_docs_df(spark, texts), crowd=crowd)
    rows_by_id = collect_by_id(result_df, "n_words", "n_removed", "kept_text")
    actual = {
        doc_id: (n_words, n_removed, " ".join(brute_force.split_words(kept_text)))
        for doc_id, (n_words, n_removed, kept_text) in rows_by_id.items()
    }
    assert actual == brute_force.remove_duplicate_passages(texts, 20)
    assert "anchor" in result_df.columns


@pytest.mark.parametrize("crowd", [4096, 3])
def test_removes_repeated_bytes(spark, crowd):
    texts = make_overlapping_texts()
    result_df = remove_repeated_bytes(make_dirty_docs_df(spark, texts), crowd=crowd)
    actual = collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_bytes")
    assert actual == brute_force.remove_duplicate_bytes(texts, 400)


def test_dedup_preserves_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c d", 7),
        (2, "x\n\ny  a b\tc z", 13),
        (3, "a b c", 5),
        (4, None, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    deduped_df = dedupe_passages(docs_df, window=3)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_by_id(deduped_df, "text", "n_chars") == {
        1: ("a b c d", 7),
        2: ("x\n\ny  z", 7),
        4: (None, None),
    }


def test_skewed_anchor_groups_are_split_to_size_limit(spark):
    passage = generate_prose(1, 12)
    passages = [
        (
            n,
            0,
            None,
            f"{generate_prose(n, 19)} {passage} {generate_prose(-n, 19)}".encode().split(),
        )
        for n in range(2, 60)
    ]
    rows = list(zip(*recurrence._build_excerpts(recurrence.WORDS, 20, 4, passages)))
    excerpts_df = spark.createDataFrame(rows, recurrence.EXCERPT_SCHEMA)

    def get_max_group_size(df):
        return df.groupBy("anchor").count().agg({"count": "max"}).first()[0]

    assert get_max_group_size(excerpts_df) > 5
    assert (
        get_max_group_size(
            recurrence._split_skewed_groups(
                excerpts_df, recurrence.WORDS, 20, 4, crowd=5
            )
        )
        <= 5
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(make_docs_df(spark, {})).collect() == []


def test_skewed_duplicates_split_into_subgroups_that_each_include_first_occurrence(
    spark,
):
    passages = [
        (n, 0, None, generate_prose(1, 20).encode().split()) for n in range(600)
    ]
    rows = list(zip(*recurrence._build_excerpts(recurrence.WORDS, 20, 4, passages)))
    excerpts_df = spark.createDataFrame(rows, recurrence.EXCERPT_SCHEMA)
    split_df = recurrence._split_skewed_groups(
        excerpts_df, recurrence.WORDS, 20, 4, crowd=50
    )
    subgroups = (
        split_df.groupBy("anchor").agg({"doc_id": "min", "text": "count"}).collect()
    )
    assert len(subgroups) == 12
    assert all(
        subgroup["min(doc_id)"] == 0 and subgroup["count(text)"] <= 100
        for subgroup in subgroups
    )


def test_removes_nothing_when_automaton_and_bwt_are_stubbed(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_compile", lambda *_: None)
    monkeypatch.setattr(collection_bwt, "_runs_sharing", lambda *_: ())
    duplicates_df = make_docs_df(
        spark,
        {1: generate_prose(1, 150), 2: generate_prose(1, 150), 3: "again and " * 500},
    )
    for remove in (remove_repeated_passages, remove_repeated_bytes):
        assert collect_by_id(remove(duplicates_df), "n_removed") == {
            1: (0,),
            2: (0,),
            3: (0,),
        }


STRINGS = st.lists(
    st.lists(st.integers(0, 2), max_size=14).map(bytes), min_size=1, max_size=8
)


@settings(deadline=None, max_examples=200)
@given(STRINGS, st.integers(1, 3), st.sampled_from([1, 5, 1000]))
def test_bwt_and_lcp_match_naive_suffix_sort(strings, width, buffer_rows):
    collection = Collection.of(strings, width)
    padded = [string + bytes(-len(string) % width) for string in strings]
    suffixes = sorted(
        (
            string[offset:],
            start + offset // width,
            string[max(offset - width, 0) : offset],
        )
        for start, string in zip(collection.starts, padded)
        for offset in range(0, len(string) + 1, width)
    )
    buffer_patch = patch.object(collection_bwt, "BUFFER_ROWS", buffer_rows)
    with buffer_patch, build_transform(collection) as bwt:
        preceding, lcp, positions = np.hstack(list(bwt.buffers())).tolist()
    texts, expected_positions, expected_preceding = map(list, zip(*suffixes))
    assert positions == expected_positions
    assert [
        bytes(collection.alphabet[symbol]) if symbol else b"" for symbol in preceding
    ] == expected_preceding
    assert lcp == [0, *(len(commonprefix(pair)) for pair in zip(texts, texts[1:]))]


@settings(deadline=None)
@given(STRINGS, st.sampled_from([2, 1000]))
def test_bwt_finds_repeated_windows_at_any_offset(strings, buffer_rows):
    collection = Collection.of(strings, 1)
    windows = {
        start + offset: string[offset : offset + 3]
        for start, string in zip(collection.starts, strings)
        for offset in range(len(string) - 2)
    }
    buffer_patch = patch.object(collection_bwt, "BUFFER_ROWS", buffer_rows)
    with buffer_patch, build_transform(collection) as bwt:
        is_repeated = find_repeated_windows(
            bwt, collection, np.array(list(windows), int), 3
        )
    assert is_repeated.tolist() == [
        list(windows.values()).count(text) > 1 for text in windows.values()
    ]
