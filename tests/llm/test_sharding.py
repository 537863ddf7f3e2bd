import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from fxspark.llm.sharding import Bins, assign_shards, write_shards
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    make_dirty_docs_df,
)


def test_item_is_assigned_to_bin_with_highest_dot_product():
    bins = Bins(2, np.array([20.0, 20.0, 20.0]))
    assert [
        bins.place(np.array(item)) for item in ([4, 8, 1], [4, 1, 8], [1, 5, 0])
    ] == [0, 1, 1]


def test_shards_are_balanced_by_bytes_tokens_and_documents(spark, tmp_path):
    texts = {n: generate_prose(n % 900, 5 + n % 900 % 97) for n in range(1000)} | dict(
        enumerate(EDGE_CASE_TEXTS[:7], 1000)
    )
    docs_df = make_dirty_docs_df(spark, texts)
    assignment_df = assign_shards(docs_df, shards=4, lanes=16)
    rows = assignment_df.collect()
    loads = np.zeros((4, 3))
    slots = defaultdict(list)
    shard_by_text = {}
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert shard_by_text.setdefault(text_bytes, row.shard) == row.shard
        loads[row.shard] += (row.size, row.n_tokens, 1)
        slots[row.shard].append(row.slot)
    assert (loads.max(axis=0) / loads.min(axis=0) < 1.1).all()
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    )
    assert dict(written_rows) == {row.doc_id: row.shard for row in rows}


def test_oversized_duplicate_group_gets_dedicated_shard(spark):
    texts = {n: generate_prose(n if n % 3 else 0, 30) for n in range(600)}
    rows = assign_shards(make_docs_df(spark, texts), shards=8).collect()
    counts = Counter(row.shard for row in rows)
    assert len({row.shard for row in rows if row.doc_id % 3 == 0}) == 1
    assert counts.most_common(1)[0][1] == 200
    assert min(counts.values()) >= 55


def reference_packing(texts, n_shards):
    """Return the shard for each distinct text using single-pass greedy bin packing."""
    loads = {
        text: np.array([len(text.encode()) + 1, len(split_words(text)), 1]) * n_copies
        for text, n_copies in Counter(text or "" for text in texts).items()
    }
    weights = {text: load / sum(loads.values()) for text, load in loads.items()}
    residual = np.full((n_shards, 3), 1 / n_shards)
    shard_by_text = {}
    for text in sorted(
        weights, key=lambda text: (-weights[text].sum(), sha256(text.encode()).digest())
    ):
        feasible_shards = [
            shard for shard in range(n_shards) if residual[shard, 0] >= weights[text][0]
        ]
        candidates = feasible_shards or [residual[:, 0].argmax()]
        shard_by_text[text] = max(
            candidates, key=lambda shard: residual[shard] @ weights[text]
        )
        residual[shard_by_text[text]] -= weights[text]
    return shard_by_text


def test_shards_match_reference_packing_with_long_texts_and_ties(spark):
    long_texts = [generate_prose(n, 20_000 + 999 * n) for n in range(7)]
    tied_texts = [f"tie {n}" for n in range(10, 30)]
    texts = dict(
        enumerate([*long_texts, *tied_texts, *tied_texts[:4], *EDGE_CASE_TEXTS])
    )
    shard_by_text = reference_packing(texts.values(), 3)
    actual = (
        assign_shards(make_docs_df(spark, texts), shards=3)
        .select("doc_id", "shard")
        .collect()
    )
    assert dict(actual) == {
        doc_id: shard_by_text[text or ""] for doc_id, text in texts.items()
    }


def test_empty_table(spark):
    assert assign_shards(make_docs_df(spark, {})).collect() == []
