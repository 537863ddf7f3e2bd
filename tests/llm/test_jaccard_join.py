from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fxspark.llm import jaccard_join
from fxspark.llm.jaccard_join import near_duplicate_components, with_link_counts
from fxspark.llm.signature_tree import UnionFind, make_leaf, link_similar
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    make_docs_df,
    make_overlapping_texts,
    generate_prose,
    make_dirty_docs_df,
)


def test_components_match_brute_force(spark):
    texts = make_overlapping_texts()
    # Threshold boundary: 17 of 20 shingles is exactly 85%, and 16 of 19 is just below.
    for doc_id, (prefix, n_words) in enumerate(
        [("a", 23), ("a", 20), ("b", 22), ("b", 19)], 500
    ):
        texts[doc_id] = " ".join(f"{prefix}{n}" for n in range(n_words))
    result_df = near_duplicate_components(make_dirty_docs_df(spark, texts), 4, 0.85)
    actual = collect_by_id(result_df, "n_shingles", "component_id")
    assert actual == brute_force.find_jaccard_components(texts, 4, 85)
    assert [actual[doc_id][1] for doc_id in range(500, 504)] == [500, 500, 502, 503]


def test_tiling_large_groups_preserves_components(spark):
    chain = [generate_prose(7, 200)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = dict(
        enumerate(
            chain + [apply_random_edits(chain[0], seed, 7) for seed in range(50, 60)]
        )
    )
    result_df = near_duplicate_components(
        make_docs_df(spark, texts), crowd=3, sketch_bits=8
    )
    expected = brute_force.find_jaccard_components(texts, 5, 80)
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_join_scales_linearly_on_templated_documents(
    spark, monkeypatch, with_bare_template
):
    """Filled templates are 82% similar to each other and 90% similar to the bare template."""
    row_counts = []
    original_map_groups = jaccard_join.map_groups

    def spy_map_groups(df, key, *args):
        row_counts.append(df.count() if key == "meeting" else 0)
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    template = generate_prose(0, 183)
    texts = {
        n: " ".join([template, *(f"own{n}-{i}" for i in range(20))]) for n in range(400)
    }
    texts |= {400: template} if with_bare_template else {}
    actual = collect_by_id(
        near_duplicate_components(make_docs_df(spark, texts), 4, 0.85, crowd=8),
        "component_id",
    )
    assert actual == {n: (0 if with_bare_template else n,) for n in texts}
    # Comparing all 50 tiles pairwise would replicate every document 100 times.
    assert sum(row_counts) <= (10 * len(texts) if with_bare_template else 0)


def test_links_are_counted_once_across_tiles_and_duplicates(spark):
    texts = make_overlapping_texts()
    component_rows = [
        (doc_id, *fields)
        for doc_id, fields in brute_force.find_jaccard_components(texts, 5, 80).items()
    ]
    components_df = spark.createDataFrame(
        component_rows, "doc_id bigint, n_shingles bigint, component_id bigint"
    )
    _, links = brute_force.find_jaccard_pairs(texts, 5, 80)
    link_counts_df = with_link_counts(
        make_docs_df(spark, texts), components_df, crowd=4
    )
    assert collect_by_id(link_counts_df, "n_links") == {
        n: (sum(n in link for link in links),) for n in texts
    }


def test_empty_table(spark):
    assert (
        near_duplicate_components(make_docs_df(spark, {}), sketch_bits=8).collect()
        == []
    )


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), max_size=14),
    st.integers(2, 10),
)
def test_signature_tree_finds_all_links_and_is_exact_without_collisions(
    token_sets, bitmap_width
):
    expected = UnionFind()
    actual = UnionFind()
    leaves = []
    for (i, left), (j, right) in combinations(enumerate(token_sets), 2):
        if 3 * len(left & right) >= 2 * len(left | right):
            expected.unite(i, j)
    for member, tokens in enumerate(token_sets):
        bitmap = sum({1 << token % bitmap_width for token in tokens})
        leaves.append(
            make_leaf(member, len(tokens), bitmap, len(tokens) - bitmap.bit_count())
        )
    link_similar(leaves, Fraction(2, 3), actual)
    assert all(
        actual.root(member) == actual.root(root) for member, root in expected.links()
    )
    if bitmap_width == 10:
        assert sorted(actual.links()) == sorted(expected.links())
