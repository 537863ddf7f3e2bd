import pytest

from fxspark.llm import decontamination
from fxspark.llm.decontamination import find_benchmark_overlap
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    make_overlapping_texts,
    generate_prose,
    make_dirty_docs_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("filter_bits", [24, 6])
def test_finds_all_overlapping_ngrams(spark, filter_bits):
    texts = make_overlapping_texts()
    question = generate_prose(50, 40)
    words = question.split()
    for length in (9, 10, 11, 25):
        texts[100 + length] = (
            f"{generate_prose(length, 7)} {' - '.join(words[3 : 3 + length])} tail"
        )
    texts[200] = "A short ITEM, indeed; and a short item"
    items = [
        (10, question),
        (9, question),
        (10, generate_prose(2, 70)),
        (3, "a short item"),
        (4, "one"),
    ]
    items += [
        (None, "indeed and"),
        (5, None),
        (6, "?!"),
        (7, "and again " * 8),
        (7, "and again " * 8),
    ]
    result_df = find_benchmark_overlap(
        make_dirty_docs_df(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        filter_bits=filter_bits,
    )
    actual = collect_by_id(result_df, "n_words", "hit_words", "item_ids")
    assert actual == brute_force.find_benchmark_hits(texts, items, 10)
    assert (actual[109][2], actual[110][2]) == ([], ["10", "9"])


def test_handles_empty_benchmark_or_corpus(spark):
    empty_items_df = spark.createDataFrame([], ITEMS_SCHEMA)
    result_df = find_benchmark_overlap(
        make_docs_df(spark, {1: "two words"}), empty_items_df
    )
    assert collect_by_id(result_df, "n_words", "hit_words", "contaminated") == {
        1: (2, [], False)
    }
    single_item_df = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert find_benchmark_overlap(make_docs_df(spark, {}), single_item_df).isEmpty()


def test_common_item_prefix_does_not_cause_join_fan_out(spark, monkeypatch):
    join_results = []

    def spy_on_join(name):
        original_join = getattr(decontamination, name)

        def record_join(*args, **kwargs):
            join_results.append(original_join(*args, **kwargs))
            return join_results[-1]

        monkeypatch.setattr(decontamination, name, record_join)

    spy_on_join("_extended_hits")
    spy_on_join("salted_join")
    prefix = "which of the following statements is true about the"
    items_df = spark.createDataFrame(
        [(n, f"{prefix} topic{n}") for n in range(200)], ITEMS_SCHEMA
    )
    texts = {n: f"{generate_prose(n, 20)} {prefix} weather" for n in range(300)} | {
        300: f"{prefix} topic7"
    }
    contaminated_df = find_benchmark_overlap(
        make_docs_df(spark, texts), items_df
    ).filter("contaminated")
    assert collect_by_id(contaminated_df, "item_ids") == {300: (["7"],)}
    assert [df.count() for df in join_results] == [1, 1]
