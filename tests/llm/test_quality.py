from math import log, sqrt

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from fxspark.llm.quality_classifier import (
    Gaussian,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from fxspark.llm.quality_rules import RULES, estimate_accuracies, judge_by_rules
from fxspark.llm.statistics import with_statistics
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    make_overlapping_texts,
    generate_prose,
    make_dirty_docs_df,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_texts(count=240):
    """Generate clean prose and corrupt every fifth text in one of four ways."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 90,
    ]
    texts = {n: generate_prose(n, 60 + n % 7 * 50) for n in range(count)}
    return {
        n: text if n % 5 else corruptions[n // 5 % 4](text) for n, text in texts.items()
    }


def test_base_statistics_match_brute_force(spark):
    texts = make_overlapping_texts() | {900: "a|b <c> a b c d a b c\n#"}
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = collect_by_id(with_statistics(make_docs_df(spark, texts)), *columns)
    assert actual == {
        doc_id: brute_force.compute_base_statistics(text)
        for doc_id, text in texts.items()
    }


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(50_000) < 0.8, 1, -1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    votes = true_labels[:, None] * np.where(
        rng.random((len(true_labels), 4)) < accuracies, 1, -1
    )
    votes[rng.random(votes.shape) < 0.2] = 0
    model = estimate_accuracies(
        RULES[:4], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.04)


def test_rules_reject_low_quality_texts_but_tolerate_single_negative_vote(spark):
    texts = (
        make_labelled_texts()
        | {1001: generate_prose(1, 90).replace(".", "")}
        | dict(enumerate(EDGE_CASE_TEXTS, 2000))
    )
    verdicts = judge_by_rules(make_dirty_docs_df(spark, texts)).collect()
    assert len(verdicts) == len(texts) + 3
    actual = {row.doc_id: row for row in verdicts}
    assert all(actual[n].kept == (n % 5 != 0) for n in range(1, 240))
    assert (actual[1001].objections, actual[1001].kept) == (["sentences"], True)
    assert all(actual[n].base_failed and not actual[n].kept for n in texts if n >= 2000)


def test_classifier_is_accurate_on_held_out_rows(spark):
    texts = make_labelled_texts() | dict(enumerate(EDGE_CASE_TEXTS, 2000))
    labels = [(n, int(n % 5 != 0)) for n in range(160)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
    ]
    docs_df = make_dirty_docs_df(spark, texts)
    model = fit_quality_model(
        with_statistics(docs_df), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    rows = score_quality(docs_df, model).collect()
    assert len(rows) == len(texts) + 3
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    actual = {row.doc_id: row for row in rows}
    assert (
        np.mean([actual[n].predicted == (n % 5 != 0) for n in range(160, 240)]) >= 0.97
    )
    assert actual[2000].score == actual[2001].score
    filtered_df = drop_low_quality(docs_df, model)
    assert (filtered_df.dtypes, filtered_df.count()) == (
        docs_df.dtypes,
        sum(row.predicted for row in rows),
    )


def test_verdicts_match_reference_label_model(spark):
    texts = make_labelled_texts(60) | dict(
        enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 80_000)], 100)
    )
    reference_stats = [
        brute_force.compute_all_statistics(text) for text in texts.values()
    ]
    stats_table = duckdb.from_arrow(
        pa.Table.from_pylist(list(map(vars, reference_stats)))
    )
    duckdb.sql("CREATE OR REPLACE MACRO try_divide(a, b) AS a / nullif(b, 0)")

    def compute_votes(rule):
        sign = 1 if rule.good < rule.bad else -1
        return [
            (
                0
                if x is None
                else (x * sign <= rule.good * sign) - (x * sign >= rule.bad * sign)
            )
            for (x,) in stats_table.select(f"try({rule.measure})").fetchall()
        ]

    expected = np.ones(len(texts))
    for defect in {rule.defect for rule in RULES}:
        votes_per_doc = zip(
            *(compute_votes(rule) for rule in RULES if rule.defect == defect)
        )
        expected *= brute_force.estimate_label_probabilities(list(votes_per_doc))
    actual = judge_by_rules(make_docs_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.quality_probability for row in actual] == pytest.approx(
        expected, abs=1e-6
    )
    for row, stats, probability in zip(actual, reference_stats, expected):
        assert vars(stats).items() <= row.asDict().items()
        passes_base_rules = (
            stats.n_words >= 50 and 2 * stats.n_repeat_words <= stats.n_words
        )
        assert row.kept == (passes_base_rules and probability >= 0.5)


def reference_features(text):
    stats = brute_force.compute_all_statistics(text)
    n_words, n_chars = stats.n_words, stats.word_chars
    counts = (
        stats.n_symbols,
        stats.n_exclamations,
        stats.n_short_words,
        stats.n_stutters,
    )
    counts += (stats.n_repeat_words,)
    ratios = [(count, n_words) for count in counts] + [
        (stats.n_capitals, stats.n_letters)
    ]
    ratios += [
        (n_chars - stats.n_letters - stats.n_digits, n_chars),
        (stats.n_dup_lines, stats.n_lines),
    ]
    lexical_diversity = log(stats.n_distinct_words + 5) / log(n_words + 5)
    log_lengths = log(n_words + 10), log((n_chars + 25) / (n_words + 5))
    return [
        *log_lengths,
        lexical_diversity,
        *(sqrt(count / (total + 20)) for count, total in ratios),
    ]


def test_scores_match_reference_discriminant_analysis(spark):
    texts = make_labelled_texts(90) | dict(
        enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 80_000)], 90)
    )
    # Use labels unrelated to the texts so the scores do not saturate at 0 or 1.
    labels = np.arange(90) % 3 % 2
    features = np.array([reference_features(text) for text in texts.values()])
    class_samples = [features[:90][labels == label] for label in (0, 1)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 90
    )

    def compute_log_density(samples):
        blended_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(0.1 * features[:90].var(axis=0) + 1e-4)
        centered = features - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            log((len(samples) + 1) / 92)
            - (squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_bad, log_good = map(compute_log_density, class_samples)
    docs_df = make_docs_df(spark, texts)
    labels_df = spark.createDataFrame(enumerate(labels.tolist()), LABELS_SCHEMA)
    model = fit_quality_model(
        with_statistics(docs_df), labels_df, pooling=0.2, shrinkage=0.1
    )
    actual = [
        row.score for row in score_quality(docs_df, model).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        np.exp(log_good - np.logaddexp(log_good, log_bad)), abs=1e-7
    )


def test_log_density_matches_gaussian_formula(spark):
    covariance = np.array([[2.0, 0.6], [0.6, 1.0]])
    mean = np.array([1.0, -2.0])
    x = [0.5, 1.5]
    squared_distance = (x - mean) @ np.linalg.solve(covariance, x - mean)
    expected = np.log(0.3) - (squared_distance + np.log(np.linalg.det(covariance))) / 2
    point_df = spark.sql("SELECT array(0.5D, 1.5D) AS x")
    log_density = Gaussian(0.3, mean, covariance).log_density("x")
    assert point_df.select(log_density).first()[0] == pytest.approx(expected)


def test_empty_tables(spark):
    assert judge_by_rules(make_docs_df(spark, {})).collect() == []
    docs_df = make_docs_df(spark, {1: "some text"})
    model = fit_quality_model(
        with_statistics(docs_df), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_by_id(score_quality(docs_df, model), "score", "predicted") == {
        1: (0.5, 1)
    }
    assert score_quality(make_docs_df(spark, {}), model).collect() == []
