"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document statistics. Spark aggregates the
moments of the labelled rows, and the two small covariance matrices are shrunk and factorised once.
The factors become the coefficients of a plain SQL expression that scores any number of documents.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.statistics import with_statistics
from fxspark.session import unique_name


def _sqrt_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the square root of a ratio, a variance-stabilising transform for counts.

    The smoothing constant in the denominator dampens the ratios of very short texts.
    """
    return f"sqrt({numerator} / ({denominator} + 20D))"


FEATURES = (
    "ln(n_words + 10D)",
    "ln((word_chars + 25D) / (n_words + 5D))",
    "ln(n_distinct_words + 5D) / ln(n_words + 5D)",
    _sqrt_ratio_sql("n_symbols", "n_words"),
    _sqrt_ratio_sql("n_exclamations", "n_words"),
    _sqrt_ratio_sql("n_short_words", "n_words"),
    _sqrt_ratio_sql("n_stutters", "n_words"),
    _sqrt_ratio_sql("n_repeat_words", "n_words"),
    _sqrt_ratio_sql("n_capitals", "n_letters"),
    _sqrt_ratio_sql("(word_chars - n_letters - n_digits)", "word_chars"),
    _sqrt_ratio_sql("n_dup_lines", "n_lines"),
)
# Variance floor, for features that are constant across the labelled rows.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """The prior probability and feature distribution of one class."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features_col: str) -> Column:
        """Return log(prior * density) for the array column `features_col`, up to a constant."""
        whitening = np.linalg.inv(self.cholesky)
        deviations = [
            f"({features_col}[{i}] - {mean:.17e}D)" for i, mean in enumerate(self.mean)
        ]
        whitened = (
            " + ".join(
                f"{weight:.17e}D * {deviation}"
                for weight, deviation in zip(row[: i + 1], deviations)
            )
            for i, row in enumerate(whitening)
        )
        mahalanobis = F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))
        constant = np.log(self.prior) - np.log(np.diag(self.cholesky)).sum()
        return float(constant) - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Append ``score`` (the probability of "good") and ``predicted`` (1 if score >= 0.5)."""
        features_col = unique_name("features")
        log_odds = self.good.log_density(features_col) - self.bad.log_density(
            features_col
        )
        # A generator stops Catalyst from inlining the features into each of their many references.
        features_generator = F.explode_outer(F.array(_feature_array()))
        return (
            doc_stats.withColumn(features_col, features_generator)
            .withColumn("score", 1 / (1 + F.exp(-log_odds)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .drop(features_col)
        )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit on the rows of `doc_stats` whose ``quality`` in `labels` is 0 or 1. Triggers a Spark job.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, and then by
    `shrinkage` towards the diagonal matrix of overall variances.

    Other label values, null labels and null IDs are ignored. A document with both labels counts in
    both classes. If either class is empty, every score is the smoothed fraction of good labels,
    which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    n_features = len(FEATURES)
    lower_indices = np.tril_indices(n_features)
    sums_sql = ", ".join(f"sum(x[{i}])" for i in range(n_features))
    products_sql = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in zip(*lower_indices))
    moments = (
        doc_stats.select("doc_id", _feature_array().alias("x"))
        .join(valid_labels, "doc_id")
        .groupBy("quality")
        .agg(
            F.count("*"), F.expr(f"array({sums_sql})"), F.expr(f"array({products_sql})")
        )
        .collect()
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for quality, count, feature_sums, product_sums in moments:
        label = int(quality)
        counts[label], means[label] = count, np.divide(feature_sums, count)
        covariances[label][lower_indices] = covariances[label].T[lower_indices] = (
            np.divide(product_sums, count)
        )
        covariances[label] -= np.outer(means[label], means[label])
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(prior, np.zeros(n_features), np.eye(n_features))
                for prior in priors
            )
        )

    class_weights = counts / counts.sum()
    pooled = np.tensordot(class_weights, covariances, 1)
    variances = np.diag(pooled) + class_weights.prod() * (means[1] - means[0]) ** 2
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (1 - shrinkage) * blended + np.diag(shrinkage * variances + MIN_VARIANCE)
    return QualityModel(*map(Gaussian, priors, means, shrunk))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Append ``score`` and ``predicted`` to `docs`, replacing existing columns with those names.

    The score depends only on ``text``. Every row is scored, including rows with a null or duplicate
    ID, and null text is treated as empty. No shuffle is needed, and empty input gives empty output.

    Texts are never truncated, so each must fit in task memory at about 60 bytes per input byte.
    """
    row_col = unique_name("row")
    row_struct = F.struct("*").alias(row_col)
    doc_stats = with_statistics(
        docs.drop("score", "predicted").select(row_struct, "text")
    )
    return model.score(doc_stats).select(f"{row_col}.*", "score", "predicted")


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` predicts to be good, keeping all columns."""
    row_col = unique_name("row")
    doc_stats = with_statistics(docs.select(F.struct("*").alias(row_col), "text"))
    return model.score(doc_stats).filter("predicted = 1").select(f"{row_col}.*")


def _feature_array() -> Column:
    return F.expr(f"array({', '.join(FEATURES)})")
