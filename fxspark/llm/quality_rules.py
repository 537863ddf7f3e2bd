"""Quality rules as weak supervision.

Each rule votes that a document is good or bad, or abstains. Expectation-maximisation learns
from the votes alone how often each rule is right about good and about bad documents (Dawid and
Skene, 1979). The posterior probability of "good" then decides, so that one unreliable rule
can't reject a document as it would if all rules had to pass.

Documents are bad in unrelated ways, and a rule about capitals knows nothing about markup. So
each defect is a hidden variable with rules of its own, and a good document is free of them all.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.runtime import checkpoint_to_storage
from fxspark.llm.statistics import STATISTICS, with_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
# Vote patterns are collected, and n rules have 3**n of them at most.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """Votes on the SQL expression `measure`: good up to `good`, bad from `bad`, else abstains.

    If `good` is the greater limit, high values are the good ones. A null measure abstains.
    """

    name: str
    defect: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        sign = 1 if self.good < self.bad else -1
        value = F.expr(self.measure) * sign
        is_good = value <= self.good * sign
        is_bad = value >= self.bad * sign
        return F.when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "markup", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule(
        "symbol_chars",
        "markup",
        "try_divide(n_symbols, word_chars)",
        good=0.005,
        bad=0.03,
    ),
    Rule("letters", "markup", "try_divide(n_letters, word_chars)", good=0.9, bad=0.8),
    Rule(
        "capitals", "shouting", "try_divide(n_capitals, n_letters)", good=0.15, bad=0.5
    ),
    Rule(
        "exclamations",
        "shouting",
        "try_divide(n_exclamations, n_words)",
        good=0.05,
        bad=0.3,
    ),
    Rule(
        "repeated_lines",
        "repetition",
        "try_divide(n_dup_lines, n_lines)",
        good=0.1,
        bad=0.5,
    ),
    Rule(
        "repeated_words",
        "repetition",
        "try_divide(n_repeat_words, n_words)",
        good=0.2,
        bad=0.5,
    ),
    Rule(
        "stutter", "repetition", "try_divide(n_stutters, n_words)", good=0.05, bad=0.25
    ),
    Rule(
        "variety",
        "repetition",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        0.85,
        0.7,
    ),
    Rule("digits", "not_prose", "try_divide(n_digits, word_chars)", good=0.05, bad=0.3),
    Rule(
        "word_length",
        "not_prose",
        "abs(try_divide(word_chars, n_words) - 6)",
        good=3,
        bad=6,
    ),
    Rule(
        "sentences",
        "not_prose",
        "try_divide(n_closed_lines, n_lines)",
        good=0.5,
        bad=0.1,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """For one defect: the share of documents free of it, and the accuracies of its rules."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """What each rule's good vote, and its bad vote, add to the log odds of "good"."""
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        return np.log(on_good / (1 - on_bad)), np.log((1 - on_good) / on_bad)

    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def probability(self) -> Column:
        """The posterior probability that a row with the `STATISTICS` is free of the defect."""
        log_odds = F.lit(self.prior_log_odds())
        for rule, if_good, if_bad in zip(self.rules, *self.evidence()):
            log_odds += F.lit([float(if_bad), 0.0, float(if_good)])[rule.vote() - BAD]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_models(
    measured: DataFrame, rules: Sequence[Rule] = RULES
) -> dict[str, LabelModel]:
    """One model per defect, from the rules' votes on all rows of `measured`. Runs a job."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be 1 to {MAX_RULES} rules.")
    votes = [rule.vote().alias(f"vote_{at}") for at, rule in enumerate(rules)]
    patterns = np.array(measured.groupBy(*votes).count().collect()).reshape(
        -1, len(rules) + 1
    )
    models = {}
    for defect in dict.fromkeys(rule.defect for rule in rules):
        own = [at for at, rule in enumerate(rules) if rule.defect == defect]
        own_rules = tuple(rules[at] for at in own)
        models[defect] = estimate_accuracies(
            own_rules, patterns[:, own], patterns[:, -1]
        )
    return models


def estimate_accuracies(
    rules: tuple[Rule, ...], votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Expectation-maximisation over the distinct patterns of `votes`, seen `counts` times each.

    It starts from the majority vote. Ten imagined votes per rule, nine of them right, keep every
    estimate away from 0 and 1, and stand in for rules that never vote.
    """
    said_good = votes == GOOD
    said_bad = votes == BAD
    voted = votes != ABSTAIN
    posterior = (said_good.sum(axis=1) + 1e-3) / (voted.sum(axis=1) + 1e-3)
    for _ in range(max_steps):
        good = counts * posterior
        bad = counts * (1 - posterior)
        model = LabelModel(
            rules,
            good_share=float((good.sum() + 9) / (counts.sum() + 10)),
            accuracy_on_good=(good @ said_good + 9) / (good @ voted + 10),
            accuracy_on_bad=(bad @ said_bad + 9) / (bad @ voted + 10),
        )
        if_good, if_bad = model.evidence()
        log_odds = model.prior_log_odds() + said_good @ if_good + said_bad @ if_bad
        previous = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return model


def judge_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_pct: int = 50,
) -> DataFrame:
    """One verdict per row of `docs`, from label models fitted on all of them. Runs jobs.

    Returns ``doc_id``, the `STATISTICS`, and:

    - ``base_failed``: too few words, or too many of them in repeated phrases.
    - ``objections``: the names of the rules that voted bad.
    - ``quality_probability``: the posterior probability of "good".
    - ``kept``: the base checks passed and that probability is `min_probability` or more.

    Null and empty texts have no words, so they fail the base checks. Rows with a null or
    repeated id are judged and counted like any other, other columns are ignored, and an empty
    table gives an empty result.

    A text of any length is measured whole, and must fit a task at about 60 bytes per byte.
    """
    measured = checkpoint_to_storage(
        with_statistics(docs.select("doc_id", "text")).select("doc_id", *STATISTICS)
    )
    models = fit_label_models(measured, rules).values()
    words = F.col("n_words")
    objections = F.array(*(F.when(rule.vote() == BAD, rule.name) for rule in rules))
    return measured.withColumns(
        {
            "base_failed": (words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_pct * words),
            "objections": F.array_compact(objections),
            "quality_probability": reduce(
                mul, (model.probability() for model in models)
            ),
        }
    ).withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )
