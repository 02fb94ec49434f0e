"""Document quality scoring with weak supervision.

Rules vote or abstain, and their reliability is estimated from their agreement, so no labels are needed.
Expectation-maximization fits each rule's vote distribution for good and bad documents (Dawid and Skene,
1979) from the document count of each vote combination. Documents are then filtered on their posterior
probability, so a single unreliable rule cannot reject one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, struct, when

from debutcast.llm.documents import text_or_empty
from debutcast.llm.text_measures import measures
from debutcast.session import materialize

BAD, ABSTAIN, GOOD = range(3)


class QualityRule(NamedTuple):
    """A labeling rule defined by two SQL predicates over ``text_measures``. It abstains if neither is true."""

    name: str
    bad: str
    good: str


RULES = (
    QualityRule("length", "n_words < 50", "n_words >= 200"),
    QualityRule("symbols", "n_symbols > 0.25 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    QualityRule(
        "function_words",
        "n_short_words < 0.1 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    QualityRule(
        "capitals",
        "n_capital_words > 0.3 * n_words",
        "n_capital_words < 0.05 * n_words",
    ),
    QualityRule(
        "sentences", "n_sentences < 0.02 * n_words", "n_sentences > 0.04 * n_words"
    ),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 4.5 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 2",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
)

# Hard filter: reject documents that are too short or too repetitive, regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Vote combinations are collected to the driver, and there can be up to 3 ** MAX_RULES of them.
MAX_RULES = 14

# Priors for the class distribution (bad, good) and for a rule's vote given each class.
CLASS_PRIORS = np.array([0.2, 0.8])
VOTE_PRIORS = np.array([[0.4, 0.2, 0.4], [0.02, 0.18, 0.8]])

# Prior strength in pseudo-counts: a fraction of the corpus plus a fixed number of documents. Without
# the prior, a corpus with no bad documents would be split on some irrelevant difference.
PRIOR_WEIGHT, PRIOR_DOCUMENTS = 0.2, 100


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with bad/good class proportions (``shares``) and vote ``likelihood`` by class and rule."""

    rules: Sequence[QualityRule]
    shares: np.ndarray
    likelihood: np.ndarray

    @classmethod
    def fit(
        cls,
        metrics: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        max_iter: int = 200,
    ) -> LabelModel:
        """Fit the model to the votes on all rows using expectation-maximization."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
        histogram = (
            metrics.groupBy(array(*map(vote, rules)).alias("votes")).count().toArrow()
        )
        one_hot_votes = np.eye(3)[
            pc.list_flatten(histogram["votes"]).to_numpy()
        ].reshape(-1, 3 * len(rules))
        counts = histogram["count"].to_numpy()

        pseudo_counts = (
            (PRIOR_WEIGHT * counts.sum() + PRIOR_DOCUMENTS)
            * CLASS_PRIORS[:, None]
            * VOTE_PRIORS
        )
        class_probs = CLASS_PRIORS
        likelihood = np.tile(VOTE_PRIORS, len(rules))
        for _ in range(max_iter):
            joint = class_probs * np.exp(one_hot_votes @ np.log(likelihood).T)
            expected = (joint.T * counts / joint.sum(axis=1)) @ one_hot_votes + np.tile(
                pseudo_counts, len(rules)
            )
            class_counts = expected[:, :3].sum(axis=1)
            class_probs = class_counts / class_counts.sum()
            previous = likelihood
            likelihood = expected / class_counts[:, None]
            if np.abs(likelihood - previous).max() < 1e-9:
                break
        return cls(rules, class_probs, likelihood.reshape(2, len(rules), 3))

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint_bad, joint_good = self.shares[:, None, None] * self.likelihood
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its text metrics."""
        log_ratios = np.log(self.likelihood[1] / self.likelihood[0]).tolist()
        prior_log_odds = lit(float(np.log(self.shares[1] / self.shares[0])))
        return 1 / (
            1
            + exp(
                -sum(
                    (
                        lit(weights)[vote(rule)]
                        for rule, weights in zip(self.rules, log_ratios)
                    ),
                    prior_log_odds,
                )
            )
        )


def vote(rule: QualityRule) -> Column:
    """Return the rule's vote as a column: ``BAD``, ``GOOD`` or ``ABSTAIN``."""
    return when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, text metrics, ``base_failed``, ``kept`` and the posterior ``quality`` for each row.

    A row is kept if it passes the hard filter and its quality is at least ``threshold``. Null and blank
    texts have no words and fail. Duplicate rows each count toward the fit and get the same result.
    """
    metrics = materialize(
        docs.select("doc_id", measures(text_or_empty()).alias("measures")).select(
            "doc_id", "measures.*"
        )
    )
    return _apply_label_model(metrics, LabelModel.fit(metrics, rules), threshold)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps. Metrics are computed twice to avoid storing or shuffling text."""
    metrics = docs.select(
        struct("*").alias("document"), measures(text_or_empty()).alias("measures")
    )
    metrics = metrics.select("document", "measures.*")
    return (
        _apply_label_model(metrics, LabelModel.fit(metrics, rules), threshold)
        .filter("kept")
        .select("document.*")
    )


def _apply_label_model(
    metrics: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    scored = metrics.select(
        "*",
        expr(BASE_FAILURE).alias("base_failed"),
        model.probability().alias("quality"),
    )
    is_accepted = ~col("base_failed") & (col("quality") >= threshold)
    return scored.select(
        *metrics.columns, "base_failed", is_accepted.alias("kept"), "quality"
    )
