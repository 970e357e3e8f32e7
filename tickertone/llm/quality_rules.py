"""Quality filtering by weak supervision.

Each rule is a labelling function that votes good or bad, or abstains. No labels are needed: expectation-maximisation
(EM) estimates each rule's accuracy on good and on bad documents from the agreement between rules (Dawid and Skene,
1979). Documents are classified by posterior probability, so a single noisy vote does not reject a document, as it
would if all rules had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.documents import with_document_key
from tickertone.llm.text_statistics import text_statistics
from tickertone.runtime import checkpoint_reliably

# Fitting needs only a count per distinct vote pattern, and there are at most 3 ** n_rules regardless of corpus size.
_MAX_RULES = 12

# Priors, weighted as a fraction of the corpus size. On a clean corpus, they stop the model from treating a harmless
# minority of documents as the bad class.
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_RATE = 0.8
_PRIOR_WEIGHT = 0.02

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule on `measure`, a SQL expression over `text_statistics` where higher values mean worse text.

    The rule abstains when the measure is null or falls between the two thresholds.
    """

    name: str
    measure: str
    good_up_to: float
    bad_above: float

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad, or 0 to abstain."""
        value = F.expr(self.measure)
        return (
            F.when(value <= self.good_up_to, 1)
            .when(value > self.bad_above, -1)
            .otherwise(0)
        )


def _per_word_ratio_sql(count_expr: str) -> str:
    """Build SQL that divides `count_expr` by the word count. Null below 20 words, where the ratio is unreliable."""
    return f"IF(n_words >= 20, ({count_expr}) / n_words, NULL)"


RULES = (
    QualityRule("symbols", _per_word_ratio_sql("n_symbols"), 0.03, 0.1),
    QualityRule(
        "words_without_letters",
        _per_word_ratio_sql("n_words - n_letter_words"),
        0.08,
        0.2,
    ),
    QualityRule(
        "irregular_words", _per_word_ratio_sql("n_words - n_plain_words"), 0.1, 0.25
    ),
    QualityRule("noisy_words", _per_word_ratio_sql("n_noisy_words"), 0.02, 0.1),
    QualityRule("shouting", _per_word_ratio_sql("n_capital_words"), 0.1, 0.3),
    QualityRule(
        "odd_word_length", _per_word_ratio_sql("abs(word_chars - 6 * n_words)"), 2, 4
    ),
    QualityRule("one_word_dominates", _per_word_ratio_sql("n_top_word"), 0.12, 0.2),
    QualityRule("repeated_phrases", _per_word_ratio_sql("n_repeat_words"), 0.2, 0.45),
    QualityRule(
        "repeated_lines", "IF(n_lines >= 3, n_dup_lines / n_lines, NULL)", 0.1, 0.35
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good documents, and each rule's accuracy on good and on bad ones."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by EM to vote patterns (one per row) and their counts, clipping each rule to no worse than chance."""
        pseudo_count = _PRIOR_WEIGHT * max(counts.sum(), 1)

        def estimate_accuracy(weights: np.ndarray, correct_vote: int) -> np.ndarray:
            return (
                weights @ (votes == correct_vote) + pseudo_count * _PRIOR_ACCURACY
            ) / (weights @ (votes != 0) + pseudo_count)

        # Low-quality documents usually fail only a few rules, so majority vote would be a poor initialisation.
        posterior = 0.5 ** (votes == -1).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            accuracy_on_good = np.maximum(estimate_accuracy(good_counts, 1), 0.5)
            good_share = (good_counts.sum() + pseudo_count * _PRIOR_GOOD_RATE) / (
                counts.sum() + pseudo_count
            )
            model = cls(
                good_share,
                accuracy_on_good,
                np.maximum(estimate_accuracy(bad_counts, -1), 1 - accuracy_on_good),
            )
            prior_log_odds, good_weights, bad_weights = model.log_odds()
            prev_posterior = posterior
            posterior = 1 / (
                1
                + np.exp(
                    -prior_log_odds
                    - (votes == 1) @ good_weights
                    - (votes == -1) @ bad_weights
                )
            )
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good document, and each rule's log-likelihood ratios for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_log_odds, good_weights, bad_weights = self.log_odds()
        evidence = (
            F.when(votes[rule_index] == 1, good_weight)
            .when(votes[rule_index] == -1, bad_weight)
            .otherwise(0.0)
            for rule_index, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior_log_odds))))


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit the label model to the rule votes for all documents, then score each document.

    Returns `doc_id`, the `text_statistics` counts, `votes`, `probability` (of being good), `base_failed` (fewer than
    50 words, or more than half of them in repeated word trigrams) and `kept` (not `base_failed`, and `probability`
    at least `min_probability`).

    A null or empty text has zero counts and fails. Every row contributes to the fit and is scored separately,
    including duplicates and rows without an id. Other columns are ignored, and empty input returns no rows.
    """
    votes_df = checkpoint_reliably(_apply_rules(docs, rules).drop("row"))
    return _apply_label_model(
        votes_df, _fit_label_model(votes_df, len(rules)), min_probability
    )


def remove_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that `score_quality` keeps, with all columns. Texts are read twice and never shuffled."""
    votes_df = _apply_rules(docs, rules)
    return (
        _apply_label_model(
            votes_df, _fit_label_model(votes_df, len(rules)), min_probability
        )
        .filter("kept")
        .select("row.*")
    )


def _apply_rules(docs: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"give between 1 and {_MAX_RULES} rules")
    stats_df = with_document_key(docs).select(
        "row", "doc_id", text_statistics(F.col("text")).alias("counts")
    )
    return stats_df.select("row", "doc_id", "counts.*").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )


def _fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in pattern_counts], int).reshape(-1, n_rules)
    return LabelModel.fit(
        votes, np.array([count for _, count in pattern_counts], float)
    )


def _apply_label_model(
    votes_df: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    scored_df = votes_df.withColumns(
        {"probability": model.probability(F.col("votes")), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
    )
