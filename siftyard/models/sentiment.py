"""A text classifier that scores every label: naive Bayes over the distinct words of a text.

Feature hashing maps words to a fixed number of features, so the weights table has a bounded size
regardless of the vocabulary and is broadcast for scoring.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    isnull,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    when,
    zip_with,
)

from siftyard.functions.columns import total
from siftyard.functions.text import words
from siftyard.plans.scratch import materialize

NUM_FEATURES = 1 << 18
# Bias feature, added once per text. Its weights are the labels' prior log-probabilities.
_PRIOR_FEATURE_ID = -1


@dataclass(frozen=True)
class TextClassifier:
    """A naive Bayes model, stored as a ``feature`` column and a log-probability column per label."""

    weights: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, text: str, label: str, labels: Sequence[str]
    ) -> "TextClassifier":
        """Train on rows with non-null text and a label in ``labels``, using add-one smoothing."""
        train_df = df.filter(col(label).isin(*labels) & col(text).isNotNull())
        counts_df = materialize(
            _features(train_df, text, label)
            .groupBy("feature")
            .agg(*(count_if(col(label) == name).alias(name) for name in labels))
        )
        is_prior = col("feature") == _PRIOR_FEATURE_ID
        label_sums = (
            counts_df.filter(~is_prior)
            .agg(*(F.sum(counts_df[name] + 1) for name in labels))
            .first()
        )
        weights = (
            log((counts_df[name] + 1) / when(is_prior, 1).otherwise(label_sum)).alias(
                name
            )
            for name, label_sum in zip(labels, label_sums)
        )
        return cls(counts_df.select("feature", *weights))

    def score(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return ``(key, scores)``, with a ``(label, score)`` pair for every label.

        Scores are in descending order and sum to 1.
        """
        labels = self.weights.drop("feature").columns
        log_probs_df = (
            _features(df, text, key)
            .join(broadcast(self.weights), "feature", "left")
            .groupBy(key)
            .agg(*(coalesce(F.sum(name), lit(0.0)).alias(name) for name in labels))
        )
        exp_scores = [
            exp(log_probs_df[name] - array_max(array(*labels))) for name in labels
        ]
        scores = array(*(exp_score / total(exp_scores) for exp_score in exp_scores))
        return log_probs_df.select(key, rank_labels(labels, scores).alias("scores"))


def rank_labels(labels: Sequence[str], scores: Column) -> Column:
    """Pair any model's score array with its labels, sorted by descending score, then by label."""
    sortable_pairs = zip_with(
        lit(list(labels)),
        scores,
        lambda label, score: struct(
            -score, struct(label.alias("label"), score.alias("score")).alias("pair")
        ),
    )
    return sort_array(sortable_pairs).pair


def _features(df: DataFrame, text: str, keep_col: str) -> DataFrame:
    """Return ``(keep_col, feature)`` rows per text: one for the prior and one per distinct word."""
    tokens = array_append(array_distinct(coalesce(words(text), array())), None)
    feature = when(isnull("_word"), _PRIOR_FEATURE_ID).otherwise(
        pmod(F.hash("_word"), NUM_FEATURES)
    )
    return df.select(keep_col, explode(tokens).alias("_word")).select(
        keep_col, feature.alias("feature")
    )
