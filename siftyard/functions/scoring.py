"""Functions for computing and combining relevance scores.

A score is a nullable double column, where null means the row does not match. Combining scores is
therefore a projection, so a compound query needs no more shuffles than a simple one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, log, try_divide, when

from siftyard.functions.columns import total
from siftyard.functions.predicates import all_of, at_least, none_of

# BM25 parameters (Robertson and Zaragoza 2009): term saturation and length normalization.
K1, B = 1.2, 0.75


def idf(doc_count: Column, doc_freq: Column) -> Column:
    """Compute inverse document frequency. Always positive, even for terms in most documents."""
    return log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25(
    idf_weight: Column,
    term_freq: Column,
    field_length: Column,
    avg_field_length: Column,
) -> Column:
    """Compute the BM25 score of a term that occurs ``term_freq`` times in a field."""
    saturation = K1 * (1 - B + B * try_divide(field_length, avg_field_length))
    return idf_weight * (K1 + 1) * term_freq / (term_freq + saturation)


def constant_score(condition: Column, score: Column | float = 1.0) -> Column:
    """Assign the same score to every row that matches the condition."""
    return when(condition, score)


def value_score(df: DataFrame, column: str, value: object) -> Column:
    """Score rows where ``column`` equals ``value`` by the value's IDF among non-null rows."""
    is_match = col(column) == value
    return when(is_match, df.agg(idf(count(column), count_if(is_match))).scalar())


def bool_score(
    *,
    must: Sequence[Column] = (),
    should: Sequence[Column] = (),
    filters: Sequence[Column] = (),
    must_not: Sequence[Column] = (),
    minimum_should_match: int | None = None,
) -> Column:
    """Sum the ``must`` and ``should`` scores; ``filters`` and ``must_not`` are non-scoring.

    By default, ``should`` clauses only boost the score. If there are no ``must`` clauses or
    ``filters``, at least one ``should`` clause must match.
    """
    if minimum_should_match is None:
        minimum_should_match = 1 if should and not (must or filters) else 0
    conditions = [*filters, none_of(*must_not), *(score.isNotNull() for score in must)]
    if minimum_should_match:
        conditions.append(
            at_least(minimum_should_match, *(s.isNotNull() for s in should))
        )
    return when(all_of(*conditions), total([*must, *should]).cast("double"))


def dis_max_score(scores: Sequence[Column], tie_breaker: float = 0.0) -> Column:
    """Return the highest score plus ``tie_breaker`` times the rest. Only one needs to match."""
    max_score = greatest(*scores) if len(scores) > 1 else scores[0]
    return (
        max_score + tie_breaker * (total(scores) - max_score)
        if tie_breaker
        else max_score
    )


def demote(score: Column, condition: Column, factor: float) -> Column:
    """Scale down the score of hits that match the condition, without filtering them out."""
    return score * when(condition, factor).otherwise(1.0)
