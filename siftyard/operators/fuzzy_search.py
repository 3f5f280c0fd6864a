"""Typo-tolerant search.

The terms within edit distance of a query term and their document frequencies are not known in
advance, so unlike ``find_candidates`` this joins the matching postings to their own document counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, when

from siftyard.functions.columns import total
from siftyard.functions.edit_distance import (
    get_auto_max_edits,
    edit_distance,
    is_fuzzy_candidate,
)
from siftyard.functions.predicates import all_of, any_of
from siftyard.operators.requests import select_per_request
from siftyard.operators.search import Operator, Query, analyse_queries
from siftyard.operators.stored_index import Searchable
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize
from siftyard.plans.skew import skew_aware_join


@dataclass(frozen=True)
class FuzzyQuery(Query):
    """A query that matches terms within edit distance ``edits`` (by default, based on term length).

    With ``swaps``, transposing two adjacent characters counts as one edit instead of two. Use the
    keyword analyzer to treat the text as a single case-sensitive term.
    """

    edits: int | None = None
    swaps: bool = True
    operator: Operator = "or"

    def edits_for(self, term: str) -> int:
        """Return the maximum edit distance for a query term."""
        return get_auto_max_edits(term) if self.edits is None else self.edits


def fuzzy_search(source: Searchable, queries: Mapping[str, FuzzyQuery]) -> DataFrame:
    """Return ``(request, key, edits, score)`` for each query and matching document.

    All queries must target the same field. Each query word adds its minimum edit distance to
    ``edits``, and the highest BM25 / (1 + distance) among its matching terms to ``score``.
    """
    field, *other_fields = {query.field for query in queries.values()}
    if other_fields:
        raise ValueError("all queries of one fuzzy search must be on the same field")
    edit_limits, distances, distance_cols_by_query = (
        [],
        {},
        {name: [] for name in queries},
    )
    for name, terms_by_position in analyse_queries(source, queries).items():
        query = queries[name]
        for terms in terms_by_position.values():
            term_specs = [(term, query.edits_for(term), query.swaps) for term in terms]
            edit_limits += [(term, max_edits) for term, max_edits, _ in term_specs]
            distance_cols_by_query[name].append(col_name := f"_word_{len(distances)}")
            distances[col_name] = array_min(
                array(*(edit_distance("term", *spec) for spec in term_specs))
            )

    def is_candidate(term: Column) -> Column:
        return any_of(
            *(is_fuzzy_candidate(term, *limit) for limit in dict.fromkeys(edit_limits))
        )

    candidates_df, field_stats = source.frequencies(field, is_candidate)
    weights_df = candidates_df.groupBy("term").agg(
        field_stats.weight(count("*")).alias("weight")
    )
    is_match = any_of(*(col(col_name).isNotNull() for col_name in distances))
    vocabulary_df = materialize(evaluate_once(weights_df, **distances).filter(is_match))
    score = field_stats.score(col("weight"), col("tf"), col("length"))
    doc_scores_df = (
        skew_aware_join(candidates_df, vocabulary_df, "term", spread_by=source.key)
        .groupBy(source.key)
        .agg(
            count("*"),
            *(F.min(col_name).alias(col_name) for col_name in distances),
            *(
                F.max(score / (1 + col(col_name))).alias(f"{col_name}_score")
                for col_name in distances
            ),
        )
    )
    result_cols = {
        name: _answer(distance_cols_by_query[name], query.operator)
        for name, query in queries.items()
    }
    return select_per_request(doc_scores_df, [source.key], result_cols).filter(
        col("score").isNotNull()
    )


def _answer(distance_cols: list[str], operator: Operator) -> dict[str, Column]:
    word_matches = [col(col_name).isNotNull() for col_name in distance_cols]
    is_match = (
        all_of(*word_matches)
        if operator == "and" and word_matches
        else any_of(*word_matches)
    )
    return {
        "edits": total(map(col, distance_cols)),
        "score": when(
            is_match,
            total(col(f"{col_name}_score") for col_name in distance_cols).cast(
                "double"
            ),
        ),
    }
