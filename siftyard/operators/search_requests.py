"""Declarative requests for common search types, for callers that do not need custom scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from siftyard.functions.predicates import any_of
from siftyard.functions.scoring import dis_max_score, bool_score
from siftyard.operators.analysis import KEYWORD
from siftyard.operators.facets import Metrics, Scope, stats, terms_facet
from siftyard.operators.ranking import top_hits, top_hits_per_request
from siftyard.operators.search import SearchCandidates, Operator, Query, find_candidates
from siftyard.operators.stored_index import Searchable
from siftyard.plans.scratch import materialize


@dataclass(frozen=True)
class SearchRequest:
    """A paginated text search over one or more fields.

    A field matches if it contains any of the words, or all of them if ``operator`` is "and".
    Setting ``slop`` makes it a phrase query, where 0 requires an exact match. Each field's score is
    multiplied by its entry in ``boosts``. A document's score is its highest field score plus
    ``tie_breaker`` times the others.
    """

    text: str
    fields: Sequence[str] = ("name",)
    boosts: Sequence[float] = ()
    operator: Operator = "or"
    slop: int | None = None
    tie_breaker: float = 0.0
    size: int = 10
    offset: int = 0

    def __post_init__(self) -> None:
        if len(self.boosts) > len(self.fields):
            raise ValueError("there are more boosts than fields")

    def queries(self) -> list[Query]:
        """Return one query per field."""
        return [Query(field, self.text) for field in self.fields]

    def score(self, candidates: SearchCandidates) -> Column:
        """Build the score column from the ``find_candidates`` result for this request's queries."""
        scorers = (candidates[query] for query in self.queries())
        scores = [
            (
                scorer.match(self.operator)
                if self.slop is None
                else scorer.phrase(self.slop)
            )
            * boost
            for scorer, boost in zip_longest(scorers, self.boosts, fillvalue=1.0)
        ]
        return dis_max_score(scores, self.tie_breaker)


@dataclass(frozen=True)
class FacetedRequest:
    """A boolean query with an optional filter, and facets to compute over all matching documents.

    Clauses are scored by BM25 on analysed fields and by IDF on keyword fields. Without a ``must``
    clause, at least one ``should`` clause has to match. ``where`` is a SQL predicate on the table;
    it is applied before ranking and does not affect scores. ``facets`` names scalar or array
    columns, and ``measure`` names a numeric column to compute statistics for in each bucket.
    """

    must: Sequence[Query] = ()
    should: Sequence[Query] = ()
    must_not: Sequence[Query] = ()
    where: str | None = None
    facets: Sequence[str] = ()
    measure: str | None = None
    size: int = 10
    facet_size: int = 10


@dataclass(frozen=True)
class ResultPage:
    """The top hits with their ``total_hits`` count, and the buckets of each facet."""

    hits: DataFrame
    facets: Mapping[str, DataFrame]


def execute_faceted_search(source: Searchable, request: FacetedRequest) -> ResultPage:
    """Find and score the matches once, then compute the top hits and all facets from them."""
    if not request.must and not request.should:
        raise ValueError("a request needs a clause that must or should match")
    keep_cols = list(dict.fromkeys(filter(None, [*request.facets, request.measure])))
    queries = {
        query: query for query in (*request.must, *request.should, *request.must_not)
    }
    where = expr(request.where) if request.where else None
    candidates = find_candidates(source, queries, keep=keep_cols, where=where)

    def score_clause(query: Query) -> Column:
        is_keyword = source.fields[query.field].analyzer is KEYWORD
        return candidates[query].rarity() if is_keyword else candidates[query].match()

    score = bool_score(
        must=list(map(score_clause, request.must)),
        should=list(map(score_clause, request.should)),
        must_not=[candidates[query].matches() for query in request.must_not],
    )
    scored_df = candidates.rows.select(source.key, *keep_cols, score.alias("score"))
    matches_df = materialize(scored_df.filter(col("score").isNotNull()))

    def build_metrics(scope: Scope) -> Metrics:
        return stats(scope(request.measure), request.measure) if request.measure else {}

    def build_facet(column: str) -> DataFrame:
        is_array = isinstance(matches_df.schema[column].dataType, ArrayType)
        return terms_facet(
            matches_df,
            column,
            size=request.facet_size,
            many=is_array,
            metrics=build_metrics,
        )

    hits_df = top_hits(
        matches_df.select(source.key, "score"), source.key, col("score"), request.size
    )
    return ResultPage(
        hits_df, {column: build_facet(column) for column in request.facets}
    )


def execute_search_requests(
    source: Searchable, requests: Mapping[str, SearchRequest], where: str | None = None
) -> DataFrame:
    """Run all requests in a single scan, returning ``(request, rank, key, score, total_hits)``.

    ``where`` is a SQL predicate on the table that every hit must satisfy.
    """
    queries = {
        query: query for request in requests.values() for query in request.queries()
    }
    candidates = find_candidates(source, queries, where=expr(where) if where else None)
    scores = {name: request.score(candidates) for name, request in requests.items()}
    rank_ranges = {
        name: (r.offset + 1, r.offset + r.size) for name, r in requests.items()
    }
    page_filters = (
        (col("request") == name) & col("rank").between(*rank_ranges[name])
        for name in rank_ranges
    )
    max_rank = max(last_rank for _, last_rank in rank_ranges.values())
    return top_hits_per_request(candidates.rows, source.key, scores, max_rank).filter(
        any_of(*page_filters)
    )
