"""Ranked full-text search.

``find_candidates`` scans the corpus, or a stored index, once for any number of queries and records
their term positions. Every score is then a column expression over that narrow table::

    candidates = find_candidates(
        corpus, {"juice": Query("name", "juice"), "apple": Query("name", "apple")}
    )
    score = demote(candidates["juice"].match(), candidates["apple"].matches(), 0.5)
    top_hits(candidates.rows, "product_id", score)

Statistics are per field and cover all documents with a term in it, regardless of later filters.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from siftyard.functions.columns import ColumnOrName, let, alias_columns, total
from siftyard.functions.numbers import array_sum
from siftyard.functions.phrases import PhraseWord, phrase_distances
from siftyard.functions.predicates import all_of, any_of
from siftyard.functions.scoring import dis_max_score
from siftyard.functions.text import highlight_words
from siftyard.operators.analysis import STANDARD, Analyzer
from siftyard.operators.corpus import Corpus, FieldStats
from siftyard.operators.stored_index import Searchable, StoredIndex
from siftyard.plans.evaluation import evaluate_constants, evaluate_once
from siftyard.plans.scratch import materialize_with_metrics

Operator = Literal["or", "and"]
# The alternative terms at each position of a query.
TermsByPosition = Mapping[int, tuple[str, ...]]

# The column that holds, for each searched field, its length and the positions of each query term.
_MATCH_DATA_COLUMN = "_notes"
# The position gap between array elements, large enough that no phrase can match across them.
_POSITION_INCREMENT_GAP = 1 << 32


@dataclass(frozen=True)
class Query:
    """Text to search for in a field, using the field's analyzer unless ``analyzer`` is given."""

    field: str
    text: str
    analyzer: Analyzer | None = None


class _TermStats(NamedTuple):
    """A query term's IDF, and its positions and BM25 score in each document that contains it."""

    weight: Column
    positions: Column
    score: Column


@dataclass(frozen=True)
class QueryScorer:
    """Builds score columns for one query from per-document match data.

    When a query position has alternative terms, the highest-scoring one is used.
    """

    slots: TermsByPosition
    terms: Mapping[str, _TermStats]
    length: Column
    field_size: FieldStats

    def matches(self, operator: Operator = "or") -> Column:
        """Return whether the field contains any ("or") or all ("and") of the query's words."""
        word_matches = [
            score.isNotNull() for score in self._per_word(lambda term: term.score)
        ]
        return (
            {"or": any_of, "and": all_of}[operator](*word_matches)
            if word_matches
            else lit(False)
        )

    def match(self, operator: Operator = "or") -> Column:
        """Return the summed BM25 scores of the matching query words."""
        scores = self._per_word(lambda term: term.score)
        return when(self.matches(operator), total(scores).cast("double"))

    def rarity(self) -> Column:
        """Return the summed IDF of the matching terms, for exact values that have no length."""
        weights = (
            when(term.score.isNotNull(), term.weight) for term in self.terms.values()
        )
        return when(self.matches(), total(weights).cast("double"))

    def phrase_distances(self, slop: int = 0) -> Column:
        """Return the distance of each phrase match of the query; 0 is an exact match."""
        offsets_by_terms: dict[tuple[str, ...], list[int]] = {}
        for offset, terms in self.slots.items():
            offsets_by_terms.setdefault(terms, []).append(offset)
        phrase = [
            PhraseWord(offsets, self._positions_of_any(terms))
            for terms, offsets in offsets_by_terms.items()
        ]
        return phrase_distances(phrase, slop) if phrase else array().cast("array<int>")

    def phrase(self, slop: int = 0) -> Column:
        """Return the phrase's BM25 score, where a match at distance d counts as 1 / (1 + d)."""
        weight = total(self._per_word(lambda term: term.weight))
        frequency = array_sum(
            transform(self.phrase_distances(slop), lambda d: 1 / (1 + d))
        )
        return let(
            frequency,
            lambda freq: when(
                freq > 0, self.field_size.score(weight, freq, self.length)
            ),
        )

    def _per_word(self, get_stat: Callable[[_TermStats], Column]) -> list[Column]:
        return [
            dis_max_score([get_stat(self.terms[t]) for t in terms])
            for terms in self.slots.values()
        ]

    def _positions_of_any(self, terms: Sequence[str]) -> Column:
        if len(terms) == 1:
            return self.terms[terms[0]].positions
        position_arrays = array_compact(
            array(*(self.terms[term].positions for term in terms))
        )
        return when(
            size(position_arrays) > 0,
            sort_array(array_distinct(flatten(position_arrays))),
        )


@dataclass(frozen=True)
class SearchCandidates:
    """The candidate documents of a search, and a scorer over them for each query."""

    rows: DataFrame
    evidence: Mapping[Hashable, QueryScorer]

    def __getitem__(self, query_name: Hashable) -> QueryScorer:
        return self.evidence[query_name]


def find_candidates(
    source: Searchable,
    queries: Mapping[Hashable, Query],
    keep: Sequence[str] = (),
    every_row: bool = False,
    where: Column | None = None,
) -> SearchCandidates:
    """Find the candidate documents for all queries in a single scan.

    Candidates contain at least one query term and satisfy ``where``. They are returned with their
    key and the ``keep`` columns. ``every_row`` also includes documents without any query term. To
    use these options, a stored index must be opened with its table, which candidates are joined to.
    """
    terms_by_query = analyse_queries(source, queries)
    sought = {}
    for name, query in queries.items():
        sought[query.field] = sorted(
            {*sought.get(query.field, ()), *_distinct_terms(terms_by_query[name])}
        )
    load_candidates = _scan_corpus if isinstance(source, Corpus) else _read_postings
    candidates_df, field_stats, doc_counts = load_candidates(
        source, sought, keep, every_row, where
    )
    doc_freqs = dict(zip(_field_terms(sought), doc_counts))

    # Each term is scored once, however many queries and clauses use it.
    term_stats, scores = {}, {}
    for (field, term), doc_freq in doc_freqs.items():
        match_data = col(_MATCH_DATA_COLUMN)[field]
        weight = field_stats[field].weight(doc_freq)
        positions, name = match_data.positions[term], f"_score_{len(scores)}"
        scores[name] = field_stats[field].score(
            weight, array_size(positions), match_data.length
        )
        term_stats[field, term] = _TermStats(weight, positions, col(name))

    def build_scorer(field: str, query_terms: TermsByPosition) -> QueryScorer:
        query_stats = {
            term: term_stats[field, term] for term in _distinct_terms(query_terms)
        }
        return QueryScorer(
            query_terms,
            query_stats,
            col(_MATCH_DATA_COLUMN)[field].length,
            field_stats[field],
        )

    return SearchCandidates(
        evaluate_once(candidates_df, **scores),
        {
            name: build_scorer(query.field, terms_by_query[name])
            for name, query in queries.items()
        },
    )


def highlight(
    df: DataFrame,
    text: ColumnOrName,
    query: str,
    analyzer: Analyzer = STANDARD,
    pre_tag: str = "<em>",
    post_tag: str = "</em>",
) -> DataFrame:
    """Add ``highlighted``, the full text with matching words wrapped in tags, and their ``hits``.

    A word matches if the analyzer's token filters turn it into one of the query's terms, so
    synonyms and other word forms are highlighted in their original spelling.
    """
    query_terms = _distinct_terms(
        _analyse_texts(df.sparkSession, analyzer, [query])[query]
    )
    highlighted = highlight_words(
        text,
        lambda words: analyzer.occurrences_of(words, query_terms).pos,
        pre_tag,
        post_tag,
    )
    return evaluate_once(df, _marked=highlighted).select(
        *df.columns, "_marked.hits", col("_marked.text").alias("highlighted")
    )


def analyse_queries(
    source: Searchable, queries: Mapping[Hashable, Query]
) -> dict[Hashable, TermsByPosition]:
    """Return each query's analysed terms by position."""
    if (
        unknown_fields := {query.field for query in queries.values()}
        - source.fields.keys()
    ):
        raise ValueError(
            f"there is no field {min(unknown_fields)!r}, only {', '.join(source.fields)}"
        )
    analyzers = {
        name: q.analyzer or source.fields[q.field].analyzer
        for name, q in queries.items()
    }
    texts = sorted({query.text for query in queries.values()})
    analysed = {
        analyzer: _analyse_texts(source.spark, analyzer, texts)
        for analyzer in set(analyzers.values())
    }
    return {
        name: analysed[analyzers[name]][query.text] for name, query in queries.items()
    }


def _analyse_texts(
    spark: SparkSession, analyzer: Analyzer, texts: list[str]
) -> dict[str, TermsByPosition]:
    """Return each text's terms by position, using the same expressions that analyse documents."""
    (analysed,) = evaluate_constants(
        spark,
        transform(lit(texts), lambda text: analyzer.occurrences(analyzer.tokens(text))),
    )
    return {
        text: {
            pos: tuple(
                sorted(term for term, term_pos in occurrences if term_pos == pos)
            )
            for _, pos in occurrences
        }
        for text, occurrences in zip(texts, analysed)
    }


def _distinct_terms(terms_by_position: TermsByPosition) -> list[str]:
    return sorted({term for terms in terms_by_position.values() for term in terms})


def _field_terms(sought: Mapping[str, list[str]]) -> list[tuple[str, str]]:
    return [(field, term) for field in sought for term in sought[field]]


def _document_frequencies(sought: Mapping[str, list[str]]) -> Column:
    """Return an aggregate that counts the documents containing each pair from ``_field_terms``."""
    counts = (
        count(col(_MATCH_DATA_COLUMN)[field].positions[term])
        for field, term in _field_terms(sought)
    )
    return array(*counts).cast("array<long>")


def _apply_position_gap(position: Column, element: Column) -> Column:
    return position + coalesce(element, lit(0)) * _POSITION_INCREMENT_GAP


def _scan_corpus(
    corpus: Corpus,
    sought: Mapping[str, list[str]],
    keep: Sequence[str],
    every_row: bool,
    where: Column | None,
) -> tuple[DataFrame, dict[str, FieldStats], list[int]]:
    """Materialize one narrow row per candidate, collecting corpus statistics in the same scan."""

    def get_term_positions(field_name: str, tokens: Column) -> Column:
        field = corpus.fields[field_name]
        occurrences = field.analyzer.occurrences_of(tokens, sought[field_name])
        return let(
            occurrences, lambda matches: _group_by_term(matches, field.elements())
        )

    match_data = {
        field: corpus.fields[field].analysed(
            positions=partial(get_term_positions, field)
        )
        for field in sought
    }
    field_matches = (
        size(col(_MATCH_DATA_COLUMN)[field].positions) > 0 for field in sought
    )
    is_candidate = any_of(lit(every_row), *field_matches) & (
        lit(True) if where is None else where
    )
    match_data_df = evaluate_once(
        corpus.rows, **{_MATCH_DATA_COLUMN: struct(*alias_columns(match_data))}
    )
    candidates_df, [doc_counts, *field_stats] = materialize_with_metrics(
        match_data_df.select(
            corpus.key, *keep, _MATCH_DATA_COLUMN, is_candidate.alias("_considered")
        ),
        lambda df: df.filter("_considered").drop("_considered"),
        _document_frequencies(sought),
        *(FieldStats.of(col(_MATCH_DATA_COLUMN)[field].length) for field in sought),
    )
    return (
        candidates_df,
        dict(zip(sought, map(FieldStats._make, field_stats))),
        doc_counts,
    )


def _group_by_term(occurrences: Column, elements: Column) -> Column:
    def build_position_map(element_indexes: Column) -> Column:
        def build_entry(term: Column) -> Column:
            positions = F.filter(
                occurrences, lambda occurrence: occurrence.term == term
            ).pos
            return struct(
                term,
                transform(
                    positions,
                    lambda pos: _apply_position_gap(pos, element_indexes[pos]),
                ),
            )

        return map_from_entries(
            transform(array_distinct(occurrences.term), build_entry)
        )

    return let(when(size(occurrences) > 0, elements), build_position_map)


def _read_postings(
    index: StoredIndex,
    sought: Mapping[str, list[str]],
    keep: Sequence[str],
    every_row: bool,
    where: Column | None,
) -> tuple[DataFrame, dict[str, FieldStats], list[int]]:
    """Materialize one narrow row per document with a query term, and join the table if needed."""
    needs_table = keep or every_row or where is not None
    if needs_table and index.table is None:
        raise ValueError(
            "an index holds only terms; open it with its table to use other columns"
        )

    def aggregate_match_data(field: str) -> Column:
        in_field = col("field") == field
        positions = zip_with(
            "positions", coalesce("elements", array()), _apply_position_gap
        )
        term_entries = collect_list(when(in_field, struct("term", positions)))
        length = F.max(when(in_field, col("length"))).alias("length")
        return struct(length, map_from_entries(term_entries).alias("positions")).alias(
            field
        )

    postings_by_doc = index.postings_of(sought).groupBy(index.key)
    match_data_df = postings_by_doc.agg(
        struct(*map(aggregate_match_data, sought)).alias(_MATCH_DATA_COLUMN)
    )
    candidates_df, [doc_counts] = materialize_with_metrics(
        match_data_df, lambda df: df, _document_frequencies(sought)
    )
    if needs_table:
        table_df = index.table if where is None else index.table.filter(where)
        join_type = "left" if every_row else "inner"
        candidates_df = table_df.select(index.key, *keep).join(
            candidates_df, index.key, join_type
        )
    return candidates_df, index.sizes(), doc_counts
