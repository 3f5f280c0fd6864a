"""Exact top-k search for a table of queries against a corpus.

Joining queries to postings by term would pair every query that contains a common word with every
document that contains it. Instead, the terms of each query and document are sorted by descending
document frequency and expanded into prefixes, one ending at each term.

A document's full score for a query depends only on the two prefixes that end at their rarest shared
term. A prefix that ends at a common term contains only common terms, so few distinct ones exist.
Queries with equal prefixes share the work, and among documents with equal prefixes only the first k
can be hits. Both sides therefore shrink most where the join fan-out would be largest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from siftyard.operators.corpus import Corpus, Field, FieldStats
from siftyard.operators.ranking import relevance_order, top_per_group
from siftyard.operators.stored_index import Searchable
from siftyard.plans.scratch import materialize
from siftyard.plans.skew import skew_aware_join


def batch_search(
    source: Searchable, field: str, queries_df: DataFrame, text: str, size: int = 10
) -> DataFrame:
    """Return the top matches for each distinct query text as ``(text, rank, key, score)``.

    A document matches if it contains any query term. Its score is the sum of the BM25 scores of the
    distinct matching terms.
    """
    key = source.key
    order_by = relevance_order("score", source.key)
    distinct_queries_df = (
        queries_df.select(text).filter(col(text).isNotNull()).distinct()
    )
    query_corpus = Corpus(
        distinct_queries_df, text, {field: Field(text, source.fields[field].analyzer)}
    )
    query_terms_df = materialize(query_corpus.postings(field).select(text, "term"))
    postings_df, field_stats = source.frequencies(field)
    doc_freqs_df = postings_df.groupBy("term").agg(count("*").alias("doc_freq"))
    vocabulary_df = materialize(
        doc_freqs_df.join(query_terms_df.select("term").distinct(), "term")
    )

    doc_prefixes_df = _build_term_prefixes(
        postings_df, vocabulary_df, key, "tf", "length"
    )
    candidates_df = materialize(
        top_per_group(doc_prefixes_df, ["term", "part"], [key], size)
    )
    query_prefixes_df = _build_term_prefixes(query_terms_df, vocabulary_df, text)
    query_prefixes_df = materialize(
        query_prefixes_df.select(text, "term", col("part.term").alias("sought"))
    )

    pairs_df = skew_aware_join(
        candidates_df, query_prefixes_df.drop(text).distinct(), "term", spread_by=key
    )
    scored_df = pairs_df.select(
        "sought", key, _score_shared_terms(field_stats).alias("score")
    )
    hits_df = query_prefixes_df.join(
        top_per_group(scored_df, ["sought"], order_by, size), "sought"
    )
    full_scores_df = hits_df.groupBy(text, key).agg(F.max("score").alias("score"))
    return top_per_group(full_scores_df, [text], order_by, size).select(
        text, "rank", key, "score"
    )


def _build_term_prefixes(
    terms_df: DataFrame, vocabulary_df: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Return ``(key, term, part)`` for each in-vocabulary term.

    ``part`` is the array of the key's terms up to and including this one, most frequent first.
    """
    entry = struct("doc_freq", "term", *extra_cols)
    return (
        skew_aware_join(terms_df, vocabulary_df, "term", spread_by=key)
        .groupBy(key)
        .agg(sort_array(collect_list(entry), asc=False).alias("entries"))
        .select(key, "entries", posexplode("entries.term").alias("last", "term"))
        .select(key, "term", F.slice("entries", 1, col("last") + 1).alias("part"))
    )


def _score_shared_terms(field_stats: FieldStats) -> Column:
    """Sum BM25 over terms in both the document prefix (``part``) and query prefix (``sought``)."""

    def add_term_score(acc: Column, entry: Column) -> Column:
        return acc + field_stats.score(
            field_stats.weight(entry.doc_freq), entry.tf, entry.length
        )

    shared_terms = F.filter("part", lambda entry: array_contains("sought", entry.term))
    return aggregate(shared_terms, lit(0.0), add_term_score)
