"""Expose a DataFrame as a searchable corpus with tokens, postings and term statistics.

Per-document values are computed within each row. Only corpus-wide statistics require a shuffle,
and they are partially aggregated in each task first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from siftyard.functions.columns import let
from siftyard.functions.scoring import bm25, idf
from siftyard.operators.analysis import STANDARD, Analyzer, TermPredicate
from siftyard.plans.evaluation import evaluate_once, union_all
from siftyard.plans.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Field:
    """A searchable view of a string column or, with ``many``, of an array of strings.

    Positions continue across array elements, but a phrase cannot span elements.
    """

    column: str
    analyzer: Analyzer = STANDARD
    many: bool = False

    def tokens(self) -> Column:
        """Return the row's tokens by position, with null at unused positions."""
        if not self.many:
            return self.analyzer.tokens(col(self.column))
        return flatten(transform(self.column, lambda text: self._element_tokens(text)))

    def elements(self) -> Column:
        """Return the array element index of each position, or null for a string column."""
        if not self.many:
            return lit(None).cast("array<int>")

        def repeat_index(text: Column, index: Column) -> Column:
            return array_repeat(index, size(self._element_tokens(text)))

        return flatten(transform(self.column, repeat_index))

    def analysed(self, **extractors: Callable[[Column], Column]) -> Column:
        """Tokenize once and return a struct with the result of each extractor on the tokens.

        The first field is ``length``: the number of positions with a term, or null if none has one.
        """

        def build_struct(tokens: Column) -> Column:
            raw_length = self.analyzer.length(
                array_compact(tokens) if self.many else tokens
            )
            length = let(raw_length, lambda count: when(count > 0, count)).alias(
                "length"
            )
            return struct(
                length, *(fn(tokens).alias(name) for name, fn in extractors.items())
            )

        return let(self.tokens(), build_struct)

    def _element_tokens(self, text: Column) -> Column:
        """Tokenize one array element. A null occupies as many positions as an empty string."""
        padding = array_repeat(
            lit(None).cast("string"), size(self.analyzer.tokens(lit("")))
        )
        return coalesce(self.analyzer.tokens(text), padding)


class FieldStats(NamedTuple):
    """The number of documents with at least one term in a field, and their mean length."""

    documents: int
    mean_length: float | None

    @staticmethod
    def of(length: Column) -> Column:
        """Aggregate document lengths into a ``(documents, mean_length)`` struct."""
        return struct(
            F.count(length).alias("documents"), avg(length).alias("mean_length")
        )

    def weight(self, doc_freq: Column | int) -> Column:
        """Return the inverse document frequency (IDF) of a term."""
        return idf(lit(self.documents), lit(doc_freq))

    def score(self, weight: Column, term_freq: Column, length: Column) -> Column:
        """Return the BM25 score of a term in one document."""
        return bm25(weight, term_freq, length, lit(self.mean_length).cast("double"))


class Corpus:
    """Documents with a unique ``key`` and named fields; plain names use the standard analyzer."""

    def __init__(
        self, df: DataFrame, key: str, fields: Mapping[str, Field] | Sequence[str]
    ):
        self.rows = df
        self.key = key
        self.spark = df.sparkSession
        self.fields = (
            fields if isinstance(fields, Mapping) else {f: Field(f) for f in fields}
        )

    def tokens(self, field_name: str) -> DataFrame:
        """Return ``(key, pos, term, token)``: each term in a field with its source token."""
        field = self.fields[field_name]
        df = self.rows.select(
            self.key, posexplode(field.tokens()).alias("pos", "token")
        )
        df = df.withColumn("term", col("token"))
        filters = list(field.analyzer.token_filters)
        while filters and not filters[0].expands:
            df = evaluate_once(df, term=filters.pop(0).rewrite(col("term")))
        if len(filters) == 1:
            df = df.withColumn("term", explode(filters[0].rewrite(col("term"))))
        elif filters:
            df = df.withColumn("term", explode(Analyzer(filters).terms(array("term"))))
        return df.filter(col("term").isNotNull()).select(
            self.key, "pos", "term", "token"
        )

    def postings(self, field_name: str) -> DataFrame:
        """Return ``(key, term, tf, positions, length)`` for each distinct term in each document."""
        return self.entries(field_name).drop("opens", "elements")

    def lengths(self, field_name: str) -> DataFrame:
        """Return ``(key, length)`` for each row with at least one term in the field."""
        analysed_df = evaluate_once(
            self.rows, _field=self.fields[field_name].analysed()
        )
        return analysed_df.select(self.key, "_field.length").dropna()

    def entries(self, field_name: str) -> DataFrame:
        """Return the ``postings`` with per-position ``elements`` indexes and an ``opens`` flag.

        Terms are sorted within each row, and each run of equal terms becomes one posting.
        ``opens`` marks the first posting of each document.
        """
        field = self.fields[field_name]
        positioned_df = evaluate_once(
            self.rows, _placed=field.analyzer.placed_terms(field.tokens())
        )
        term_positions = arrays_zip("_placed.term", "_placed.pos")
        sorted_df = evaluate_once(positioned_df, _sorted=sort_array(term_positions))
        arrays_df = evaluate_once(
            sorted_df, terms=col("_sorted.term"), places=col("_sorted.pos")
        )
        # Find the indexes where the term changes. Nulls sort first and precede the first boundary.
        run_boundaries = F.filter(
            sequence(lit(0), array_size("terms")),
            lambda index: ~get("terms", index).eqNullSafe(get("terms", index - 1)),
        )
        arrays_df = arrays_df.select(
            self.key, "terms", "places", field.elements().alias("element_at")
        )
        runs_df = evaluate_once(arrays_df, cuts=run_boundaries)
        positions = expr("slice(places, cuts[run] + 1, end - cuts[run])")
        elements = transform(positions, lambda pos: col("element_at")[pos])
        used_positions = array_distinct(
            F.slice("places", get("cuts", 0) + 1, array_size("places"))
        )
        return (
            evaluate_once(runs_df, length=array_size(used_positions))
            .select(
                "*",
                posexplode(F.slice("cuts", 2, array_size("cuts"))).alias("run", "end"),
            )
            .select(
                self.key,
                expr("terms[cuts[run]] AS term"),
                expr("end - cuts[run] AS tf"),
                positions.alias("positions"),
                (elements if field.many else col("element_at")).alias("elements"),
                "length",
                expr("run = 0 AS opens"),
            )
        )

    def frequencies(
        self, field_name: str, predicate: TermPredicate | None = None
    ) -> tuple[DataFrame, FieldStats]:
        """Return materialized ``(key, term, tf, length)`` for matching terms, and field stats."""
        if predicate:
            return self._picked_frequencies(self.fields[field_name], predicate)
        entries_df = self.entries(field_name).drop("positions", "elements")
        stats_expr = FieldStats.of(when(col("opens"), col("length")))
        tf_df, [stats] = materialize_with_metrics(
            entries_df, lambda df: df.drop("opens"), stats_expr
        )
        return tf_df, FieldStats(*stats)

    def term_statistics(self) -> DataFrame:
        """Return ``(field, term, doc_freq, total_freq, field_docs, avg_length, idf)`` for all fields."""
        term_counts_df = materialize(
            union_all(self._term_counts(name) for name in self.fields)
        )
        field_stats_df = term_counts_df.groupBy("field").agg(
            F.sum("documents").alias("field_docs"),
            (F.sum("lengths") / F.sum("documents")).alias("avg_length"),
        )
        joined_df = term_counts_df.drop("documents", "lengths").join(
            broadcast(field_stats_df), "field"
        )
        return joined_df.withColumn("idf", idf(col("field_docs"), col("doc_freq")))

    def _picked_frequencies(
        self, field: Field, predicate: TermPredicate
    ) -> tuple[DataFrame, FieldStats]:
        """Count the few matching terms, filtering each document before any sort or explode."""
        filtered_field = field.analysed(
            terms=lambda tokens: F.filter(field.analyzer.terms(tokens), predicate)
        )

        def count_terms(documents_df: DataFrame) -> DataFrame:
            tf = size("terms") - size(array_remove("terms", col("term")))
            exploded_df = documents_df.withColumn(
                "term", explode(array_distinct("terms"))
            )
            return exploded_df.select(self.key, "term", tf.alias("tf"), "length")

        df = evaluate_once(self.rows, _field=filtered_field).select(
            self.key, "_field.*"
        )
        tf_df, [stats] = materialize_with_metrics(
            df, count_terms, FieldStats.of(col("length"))
        )
        return tf_df, FieldStats(*stats)

    def _term_counts(self, field_name: str) -> DataFrame:
        """Aggregate counts per term, attributing each document and its length to its first term."""
        field = self.fields[field_name]
        all_terms = col("_field.terms")
        # Append the distinct terms to the full list so that one explode yields both frequencies.
        exploded_df = evaluate_once(
            self.rows, _field=field.analysed(terms=field.analyzer.terms)
        ).select(
            "_field.length",
            size(all_terms).alias("distinct_from"),
            posexplode(concat(all_terms, array_distinct(all_terms))).alias(
                "entry", "term"
            ),
        )
        is_distinct = expr("entry >= distinct_from")
        is_first = col("entry") == 0
        counts_df = exploded_df.groupBy("term").agg(
            count_if(is_distinct).alias("doc_freq"),
            count_if(~is_distinct).alias("total_freq"),
            count_if(is_first).alias("documents"),
            F.sum(when(is_first, col("length"))).alias("lengths"),
        )
        return counts_df.select(lit(field_name).alias("field"), "*")
