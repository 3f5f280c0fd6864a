"""A persisted inverted index, so that searches do not need to re-analyse the corpus."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    map_from_arrays,
    when,
)

from siftyard.functions.predicates import any_of
from siftyard.operators.analysis import TermPredicate
from siftyard.operators.changes import delete_by_key
from siftyard.operators.corpus import Corpus, Field, FieldStats
from siftyard.operators.requests import union_with_labels
from siftyard.plans.scratch import materialize
from siftyard.plans.sizes import estimate_size_bytes
from siftyard.session import scaled_partition_size
from siftyard.sources.tables import write_table
from siftyard.sources.versions import (
    current_version_path,
    mark_complete,
    next_version_path,
)

_BYTES_PER_BUCKET = 64 << 20
_FEWEST_BUCKETS = 4
_MOST_BUCKETS = 4_096
# Spark sizes tasks by shuffle bytes, but sort memory grows with row count, and postings are tiny.
_TASK_SHARE = 2 / 3
_SUMMARY = """
    sizes map<string, struct<documents:bigint, mean_length:double>>, buckets int, schema string"""


@dataclass(frozen=True)
class StoredIndex:
    """An index stored under ``path`` as Parquet tables: ``postings``, ``lengths`` and ``summary``.

    Postings are partitioned by field and term hash bucket, and sorted by term, so a search reads
    only the partitions and pages that contain its terms. Spark splits a skewed bucket across
    several tasks and files. Each posting includes its document's field length.

    ``fields`` must match those used to build the index, since they are also used to analyse
    queries. ``table`` is the source table, needed only by searches that filter on or return its
    columns.
    """

    spark: SparkSession
    path: str
    key: str
    fields: Mapping[str, Field]
    table: DataFrame | None = None

    @classmethod
    def build(cls, corpus: Corpus, folder: str) -> "StoredIndex":
        """Index the corpus. Once complete, the new index supersedes the one in ``folder``."""
        target_buckets = estimate_size_bytes(corpus.rows) // _BYTES_PER_BUCKET
        buckets = min(max(target_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)
        return cls._write(corpus, _entries(corpus), buckets, folder)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        key: str,
        fields: Mapping[str, Field],
        table: DataFrame | None = None,
    ) -> "StoredIndex":
        """Open the latest complete index in ``folder``."""
        if path := current_version_path(spark, folder):
            return cls(spark, path, key, fields, table)
        raise FileNotFoundError(f"{folder} holds no complete index")

    def refresh(
        self, table: DataFrame, touched: DataFrame, folder: str
    ) -> "StoredIndex":
        """Update the index incrementally, re-analysing only rows whose key is in ``touched``.

        Postings for all other rows are reused. Keys in ``touched`` that are missing from ``table``
        are deleted from the index. Once complete, the new index supersedes the one in ``folder``.
        """
        keys = materialize(touched.select(self.key).distinct())
        changed_df = materialize(table.join(keys, self.key, "left_semi"))
        unchanged_entries = delete_by_key(self._stored().drop("bucket"), keys, self.key)
        entries = unchanged_entries.unionByName(
            _entries(Corpus(changed_df, self.key, self.fields))
        )
        corpus = Corpus(table, self.key, self.fields)
        return self._write(corpus, entries, self._summary.buckets, folder)

    def all_postings(self) -> DataFrame:
        """Return all postings as ``(key, term, tf, positions, length, field)``."""
        return self._stored().drop("opens", "elements", "bucket")

    def postings_of(self, terms: Mapping[str, Collection[str]]) -> DataFrame:
        """Return ``Corpus.entries`` rows for each field's terms, scanning only their buckets."""

        def is_in(column: str, values: Mapping[str, Collection]) -> Column:
            return any_of(
                *((col("field") == f) & col(column).isin(*values[f]) for f in values)
            )

        num_buckets = self._summary.buckets
        buckets = {
            f: {crc32(term.encode()) % num_buckets for term in terms[f]} for f in terms
        }
        return (
            self._stored().filter(is_in("bucket", buckets)).filter(is_in("term", terms))
        )

    def postings(
        self, name: str, term_filter: TermPredicate | None = None
    ) -> DataFrame:
        """Return the same rows as ``Corpus.postings``, optionally filtered by term."""
        df = self.all_postings().filter(col("field") == name).drop("field")
        return df.filter(term_filter(col("term"))) if term_filter else df

    def lengths(self, name: str) -> DataFrame:
        """Return the same rows as ``Corpus.lengths``."""
        df = self.spark.read.parquet(f"{self.path}/lengths")
        return df.filter(col("field") == name).drop("field")

    def frequencies(
        self, name: str, term_filter: TermPredicate | None = None
    ) -> tuple[DataFrame, FieldStats]:
        """Return term frequencies and field statistics, as ``Corpus.frequencies`` does."""
        return self.postings(name, term_filter).drop("positions"), self.sizes()[name]

    def sizes(self) -> dict[str, FieldStats]:
        """Return the document count and mean length of each field."""
        return {name: FieldStats(*stats) for name, stats in self._summary.sizes.items()}

    @classmethod
    def _write(
        cls, corpus: Corpus, entries: DataFrame, buckets: int, folder: str
    ) -> "StoredIndex":
        path = next_version_path(corpus.spark, folder)
        sorted_df = _bucket_and_sort_entries(corpus, entries, buckets)
        with scaled_partition_size(corpus.spark, _TASK_SHARE):
            postings = write_table(
                sorted_df, f"{path}/postings", partition_by=["field", "bucket"]
            )
        lengths = postings.filter("opens").select("field", corpus.key, "length")
        length_cols = (
            when(col("field") == name, col("length")) for name in corpus.fields
        )
        field_stats = map_from_arrays(
            lit(list(corpus.fields)), array(*map(FieldStats.of, length_cols))
        )
        summary = write_table(lengths, f"{path}/lengths").agg(
            field_stats.alias("sizes"),
            lit(buckets).alias("buckets"),
            lit(postings.schema.toNullable().toDDL()).alias("schema"),
        )
        write_table(summary, f"{path}/summary")
        mark_complete(corpus.spark, path)
        return cls(corpus.spark, path, corpus.key, corpus.fields, corpus.rows)

    @cached_property
    def _summary(self) -> Row:
        return self.spark.read.schema(_SUMMARY).parquet(f"{self.path}/summary").first()

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self._summary.schema).parquet(
            f"{self.path}/postings"
        )


Searchable = Corpus | StoredIndex


def _entries(corpus: Corpus) -> DataFrame:
    return union_with_labels(
        {name: corpus.entries(name) for name in corpus.fields}, "field"
    )


def _bucket_and_sort_entries(
    corpus: Corpus, entries: DataFrame, buckets: int
) -> DataFrame:
    """Add a ``bucket`` column, rebalance by field and bucket, and sort each bucket by term.

    Every posting is shuffled, so rows are compacted first. The first position is a scalar, which
    avoids an array for the usual case of a term occurring once in a document. ``tf`` is recomputed
    from the positions after the shuffle, and the field name is encoded as an integer.
    """
    field_names = lit(list(corpus.fields))
    # Put columns that rarely change between rows first, so that they compress as a single run.
    compact_df = entries.select(
        when(col("tf") > 1, F.slice("positions", 2, col("tf") - 1)).alias("_later"),
        "elements",
        array_position(field_names, col("field")).cast("int").alias("_field"),
        (F.crc32("term") % buckets).cast("int").alias("bucket"),
        "opens",
        corpus.key,
        "length",
        col("positions")[0].alias("_first"),
        "term",
    )
    return (
        compact_df.hint("rebalance", "_field", "bucket")
        .withColumn("field", element_at(field_names, col("_field")))
        .sortWithinPartitions("field", "bucket", "term")
        .withColumn("positions", concat(array("_first"), coalesce("_later", array())))
        .withColumn("tf", array_size("positions"))
        .select(*entries.columns, "bucket")
    )
