"""Vocabulary extraction: the distinct words of a text column, with their counts and stems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lower,
    posexplode,
    regexp_replace,
    sort_array,
    startswith,
    when,
)

from siftyard.functions.stemming import ADDED_SUFFIX_PATTERN, porter_stem
from siftyard.functions.text import split_words, words
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize
from siftyard.plans.skew import join_vocabulary


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Return ``(word, occurrences)`` for each distinct lowercased word."""
    tokens = df.select(explode(split_words(text_col)).alias("word"))
    return tokens.groupBy(lower("word").alias("word")).agg(
        count("*").alias("occurrences")
    )


def stem_vocabulary(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return ``(word, stem, occurrences, stem_doc_freq)``, stemming each distinct word once.

    ``stem_doc_freq`` is the number of rows containing any word with that stem. These words share
    the stem's root as a prefix, so they fall in one contiguous range of a row's sorted words. If
    neither neighbour has the prefix, a word is the only one with its stem in that row, and can be
    counted without shuffling the row key for deduplication.
    """
    stemmed_df = evaluate_once(word_counts(df, text_col), stem=porter_stem("word"))
    vocabulary = materialize(
        stemmed_df.withColumn("root", regexp_replace("stem", ADDED_SUFFIX_PATTERN, ""))
    )
    tokens = (
        evaluate_once(df, _words=sort_array(array_distinct(words(text_col))))
        .select(key, "_words", posexplode("_words").alias("_at", "word"))
        .selectExpr(
            key,
            "word",
            "get(_words, _at - 1) AS before",
            "get(_words, _at + 1) AS after",
        )
    )
    needs_dedup = startswith("before", "root") | startswith("after", "root")
    stem_counts = (
        join_vocabulary(tokens, vocabulary, spread_by=key)
        .withColumn("row", when(needs_dedup, col(key)))
        .groupBy("stem", "row")
        .agg(when(col("row").isNull(), count("*")).otherwise(1).alias("rows"))
        .groupBy("stem")
        .agg(F.sum("rows").alias("stem_doc_freq"))
    )
    joined_df = vocabulary.join(stem_counts, "stem")
    return joined_df.select("word", "stem", "occurrences", "stem_doc_freq")
