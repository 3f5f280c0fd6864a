"""Training data preparation: label ids, vocabularies and fixed-length encodings."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    pandas_udf,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from siftyard.functions.text import words
from siftyard.operators.ordering import add_row_number
from siftyard.operators.vocabulary import word_counts
from siftyard.plans.skew import join_vocabulary
from siftyard.sources.files import read_settings_file

SEQUENCE_LENGTH = 128
PADDING_ID = 0


def build_label_index(df: DataFrame, group: str, label: str) -> DataFrame:
    """Return ``(group, label, label_id, examples)`` for each distinct label in each group."""
    grouped = df.dropna(subset=[group, label]).groupBy(group, label)
    return assign_label_ids(grouped.agg(count("*").alias("examples")), group, label)


def assign_label_ids(classes_df: DataFrame, group: str, label: str) -> DataFrame:
    """Add a zero-based ``label_id`` within each group. Rows must be unique by group and label."""
    numbered_df = add_row_number(classes_df, "_place", [label], [group])
    label_id = expr("int(_place - 1) AS label_id")
    return numbered_df.select(
        group, label, label_id, *classes_df.drop(group, label).columns
    )


def build_vocabulary(df: DataFrame, text: str) -> DataFrame:
    """Return ``(word, token_id, occurrences)``, with ids from 1 in descending frequency order."""
    numbered_df = add_row_number(
        word_counts(df, text), "place", [desc("occurrences"), "word"]
    )
    return numbered_df.selectExpr("word", "int(place) AS token_id", "occurrences")


def encode_words(
    df: DataFrame,
    key: str,
    text: str,
    vocabulary_df: DataFrame,
    length: int = SEQUENCE_LENGTH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode text as word tokens and return ``(key, *keep, input_ids, attention_mask, labels)``.

    The vocabulary, as returned by ``build_vocabulary``, may be of any size. Out-of-vocabulary words
    are skipped.
    """
    tokens_df = df.select(
        key,
        *keep,
        posexplode_outer(F.slice(words(text), 1, length)).alias("pos", "word")
    )
    known_token = when(col("token_id").isNotNull(), struct("pos", "token_id"))
    sequences_df = (
        join_vocabulary(tokens_df, vocabulary_df, spread_by=key)
        .groupBy(key, *keep)
        .agg(sort_array(collect_list(known_token)).token_id.alias("ids"))
    )
    return sequences_df.select(
        key, *keep, *_build_model_inputs(col("ids"), length, PADDING_ID)
    )


def encode_subwords(
    df: DataFrame,
    key: str,
    text: str,
    tokenizer_file: str,
    padding_id: int,
    length: int = SEQUENCE_LENGTH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode text with a model's own tokenizer, as saved by the ``tokenizers`` package.

    The output has the same columns as ``encode_words``.
    """
    tokenizer_json = read_settings_file(df.sparkSession, tokenizer_file)

    @pandas_udf("array<int>")
    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.enable_truncation(length)
        for texts in batches:
            yield pd.Series(
                [
                    encoding.ids
                    for encoding in tokenizer.encode_batch(list(texts.fillna("")))
                ]
            )

    sequences_df = df.select(key, *keep, tokenize(text).alias("ids"))
    return sequences_df.select(
        key, *keep, *_build_model_inputs(col("ids"), length, padding_id)
    )


def _build_model_inputs(ids: Column, length: int, padding_id: int) -> list[Column]:
    """Build right-padded ``input_ids``, ``attention_mask`` and ``labels`` columns.

    The labels equal the input ids because a language model learns to predict its input.
    """
    pad_length = length - size(ids)
    padded_ids = concat(ids, array_repeat(lit(padding_id), pad_length))
    mask = concat(array_repeat(lit(1), size(ids)), array_repeat(lit(0), pad_length))
    return [
        padded_ids.alias("input_ids"),
        mask.alias("attention_mask"),
        padded_ids.alias("labels"),
    ]
