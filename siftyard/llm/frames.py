"""Helpers for reading document columns and adding result columns without name collisions."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from siftyard.llm.arrays import BLOCK_BYTES, iter_blocks
from siftyard.sources.tables import as_struct_type


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains dots."""
    return col(f"`{name.replace('`', '``')}`")


def text_column(name: str) -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def bytes_column(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column(name), lit("")).cast("binary")


def document_identity(key: str, text: str) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text share an identity.
    """
    # Keep the hash nullable, as it is once materialized, so that joins do not need a cast that
    # would hide their partitioning from the planner.
    text_hash = when(column(text).isNotNull(), xxhash64(column(text)))
    return struct(column(key).alias("id"), text_hash.alias("variant"))


def columns_except(docs: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in excluded}
    return [name for name in docs.columns if name.lower() not in excluded]


def packed(docs: DataFrame, excluded: Iterable[str]) -> Column:
    """Pack all columns not in ``excluded`` into a ``document`` struct.

    Nesting them avoids name collisions with intermediate columns.
    """
    return struct(*map(column, columns_except(docs, excluded))).alias("document")


def join_results(docs: DataFrame, identity: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``identity``, onto ``docs``."""
    result_columns = columns_except(results, ["identity"])
    keyed_docs = docs.select(identity.alias("identity"), packed(docs, result_columns))
    return keyed_docs.join(results, "identity", "left").select(
        "document.*", *result_columns
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once even if several filters use them."""
    fields = inline(array(struct_column))
    return docs.select(
        *map(column, columns_except(docs, docs.select(fields).columns)), fields
    )


def map_text_blocks(
    function: Callable[[list[str]], Sequence[tuple]],
    text: Column,
    fields: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to blocks of texts and return a struct column with schema ``fields``.

    ``function`` must return one tuple per input text.
    """
    schema = as_struct_type(fields)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def process_blocks(texts: pa.Array) -> pa.Array:
        chunks = (
            function(block.to_pylist()) for block in iter_blocks(texts, block_bytes)
        )
        return pa.chunked_array(list(chunks), arrow_type).combine_chunks()

    return process_blocks(text)
