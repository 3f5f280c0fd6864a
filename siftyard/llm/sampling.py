"""Size-limited text samples for training the small models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    octet_length,
    xxhash64,
)

from siftyard.llm.frames import column, text_column
from siftyard.plans.scratch import materialize


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    label_values: Sequence[int],
    *,
    key: str,
    text: str,
    max_rows: int,
    max_bytes: int,
) -> list[list[str]]:
    """Sample distinct, untruncated texts by hash, up to ``max_rows`` and ``max_bytes`` per label.

    ``labels`` has two columns, an id and a label. Only the sampled texts are shuffled or collected.
    """
    hashed = _select_hash_and_size(docs, text, column(key).alias("id"))
    labelled = materialize(hashed.join(labels.toDF("id", "label"), "id").drop("id"))
    label_hashes = [
        _select_sample_hashes(
            labelled.filter(col("label") == label), max_rows, max_bytes
        )
        for label in label_values
    ]
    texts_by_hash = _fetch_texts_by_hash(
        docs, text, [text_hash for hashes in label_hashes for text_hash in hashes]
    )
    return [
        [texts_by_hash[text_hash] for text_hash in hashes] for hashes in label_hashes
    ]


def sample_texts(
    docs: DataFrame, *, text: str, max_rows: int, max_bytes: int
) -> list[str]:
    """Sample distinct, untruncated texts by hash, up to ``max_rows`` and ``max_bytes``."""
    hashes = _select_sample_hashes(
        _select_hash_and_size(docs, text), max_rows, max_bytes
    )
    texts_by_hash = _fetch_texts_by_hash(docs, text, hashes)
    return [texts_by_hash[text_hash] for text_hash in hashes]


def _select_hash_and_size(docs: DataFrame, text: str, *extra_cols: Column) -> DataFrame:
    content = text_column(text)
    return docs.select(
        xxhash64(content).alias("draw"), octet_length(content).alias("n"), *extra_cols
    )


def _select_sample_hashes(
    hashed: DataFrame, max_rows: int, max_bytes: int
) -> list[int]:
    hashes = []
    for text_hash, size in (
        hashed.select("draw", "n").distinct().orderBy("draw").take(max_rows)
    ):
        if size <= max_bytes:
            hashes.append(text_hash)
            max_bytes -= size
    return hashes


def _fetch_texts_by_hash(
    docs: DataFrame, text: str, hashes: list[int]
) -> dict[int, str]:
    hash_array = from_json(lit(str(hashes)), "array<long>")
    join_keys = docs.sparkSession.range(1).select(explode(hash_array).alias("draw"))
    texts = docs.select(xxhash64(text_column(text)).alias("draw"), text_column(text))
    return dict(
        texts.join(broadcast(join_keys), "draw", "left_semi").distinct().collect()
    )
