"""Exact deduplication using Grace hashing.

Records are spilled to a shared table and partitioned by content hash. Each bucket is loaded into
a size-bounded open-addressing hash table. Overflow records are spilled again and repartitioned
with a different hash until none remain. Hashes are used only for placement: texts are compared
byte for byte.

Duplicates are pre-aggregated within each input batch before the first spill to limit skew. Even a
text that makes up a third of the corpus sends only one record per batch to its bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from siftyard.llm.frames import bytes_column, column, packed
from siftyard.plans.evaluation import union_all
from siftyard.plans.scratch import materialize
from siftyard.session import shuffle_partitions

# Memory overhead per hash table entry, excluding its content.
_ENTRY_BYTES = 256
_FREE = _OVERFLOW = -1
_RECORD = ("record", "id", "copies", "content", "weight")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    normalize: Callable[[bytes], bytes] = bytes,
    table_bytes: int = 64 << 20,
    max_buckets: int = 1 << 22,
) -> DataFrame:
    """Return all rows with the text dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Texts are duplicates if their UTF-8 bytes are equal after ``normalize``; pass ``bytes.lower`` to
    ignore ASCII case. The row with the largest id in each group is kept, and null ids rank lowest.
    Exactly one row is kept even when there are ties, such as fully identical rows.

    ``table_bytes`` limits the size of each hash table, though a table always accepts its first text
    regardless of length. ``max_buckets`` limits the fan-out per level. Neither affects the result.
    """
    records = docs.select(
        packed(docs, [text, "keep_id", "group_size", "kept"]),
        monotonically_increasing_id().alias("record"),
        column(key).alias("id"),
        lit(1).cast("long").alias("copies"),
        bytes_column(text).alias("content"),
    )
    schema = records.schema.toNullable().add("weight", "long").add("leader", "long")
    preaggregated = materialize(
        records.mapInArrow(partial(_deduplicate_within_batches, normalize), schema)
    )
    representatives = preaggregated.filter(col("record") == col("leader")).select(
        *_RECORD
    )
    results = union_all(
        _deduplicate_spill_levels(representatives, table_bytes, max_buckets)
    )
    return (
        preaggregated.select("document", "record", "leader")
        .join(results.toDF("leader", "keep_id", "group_size", "winner"), "leader")
        .select(
            "document.*", "keep_id", "group_size", expr("record = winner").alias("kept")
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: Any
) -> DataFrame:
    """Return the original rows that ``find_exact_duplicates`` keeps with the given options."""
    packed_docs = docs.select(
        packed(docs, []), column(key).alias("doc_id"), column(text).alias("text")
    )
    return (
        find_exact_duplicates(packed_docs, **options)
        .filter("kept")
        .select("document.*")
    )


class DuplicateCountTable:
    """An open-addressing hash table with linear probing that counts duplicates by content.

    After the first overflow, all new keys are rejected. Each key is therefore either fully counted
    in this table or not counted at all.
    """

    def __init__(self, budget: int, hasher: Callable[[bytes], int] = hash):
        self._slots = [_FREE] * (2 * (budget // _ENTRY_BYTES) + 3)
        self._room, self._hasher = budget, hasher
        self._contents: list[bytes] = []
        self._copies: list[int] = []
        self._best: list[tuple] = []

    def add(self, record: int, doc_id: object, copies: int, content: bytes) -> int:
        """Count a record and return its entry index, or -1 if its content is new and does not fit."""
        slot = self._hasher(content) % len(self._slots)
        while (entry := self._slots[slot]) != _FREE and self._contents[
            entry
        ] != content:
            slot = (slot + 1) % len(self._slots)
        rank = (doc_id is not None, doc_id, record)
        if entry != _FREE:
            self._copies[entry] += copies
            self._best[entry] = max(self._best[entry], rank)
            return entry
        self._room -= len(content) + _ENTRY_BYTES
        if self._room < 0 and self._contents:
            return _OVERFLOW
        self._slots[slot] = len(self._contents)
        self._contents.append(content)
        self._copies.append(copies)
        self._best.append(rank)
        return self._slots[slot]

    def verdicts(self, entries: list[int], id_type: pa.DataType) -> dict[str, pa.Array]:
        """Return each entry's group size and the document id and record id of the row to keep."""
        return {
            "id": pa.array([self._best[entry][1] for entry in entries], id_type),
            "copies": pa.array([self._copies[entry] for entry in entries], pa.int64()),
            "winner": pa.array([self._best[entry][2] for entry in entries], pa.int64()),
        }


def _add_batch(
    table: DuplicateCountTable, batch: pa.RecordBatch, contents: list[bytes]
) -> list[int]:
    columns = (batch[name].to_pylist() for name in ("record", "id", "copies"))
    return list(map(table.add, *columns, contents))


def _deduplicate_within_batches(
    normalize: Callable[[bytes], bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each row to its in-batch representative (``leader``). Only representatives keep content."""
    for batch in batches:
        contents = [normalize(content.as_py()) for content in batch["content"]]
        entry_sizes = [len(content) + _ENTRY_BYTES for content in contents]
        table = DuplicateCountTable(sum(entry_sizes))
        results = table.verdicts(_add_batch(table, batch, contents), batch["id"].type)
        is_duplicate = results["winner"].to_numpy() != batch["record"].to_numpy()
        yield pa.record_batch(
            {
                "document": batch["document"],
                "record": batch["record"],
                "id": results["id"],
                "copies": results["copies"],
                "content": pa.array(contents, pa.binary(), mask=is_duplicate),
                "weight": pa.array(entry_sizes, pa.int64()),
                "leader": results["winner"],
            }
        )


def _deduplicate_spill_levels(
    spilled: DataFrame, table_bytes: int, max_buckets: int
) -> Iterator[DataFrame]:
    """Yield deduplication results for each partitioning level until no spilled records remain."""
    schema = spilled.schema.toNullable().add("winner", "long")
    for level in count():
        total_bytes = spilled.agg(F.sum("weight")).first()[0] or 0
        if level and not total_bytes:
            return
        target_buckets = 2 * total_bytes // table_bytes + 1
        num_buckets = min(
            max(target_buckets, shuffle_partitions(spilled.sparkSession)), max_buckets
        )
        partitioned = spilled.repartition(num_buckets, xxhash64(lit(level), "content"))
        results = materialize(
            partitioned.mapInArrow(partial(_deduplicate_bucket, table_bytes), schema)
        )
        yield results.filter(col("winner").isNotNull()).select(
            "record", "id", "copies", "winner"
        )
        spilled = results.filter(col("winner").isNull()).select(*_RECORD)


def _deduplicate_bucket(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records that overflow the hash table, then deduplication results for the rest."""
    table, inserted = DuplicateCountTable(budget), []
    for batch in batches:
        entries = np.array(_add_batch(table, batch, batch["content"].to_pylist()))
        is_inserted = entries != _OVERFLOW
        overflow = batch.filter(~is_inserted)
        yield overflow.append_column("winner", pa.nulls(len(overflow), pa.int64()))
        inserted.append(
            (
                batch["record"].to_numpy()[is_inserted],
                entries[is_inserted],
                batch.schema,
            )
        )
    for record_ids, entries, schema in inserted:
        null_columns = {
            field.name: pa.nulls(len(record_ids), field.type) for field in schema
        }
        results = table.verdicts(entries.tolist(), schema.field("id").type)
        yield pa.record_batch(null_columns | {"record": record_ids} | results)
