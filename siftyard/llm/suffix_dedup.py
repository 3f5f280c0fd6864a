"""Substring deduplication using a distributed, LCP-aware merge sort of suffixes.

Tasks sort the suffixes of their texts into runs, front-code them and shuffle them by bucket.
Loser trees merge each bucket's runs into one partition of a sparse suffix array, along with the
longest common prefix (LCP) lengths used to detect duplicates (Bingmann, Sanders and Schimek, 2020).

Each run is partitioned into a bounded number of buckets, so a large corpus is shuffled in several
levels and runs stay long. Suffixes already known to be duplicates are dropped before each shuffle,
so heavily duplicated text does not skew a single bucket.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from siftyard.llm.arrays import flatten_bytes, hash_integers
from siftyard.llm.frames import join_results, bytes_column, column, with_struct_fields
from siftyard.llm.suffix_runs import (
    ANCHOR_BYTES,
    SPAN_DTYPE,
    SuffixRuns,
    content_hashes,
    merge_spans,
)
from siftyard.plans.scratch import materialize
from siftyard.session import configured, shuffle_partitions
from siftyard.sources.tables import as_struct_type

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WINDOW_BYTES = 1_024
_MAX_ID = (1 << 63) - 1
# A route is hot if it would fill a quarter of a run, which equals this many sampled records.
_HOT_IN_SAMPLE, _MOST_HOT_ROUTES = 32, 1 << 20
_SPAN_SCHEMA = "id long, variant long, start int, end int"
# A shuffle block holds a run or, in its own negative bucket, spans that need no further merging.
_SHUFFLE_BLOCK_SCHEMA = "bucket long, sender long, run binary, spans binary"
_SHUFFLE_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "sender": pa.int64(),
        "run": pa.binary(),
        "spans": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_bytes: int = 100,
    run_size: int = 1 << 17,
    fan_out: int = 512,
) -> DataFrame:
    """Add the columns ``removed`` (duplicate byte spans) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier in the
    input: in a document with a smaller ID, or earlier in the same one. Spans are maximal and
    end-exclusive. They may split a multi-byte character, so ``kept`` is binary; use
    ``make_valid_utf8`` to convert it to a string.

    IDs are integers, and nulls sort last. Different texts with the same ID are ordered by hash.
    Duplicate rows are treated as one document, and each receives the same result.

    ``run_size`` is the number of suffixes that a task sorts or merges at once, and ``fan_out`` is
    the maximum number of buckets that one run is partitioned into. Neither affects the result.
    """
    if not ANCHOR_BYTES < min_bytes <= _MAX_WINDOW_BYTES or fan_out < 2:
        raise ValueError(
            f"need {ANCHOR_BYTES} < min_bytes <= {_MAX_WINDOW_BYTES} and fan_out > 1"
        )
    suffix_runs = SuffixRuns(min_bytes)
    content = bytes_column(text)
    doc_id = coalesce(column(key).cast("long"), lit(_MAX_ID))
    total_bytes, ids_are_unique = docs.agg(
        F.sum(length(content)), count_distinct(doc_id) == F.count("*")
    ).first()
    variant = lit(0).cast("long") if ids_are_unique else xxhash64(content)
    key_cols = [doc_id.alias("id"), variant.alias("variant")]
    texts = docs.select(*key_cols, content.alias("content"))
    texts = texts if ids_are_unique else texts.distinct()

    expected_suffixes = 2 * (total_bytes or 0) // (suffix_runs.reach + 2)
    buckets = max(
        expected_suffixes // run_size + 1, shuffle_partitions(docs.sparkSession)
    )
    spans = _find_repeated_spans(texts, suffix_runs, buckets, run_size, fan_out)
    spans_by_doc = spans.groupBy(struct("id", "variant").alias("identity")).agg(
        collect_list(struct("start", "end")).alias("removed")
    )
    # Runs are the job's largest dataset, so delete their shuffle files before shuffling the texts.
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        spans_by_doc = materialize(spans_by_doc)
    docs_with_spans = join_results(docs, struct(*key_cols), spans_by_doc)
    return with_struct_fields(docs_with_spans, _remove_spans(content, col("removed")))


def _find_repeated_spans(
    texts: DataFrame, suffix_runs: SuffixRuns, buckets: int, run_size: int, fan_out: int
) -> DataFrame:
    """Return possibly overlapping ``(id, variant, start, end)`` spans covering all duplicates."""
    widths = _level_widths(buckets, fan_out)
    blocks = _sort_and_partition_suffixes(
        texts, suffix_runs, run_size, buckets, widths[0]
    )
    for width, next_width in pairwise(widths):
        blocks = _merge_and_repartition_runs(blocks, suffix_runs, width, next_width)

    def extract_spans(bucket: pa.Table) -> pa.Table:
        if bucket["run"].null_count:
            spans = np.frombuffer(b"".join(bucket["spans"].to_pylist()), SPAN_DTYPE)
        else:
            spans, _ = suffix_runs.repeats(suffix_runs.merge(bucket["run"].to_pylist()))
        return pa.table(
            {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
        )

    return blocks.groupBy("bucket").applyInArrow(extract_spans, _SPAN_SCHEMA)


def _sort_and_partition_suffixes(
    texts: DataFrame, suffix_runs: SuffixRuns, run_size: int, buckets: int, width: int
) -> DataFrame:
    """Sort each task's suffixes into runs and partition them into the first-level buckets."""
    hot_routes = find_hot_routes(texts, suffix_runs, run_size)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in map(
            suffix_runs.sort,
            _iter_suffix_records(suffix_runs, hot_routes, run_size, batches),
        ):
            run["route"] %= buckets
            yield from _build_shuffle_blocks(suffix_runs, run, 0, width).to_batches()

    # After executor loss, buckets may hold blocks from different attempts of the same task. These
    # are consistent only if every attempt produces the same runs, regardless of input row order.
    return texts.sortWithinPartitions("id", "variant").mapInArrow(
        sort_partition, _SHUFFLE_BLOCK_SCHEMA
    )


def _merge_and_repartition_runs(
    blocks: DataFrame, suffix_runs: SuffixRuns, width: int, next_width: int
) -> DataFrame:
    """Merge each bucket's runs in ``width`` groups and repartition them into next-level buckets."""

    def merge_group(group: pa.Table) -> pa.Table:
        if group["run"].null_count:
            return group
        run = suffix_runs.merge(group["run"].to_pylist())
        return _build_shuffle_blocks(
            suffix_runs, run, group["bucket"][0].as_py(), next_width
        )

    salted_blocks = blocks.withColumn("sender", pmod("sender", lit(width)))
    return salted_blocks.groupBy("bucket", "sender").applyInArrow(
        merge_group, _SHUFFLE_BLOCK_SCHEMA
    )


def _level_widths(buckets: int, fan_out: int) -> list[int]:
    """Return the number of final buckets per bucket at each shuffle level, ending with 1."""
    levels = 1
    while fan_out**levels < buckets:
        levels += 1
    balanced_fan_out = next(n for n in range(1, fan_out + 1) if n**levels >= buckets)
    return [balanced_fan_out**level for level in reversed(range(levels))]


def find_hot_routes(
    texts: DataFrame, suffix_runs: SuffixRuns, run_size: int
) -> np.ndarray:
    """Return the sorted routes (partition keys) with enough distinct records to skew a bucket.

    Like the splitters in a sample sort, they come from a sample and only affect load balancing.
    """

    def hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_suffix_records(
            suffix_runs, np.zeros(0, np.uint32), run_size, batches
        ):
            routes = records["route"]
            hashes = content_hashes(records)
            yield pa.record_batch(
                {"route": routes.astype("i8"), "record": hashes.view("i8")}
            )

    sample = texts.sample(min(1.0, 4 * _HOT_IN_SAMPLE / run_size), seed=0)
    records = sample.mapInArrow(hash_records, "route long, record long").distinct()
    counts = records.groupBy("route").count()
    hot_routes = counts.where(col("count") >= _HOT_IN_SAMPLE).orderBy(
        desc("count"), "route"
    )
    return np.sort(
        hot_routes.limit(_MOST_HOT_ROUTES)
        .toArrow()["route"]
        .to_numpy()
        .astype(np.uint32)
    )


def _iter_suffix_records(
    suffix_runs: SuffixRuns,
    hot_routes: np.ndarray,
    run_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield the suffix records of all texts in chunks of roughly ``run_size``."""
    buffer, count = [], 0
    for batch in batches:
        doc_keys = batch["id"].to_numpy(), batch["variant"].to_numpy()
        for records in suffix_runs.cut(
            *flatten_bytes(batch["content"]), *doc_keys, hot_routes
        ):
            buffer.append(records)
            count += len(records)
            if count >= run_size:
                buffer, count = [np.concatenate(buffer)], 0
                yield buffer.pop()
    if count:
        yield np.concatenate(buffer)


def _build_shuffle_blocks(
    suffix_runs: SuffixRuns, run: np.ndarray, first_bucket: int, width: int
) -> pa.Table:
    """Partition a sorted run's unresolved records into blocks, plus one block of duplicate spans.

    The run's routes are relative to ``first_bucket``.
    """
    spans, is_resolved = suffix_runs.repeats(run)
    sender = int(hash_integers(run["id"] ^ run["variant"] ^ run["position"]).sum() >> 1)
    run = run[~is_resolved]
    partition_ids, run["route"] = np.divmod(run["route"], width)
    blocks = [
        {
            "bucket": first_bucket + partition_id * width,
            "sender": sender,
            "run": encoded_run,
        }
        for partition_id, encoded_run in suffix_runs.split(run, partition_ids)
    ]
    blocks.append({"bucket": ~sender, "sender": sender, "spans": spans.tobytes()})
    return pa.Table.from_pylist(blocks, _SHUFFLE_BLOCK_ARROW_SCHEMA)


def _remove_spans(content: Column, duplicate_spans: Column) -> Column:
    """Return a struct column of the merged spans and the bytes outside them."""
    schema = as_struct_type("removed array<struct<start:int, end:int>>, kept binary")

    def remove_from_doc(
        doc_bytes: pa.Scalar, doc_spans: pa.Scalar
    ) -> tuple[list, bytes]:
        doc_bytes = doc_bytes.as_py()
        if not doc_spans.is_valid:
            return [], doc_bytes
        spans = np.zeros(len(doc_spans), SPAN_DTYPE)
        spans["start"], spans["end"] = doc_spans.values.flatten()
        removed = merge_spans(spans)[["start", "end"]].tolist()
        gaps = pairwise([(0, 0), *removed, (len(doc_bytes), 0)])
        return removed, b"".join(doc_bytes[left[1] : right[0]] for left, right in gaps)

    @arrow_udf(schema)
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_doc, contents, spans),
            to_arrow_type(schema),
            size=len(contents),
        )

    return remove_spans_udf(content, duplicate_spans)
