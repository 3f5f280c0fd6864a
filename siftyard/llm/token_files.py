"""Read and write a tokenized corpus as flat files that a trainer can memory-map.

Each shard holds a range of documents sorted by ID, in three little-endian files:

* ``.tokens``: concatenated token IDs, as unsigned 16-bit integers if they fit, otherwise 32-bit;
* ``.offsets``: unsigned 64-bit start offsets of the documents, followed by the final end offset;
* ``.docs``: signed 64-bit document IDs. Documents with a null ID come last and have no entry.

The Parquet table ``manifest`` lists the shards. Its ``base`` column, the prefix sum of shard sizes,
is each shard's global token offset. Every task attempt writes under a unique name. The manifest is
written last and lists only successful attempts, so executor loss cannot corrupt a shard.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from siftyard.llm.arrays import iter_blocks
from siftyard.llm.encoding import Encoder, Vocabulary
from siftyard.llm.frames import column, text_column
from siftyard.operators.ordering import add_prefix_sum
from siftyard.plans.scratch import materialize
from siftyard.sources.files import exists, qualify_path
from siftyard.sources.tables import write_table

_PARTS = ("tokens", "offsets", "docs")
_SHARD = "shard int, name string, token_bytes int, documents long, tokens long"
_TEXT_BYTES_AT_ONCE = 4 << 20
_TOKENS_AT_ONCE = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write the shards and return their manifest.

    Executors write to ``folder`` through Arrow, so it must be on a shared mount, HDFS, S3 or GCS.
    It must not already contain a corpus. A null or empty text is encoded as just ``end_id``.
    Duplicate rows are preserved. Document IDs are integers and nulls sort last; rows with the same
    ID are ordered by a hash of the text.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_file(tokenizer_file)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    # The input partition ID is the final tiebreaker, so even duplicates can be split across ranges.
    sort_keys = asc_nulls_last("id"), xxhash64("text")
    sorted_docs = (
        docs.select(
            column(key).cast("long").alias("id"), text_column(text).alias("text")
        )
        .withColumn("reader", spark_partition_id())
        .repartitionByRange(*sort_keys, "reader")
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shard, qualify_path(spark, folder), vocabulary, end_id
    )
    shards = materialize(sorted_docs.mapInArrow(write_partition, _SHARD))
    return write_table(
        add_prefix_sum(shards, "base", col("tokens"), "shard"), f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    With ``as_bytes``, ``ids`` is a binary value of little-endian 32-bit integers, not an array.
    Files on a mounted file system are memory-mapped; other file systems use range reads.
    """
    manifest = spark.read.schema(f"{_SHARD}, base long").parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    read_partition = partial(_read_shards, qualify_path(spark, folder), as_bytes)
    return manifest.repartitionById(max(manifest.count(), 1), "shard").mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _write_shard(
    folder: str, vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = Encoder(vocabulary)
    name = f"shard-{shard:07d}-{uuid.uuid4().hex[:12]}"
    token_bytes = 2 if max(vocabulary.largest_id, end_id) < 1 << 16 else 4
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    num_docs = num_tokens = 0
    with ExitStack() as stack:
        streams = (fs.open_output_stream(f"{path}/{name}.{ext}") for ext in _PARTS)
        tokens_file, offsets_file, docs_file = map(stack.enter_context, streams)
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            num_docs += len(batch)
            docs_file.write(batch["id"].drop_null().to_numpy().astype("<i8"))
            for block in iter_blocks(batch["text"], _TEXT_BYTES_AT_ONCE):
                ids, offsets = encoder.encode(block)
                tokens_file.write(
                    np.insert(ids, offsets[1:], end_id).astype(f"<u{token_bytes}")
                )
                offsets_file.write(
                    (num_tokens + offsets + np.arange(len(offsets)))[1:].astype("<u8")
                )
                num_tokens += len(ids) + len(block)
    yield pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "name": [name],
            "token_bytes": pa.array([token_bytes], pa.int32()),
            "documents": [num_docs],
            "tokens": [num_tokens],
        }
    )


def _read_shards(
    folder: str, as_bytes: bool, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with ExitStack() as stack:
            files = (
                stack.enter_context(open_file(f"{path}/{shard['name']}.{ext}"))
                for ext in _PARTS
            )
            yield from _read_shard(shard, *files, as_bytes)


def _read_shard(
    shard: dict,
    tokens: pa.NativeFile,
    offsets_file: pa.NativeFile,
    docs_file: pa.NativeFile,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    token_bytes = shard["token_bytes"]
    offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
    if (
        len(offsets) != shard["documents"] + 1
        or tokens.size() != token_bytes * shard["tokens"]
    ):
        raise OSError(f"{shard['name']} does not have the size that the manifest gives")
    non_null_ids = pa.array(np.frombuffer(docs_file.read(), "<i8"))
    doc_ids = pa.concat_arrays(
        [non_null_ids, pa.nulls(shard["documents"] - len(non_null_ids), pa.int64())]
    )
    start = 0
    while start < len(doc_ids):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + _TOKENS_AT_ONCE) - 1
        )
        batch_offsets = (offsets[start : end + 1] - offsets[start]).astype(np.int32)
        ids = np.frombuffer(
            tokens.read_buffer(token_bytes * int(batch_offsets[-1])), f"<u{token_bytes}"
        ).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": shard["base"] + offsets[start:end],
                "n_tokens": np.diff(batch_offsets).astype(np.int64),
                "ids": _split_ids_by_document(ids, batch_offsets, as_bytes),
            }
        )
        start = end


def _split_ids_by_document(
    ids: np.ndarray, cuts: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(cuts, ids.view(np.int32))
    buffers = [None, pa.py_buffer(cuts * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)
