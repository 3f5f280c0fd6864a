"""Pack rows into JSON arrays of bounded length."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame


def pack_json(
    df: DataFrame, json_col: Column, size: int, separator: str = ","
) -> DataFrame:
    """Pack rows into JSON arrays of 1 to ``size`` elements, returning ``(row_count, packed)``.

    Each row appears exactly once. Partitions are packed independently, so there is no shuffle and
    duplicate rows cannot cause skew. Each partition emits at most one partial array, and the number
    of partitions is capped at the number of full arrays, so the output has at most twice the
    minimum number of arrays. Strings are concatenated with Arrow kernels because grouping them in
    Spark would require a full shuffle.
    """

    def build_packed_batch(json_strings: pa.ChunkedArray) -> pa.RecordBatch:
        list_array = pa.ListArray.from_arrays(
            [0, len(json_strings)], json_strings.cast(pa.string()).combine_chunks()
        )
        packed = pc.binary_join_element_wise(
            "[", pc.binary_join(list_array, separator), "]", ""
        )
        return pa.record_batch({"row_count": [len(json_strings)], "packed": packed})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = pa.chunked_array([], pa.string())
        for batch in batches:
            buffer = pa.chunked_array([*buffer.chunks, batch.column(0)])
            while len(buffer) >= size:
                yield build_packed_batch(buffer[:size])
                buffer = buffer[size:]
        if len(buffer):
            yield build_packed_batch(buffer)

    json_df = df.select(json_col).coalesce(max(1, df.count() // size))
    return json_df.mapInArrow(pack_partition, "row_count bigint, packed string")
