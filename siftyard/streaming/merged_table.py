"""A keyed, merge-on-read Parquet table for streaming upserts."""

from collections.abc import Callable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftyard.sources.files import glob_paths, size_in_bytes
from siftyard.sources.tables import as_struct_type, empty_table
from siftyard.sources.versions import mark_complete
from siftyard.streaming.ownership import claim_output

# Compact once pending deltas reach this fraction of the snapshot size, or this segment count.
_REWRITE_AT_SHARE, _MOST_PENDING = 0.25, 100


class _TableSegment(NamedTuple):
    """A table directory holding either a full snapshot or the delta of one batch."""

    number: int
    kind: Literal["full", "changes"]


class MergedTable:
    """A table with one row per key, updated without a full rewrite on every micro-batch.

    ``reducer`` reduces rows to one per key and must be associative and commutative. Each batch is
    stored as a delta alongside the latest snapshot and merged on read. Compaction writes a new
    snapshot only when enough has changed to justify the cost, so the amortized work per batch is
    proportional to the batch size. Each segment is a directory that is visible only once committed.
    Assumes a single writer. Obsolete segments are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        reducer: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.folder = table_dir
        self.schema = as_struct_type(schema)
        self.reduce = reducer
        # Cache the active segments and their sizes so the writer need not list obsolete ones.
        self._sizes = {
            segment: size_in_bytes(spark, self._path(segment))
            for segment in self._live_steps()
        }

    def initialise(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialised."""
        if not self._sizes:
            self._write(self.reduce(df), _TableSegment(0, "full"))

    def merge(self, changes_df: DataFrame, batch_no: int) -> None:
        """Merge one micro-batch. Replaying a batch is a no-op."""
        claim_output(self.spark, self.folder)
        segment_no = batch_no + 1
        changes_df = changes_df.select(self.schema.names)
        if any(segment.number >= segment_no for segment in self._sizes):
            return
        snapshot_size, *delta_sizes = self._sizes.values() or [0]
        if (
            len(delta_sizes) < _MOST_PENDING
            and sum(delta_sizes) < snapshot_size * _REWRITE_AT_SHARE
        ):
            self._write(changes_df, _TableSegment(segment_no, "changes"))
        else:
            merged_df = self.reduce(self._stored(list(self._sizes)).union(changes_df))
            self._write(merged_df, _TableSegment(segment_no, "full"))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        segments = self._live_steps()
        return (
            self.reduce(self._stored(segments))
            if len(segments) > 1
            else self._stored(segments)
        )

    def _stored(self, segments: list[_TableSegment]) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, segments))

    def _write(self, df: DataFrame, segment: _TableSegment) -> None:
        df.write.mode("overwrite").parquet(self._path(segment))
        mark_complete(self.spark, self._path(segment))
        if segment.kind == "full":
            self._sizes.clear()
        self._sizes[segment] = size_in_bytes(self.spark, self._path(segment))

    def _path(self, segment: _TableSegment) -> str:
        return f"{self.folder}/step-{segment.number:012d}-{segment.kind}"

    def _live_steps(self) -> list[_TableSegment]:
        """Return the latest committed snapshot and the committed deltas that follow it."""
        segments = []
        for marker_path in glob_paths(self.spark, f"{self.folder}/step-*/_SUCCESS"):
            _, segment_no, kind = marker_path.removesuffix("/_SUCCESS").rsplit("-", 2)
            segment = _TableSegment(int(segment_no), kind)
            segments = [segment] if kind == "full" else [*segments, segment]
        return segments
