"""Exact ntiles and quantiles of a whole table, without a global sort.

Rows are counted in a histogram with narrow buckets, and the few buckets that contain a boundary are
subdivided and counted again. Each pass reads one column and returns one row per bucket.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    signum,
    when,
)

from siftyard.functions.columns import total
from siftyard.functions.predicates import any_of
from siftyard.operators.ordering import add_row_number

# Initial buckets are about 1% wide: a few hundred cover all salaries, and 140,000 all doubles.
_BANDS_PER_LOG, _LARGEST = 100, 1e300
_FINER_BANDS = 2_000
# A bucket with more rows is subdivided or, if it holds a single value, sorted across the cluster.
_SORTED_IN_ONE_TASK = 200_000


def add_ntile(
    df: DataFrame, name: str, order: Sequence[str], num_tiles: int
) -> DataFrame:
    """Add SQL's ``ntile`` over the whole table. Earlier tiles get one extra row if needed.

    The order is ascending with nulls first, and its first column must be numeric or a timestamp.
    That column determines the tile of nearly every row, so only rows near a boundary are sorted.
    """
    counts = _Histogram(df, order[0])
    tile_size, remainder = divmod(counts.rows, num_tiles)
    boundaries = [
        tile * tile_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, counts.rows))
    ]
    boundary_buckets = counts.bands_at(boundaries, _SORTED_IN_ONE_TASK)
    is_near_boundary = any_of(*map(counts.is_in, boundary_buckets))
    interior_tile = _bin_index(
        counts.value, [bucket.high for bucket in boundary_buckets]
    )
    interior_df = df.filter(~is_near_boundary).withColumn(name, interior_tile)
    boundary_df = _add_global_position(
        df.filter(is_near_boundary), order, counts, sorted(set(boundary_buckets))
    )
    return interior_df.union(
        boundary_df.select(*df.columns, _bin_index(col("_place"), boundaries))
    )


def quantile_bins(df: DataFrame, value: str, num_bins: int) -> Column:
    """Return each row's 1-based bin between the exact interpolated quantiles of a numeric column.

    Bins include their upper boundary, equal values share a bin and nulls get no bin. An
    interpolated boundary lies below the next greater value, so comparing against the lower of the
    two values is equivalent.
    """
    is_not_null = col(value).isNotNull()
    counts = _Histogram(df.filter(is_not_null), value)
    lower_indexes = (
        [i * (counts.rows - 1) // num_bins for i in range(1, num_bins)]
        if counts.rows
        else []
    )
    return when(
        is_not_null,
        _bin_index(
            counts.value, [bucket.high for bucket in counts.bands_at(lower_indexes, 1)]
        ),
    )


class _Band(NamedTuple):
    low: float
    high: float
    rows: int


class _Histogram:
    """A column's row counts in ascending buckets (``_Band``), with nulls lowest and NaN highest."""

    def __init__(self, df: DataFrame, column: str):
        double_col = col(column).cast("double")
        self.value = least(greatest(double_col, lit(-_LARGEST)), lit(_LARGEST))
        self._table = df
        signed_log = signum(self.value) * log1p(F.abs(self.value))
        self._bands = sorted(self._count(df, floor(signed_log * _BANDS_PER_LOG)))
        self.rows = sum(bucket.rows for bucket in self._bands)

    def bands_at(self, indexes: Sequence[int], max_rows: int) -> list[_Band]:
        """Return each row index's bucket, refined to at most ``max_rows`` or a single value."""
        while True:
            cumulative_counts = list(accumulate(bucket.rows for bucket in self._bands))
            buckets = [
                self._bands[bisect_right(cumulative_counts, index)] for index in indexes
            ]
            oversized = {
                bucket
                for bucket in buckets
                if bucket.low < bucket.high and bucket.rows > max_rows
            }
            if not oversized:
                return buckets
            self._split(oversized)

    def is_in(self, bucket: _Band) -> Column:
        """Return whether a row falls in the bucket."""
        return self.value.between(bucket.low, bucket.high)

    def rows_below(self, bucket: _Band) -> int:
        """Return the number of rows in all lower buckets."""
        return sum(other.rows for other in self._bands if other < bucket)

    def _split(self, buckets: set[_Band]) -> None:
        def assign_sub_bucket(index: int, bucket: _Band) -> Column:
            fraction = (self.value - bucket.low) / (bucket.high - bucket.low)
            return when(
                self.is_in(bucket), floor((2 * index + fraction) * _FINER_BANDS)
            )

        sub_bucket_id = coalesce(
            *(assign_sub_bucket(*pair) for pair in enumerate(buckets))
        )
        sub_buckets = self._count(
            self._table.filter(any_of(*map(self.is_in, buckets))), sub_bucket_id
        )
        self._bands = sorted({*self._bands, *sub_buckets} - buckets)

    def _count(self, df: DataFrame, bucket_id: Column) -> list[_Band]:
        stats_df = df.groupBy(bucket_id).agg(
            F.min(self.value), F.max(self.value), count("*")
        )
        return [_Band(*stats) for _, *stats in stats_df.collect()]


def _add_global_position(
    df: DataFrame, order: Sequence[str], counts: _Histogram, buckets: Sequence[_Band]
) -> DataFrame:
    """Add ``_place``, the 1-based position in the whole table, to the rows of the given buckets."""

    def lookup_by_bucket(values: Iterable[int]) -> Column:
        return total(
            when(counts.is_in(bucket), value) for bucket, value in zip(buckets, values)
        )

    global_offset = lookup_by_bucket(map(counts.rows_below, buckets))
    if all(bucket.rows <= _SORTED_IN_ONE_TASK for bucket in buckets):
        position_in_bucket = row_number().over(
            Window.partitionBy(global_offset).orderBy(*order)
        )
        return df.withColumn("_place", global_offset + position_in_bucket.cast("long"))
    subset_offset = lookup_by_bucket(
        accumulate((bucket.rows for bucket in buckets), initial=0)
    )
    numbered_df = add_row_number(df, "_place", order)
    return numbered_df.withColumn(
        "_place", global_offset + col("_place") - subset_offset
    )


def _bin_index(value: Column, boundaries: Sequence[float]) -> Column:
    """Return one plus the number of boundaries that the value exceeds."""
    return total((value > boundary).cast("int") for boundary in boundaries) + 1
