"""A Gray-order hierarchical index for joining 64-bit fingerprints by Hamming distance.

Neighbours in Gray order differ in few bits, so a contiguous range of fingerprints has many bits in
common. Each node of a tree over that order stores a ``mask`` of the bits common to its subtree and
their ``pattern`` (Tang et al., 2015). The join traverses node pairs from the root down. At each
level it adds the distance over the bits newly covered by both masks, and prunes the pair and its
descendants once the total exceeds the threshold.

The upper tree is a set of DataFrames traversed with joins. Its leaves are equal-sized pages,
regardless of fingerprint skew. Tasks traverse the remaining levels, one page pair at a time.

Two fingerprints within the threshold cannot differ by more than half of it in both 32-bit halves.
The index therefore builds two trees, one with each half leading the sort order, and compares pages
only if the leading half is within its share of the threshold. With 100,000 pages, this reduces the
candidate pairs per page from about 200 to about 30.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from siftyard.operators.ordering import add_row_number
from siftyard.plans.concurrency import run_in_parallel
from siftyard.plans.evaluation import union_all
from siftyard.plans.scratch import materialize

_FAN_OUT = 8
_SMALLEST_PAGE = 1 << 11
_LARGEST_PAGE = 1 << 18
_PAGES_PER_CORE = 4
_PAIR_BATCH_SIZE = 1 << 13
_SIGN_BIT, _LEADING_HALF = -1 << 63, -1 << 32


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int | None = None
) -> DataFrame:
    """Return edges ``(one, other)`` that transitively connect fingerprints within ``max_distance``.

    ``fingerprints`` must have distinct longs in its ``fingerprint`` column. Each task reduces its
    matching pairs to a spanning forest, so dense clusters produce few edges. The default page size
    is the largest that keeps all cores busy. Page size does not affect the connected components.
    """
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    if page_size is None:
        target_page_size = total // (
            _PAGES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        page_size = min(max(target_page_size, _SMALLEST_PAGE), _LARGEST_PAGE)
    search = partial(
        _search_tree, max_distance, page_size, max(1, -(-total // page_size))
    )

    def search_by_half(leading_half: int) -> DataFrame:
        if leading_half == 0:
            return search(fingerprints, max_distance // 2)
        swapped = _swap_bit_halves(fingerprints.select("fingerprint"))
        return _swap_bit_halves(search(swapped, (max_distance - 1) // 2))

    return union_all(run_in_parallel(spark, search_by_half, (0, 1)))


def _swap_bit_halves(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"{name} << 32 | {name} >>> 32 AS {name}" for name in df.columns)
    )


def _search_tree(
    max_distance: int,
    page_size: int,
    page_count: int,
    fingerprints: DataFrame,
    leading_share: int,
) -> DataFrame:
    ordered = add_row_number(with_gray_rank(fingerprints), "place", ["gray_rank"])
    pages = materialize(
        ordered.groupBy(expr(f"(place - 1) DIV {page_size}").alias("page")).agg(
            sort_array(collect_list(struct("place", "fingerprint"))).fingerprint.alias(
                "own"
            ),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        ),
        large_rows=True,
    )
    page_fingerprints = pages.select("page", "own")
    return (
        find_candidate_page_pairs(pages, page_count, max_distance, leading_share)
        .join(page_fingerprints.toDF("left", "left_page"), "left")
        .repartition(page_count, "right")
        .join(page_fingerprints.toDF("right", "right_page"), "right")
        .select("left_page", "right_page")
        .mapInArrow(partial(_link_pages, max_distance), "one long, other long")
    )


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add each fingerprint's rank in the reflected Gray code, offset to sort as a signed long."""
    rank = col("gray_rank")
    ranked = fingerprints.select("fingerprint", col("fingerprint").alias("gray_rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return ranked.withColumn("gray_rank", rank.bitwiseXOR(lit(_SIGN_BIT)))


def find_candidate_page_pairs(
    pages: DataFrame, page_count: int, max_distance: int, leading_share: int
) -> DataFrame:
    """Return the page pairs, with ``left <= right``, that the upper tree cannot prune.

    At most ``leading_share`` of their differing bits may be in the leading half.
    """
    diff_bits_expr = "(a.pattern ^ b.pattern) & a.mask & b.mask"
    widths = [1]
    while widths[-1] * _FAN_OUT < page_count:
        widths.append(widths[-1] * _FAN_OUT)
    state_columns = ("left", "right", "settled", "distance")
    pairs = pages.sparkSession.range(1).select(
        *(col("id").alias(name) for name in state_columns)
    )
    for width in reversed(widths):
        nodes = pages.groupBy(expr(f"page DIV {width}").alias("node")).agg(
            expr("~(bit_and(in_all) ^ bit_or(in_any))").alias("mask"),
            bit_and("in_all").alias("pattern"),
        )
        children = nodes.select(expr(f"node DIV {_FAN_OUT}"), struct("*"))
        pairs = (
            pairs.join(children.toDF("left", "a"), "left")
            .join(children.toDF("right", "b"), "right")
            .filter(f"bit_count({diff_bits_expr} & {_LEADING_HALF}) <= {leading_share}")
            .selectExpr(
                "a.node",
                "b.node",
                "a.mask & b.mask",
                f"distance + bit_count({diff_bits_expr} & ~settled)",
            )
            .toDF(*state_columns)
            .filter((col("left") <= col("right")) & (col("distance") <= max_distance))
        )
    return pairs.select("left", "right")


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``max_distance`` across two pages, in bounded batches.

    If both pages are the same array, each pair is yielded in one direction only.
    """
    depth = max(len(left) - 1, len(right) - 1, 1).bit_length()
    left_tree = _build_page_tree(left, depth)
    right_tree = _build_page_tree(right, depth)
    root = np.zeros(1, np.intp)
    stack = [(depth - 1, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        level, a, b, compared_mask, distance = stack.pop()
        (a_masks, a_patterns), (b_masks, b_patterns) = (
            left_tree[level],
            right_tree[level],
        )
        a, b = 2 * a + [[0], [0], [1], [1]], 2 * b + [[0], [1], [0], [1]]
        shared_mask = a_masks.take(a, mode="clip") & b_masks.take(b, mode="clip")
        diff_bits = a_patterns.take(a, mode="clip") ^ b_patterns.take(b, mode="clip")
        distance = distance + np.bitwise_count(diff_bits & shared_mask & ~compared_mask)
        is_candidate = (
            (distance <= max_distance) & (a < len(a_masks)) & (b < len(b_masks))
        )
        candidates = np.flatnonzero(
            is_candidate & (a <= b) if left is right else is_candidate
        )
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[start : start + _PAIR_BATCH_SIZE]
            if level:
                stack.append(
                    (
                        level - 1,
                        *(array.take(batch) for array in (a, b, shared_mask, distance)),
                    )
                )
            else:
                yield a.take(batch), b.take(batch)


def _build_page_tree(
    page: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a binary tree over the page and return each level's masks and patterns, leaves first."""
    levels = []
    and_bits = page.view(np.uint64)
    or_bits = page.view(np.uint64)
    for _ in range(depth):
        levels.append((~(and_bits ^ or_bits), and_bits))
        pair_starts = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, pair_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, pair_starts)
    return levels


def _link_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page_pair in zip(batch["left_page"], batch["right_page"]):
            left, right = (page.values.to_numpy() for page in page_pair)
            if left[0] == right[0]:
                fingerprints = right = left
            else:
                fingerprints = np.concatenate([left, right])
            roots = np.arange(len(fingerprints))
            for a, b in find_close_pairs(left, right, max_distance):
                _union_sets(roots, a, b + len(fingerprints) - len(right))
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "one": fingerprints[non_roots],
                    "other": fingerprints[roots[non_roots]],
                }
            )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each ``(a, b)`` pair in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
