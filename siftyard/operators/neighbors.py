"""Cosine nearest-neighbor search: exact for a single query, approximate for all vectors at once.

Scores are the cosine similarity plus 1. Vectors with undefined cosine similarity are excluded.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from siftyard.functions.vectors import cosine_score, is_valid_vector
from siftyard.operators.ranking import relevance_order, page, top_per_group
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize
from siftyard.session import shuffle_partitions
from siftyard.sources.tables import empty_table

# Each block of _BLOCK rows is compared with a window extending _REACH rows on either side.
_BLOCK, _REACH = 256, 384
_PROBES = 400
_FIRST_ORDERINGS, _ORDERINGS_PER_PASS = 6, 24
# The window margin doubles each time this many more orderings fail to meet the target recall.
_ORDERINGS_PER_REACH = 128
# Each level of an LSH code stores the nearest of _AXES random axes and the sign of the projection.
_AXES, _BITS_PER_LEVEL = 64, 7
_ROWS_PER_TASK = 500_000
_VECTORS_PER_MERGE = 2_000
_TOLERANCE = 1e-6
_HITS = "id bigint, hits array<struct<neighbor_id:bigint, score:double>>"

Batches = Iterator[pa.RecordBatch]


def find_nearest_neighbors(
    df: DataFrame, key: str, vector_col: str, query: Sequence[float], size: int = 5
) -> DataFrame:
    """Return the query's exact nearest neighbors, with ``rank`` and ``score``, in one scan."""
    scored_df = evaluate_once(df, score=cosine_score(vector_col, query))
    return page(
        scored_df.where(col("score").isNotNull()), relevance_order("score", key), size
    )


def find_approximate_neighbors(
    df: DataFrame,
    key: str,
    vector_col: str,
    dims: int,
    size: int = 5,
    recall: float = 0.95,
) -> DataFrame:
    """Return ``(key, rank, neighbor_id, score)`` for ``size`` approximate neighbors of each row.

    Vectors are sorted into several orderings by locality-sensitive hash (cross-polytope LSH,
    Andoni et al. 2015), and each is compared with a fixed-size window of nearby rows. There are no
    hash buckets to overflow, so the work per vector does not depend on how many duplicates it has.

    Recall is estimated on a few hundred sampled vectors, whose exact neighbors are found in one
    scan. Orderings are added, with no upper limit, until the estimate reaches ``recall`` and no row
    is missing a neighbor. Scores are always exact. The key must be an integer.
    """
    if not 0 < recall < 1:
        raise ValueError("an approximate search needs a recall between 0 and 1")
    valid_df = df.where(is_valid_vector(vector_col, dims))
    vectors_df = valid_df.select(
        col(key).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    vectors_df = materialize(
        vectors_df.mapInArrow(_serialize_vectors, "id bigint, vector binary")
    )
    count = vectors_df.count()
    size = min(size, count - 1)
    if size < 1:
        schema = f"{key} bigint, rank int, neighbor_id bigint, score double"
        return empty_table(df.sparkSession, schema)
    sample_ids, sample_vectors = _deserialize_unit_vectors(
        vectors_df.orderBy(xxhash64("id")).limit(_PROBES).toArrow()
    )
    thresholds = _compute_exact_thresholds(vectors_df, sample_ids, sample_vectors, size)

    top_k_df = None
    num_orderings = 0
    num_additional = _FIRST_ORDERINGS
    while num_additional:
        orderings = range(num_orderings, num_orderings + num_additional)
        candidates_df = _find_candidate_neighbors(
            vectors_df, count, orderings, sample_vectors.mean(axis=0), size
        )
        top_k_df = materialize(
            _merge_top_k(
                candidates_df if top_k_df is None else candidates_df.union(top_k_df),
                count,
                size,
            )
        )
        num_orderings += num_additional
        num_additional = _estimate_additional_orderings(
            _estimate_recall(top_k_df, thresholds, size), recall, num_orderings
        )
    return top_k_df.select("id", posexplode("hits").alias("place", "hit")).select(
        col("id").alias(key),
        (col("place") + 1).alias("rank"),
        "hit.neighbor_id",
        "hit.score",
    )


def _serialize_vectors(batches: Batches) -> Batches:
    """Serialize each vector to bytes, which Spark transfers much faster than a numeric array."""
    for batch in filter(len, batches):
        matrix = (
            batch["vector"].flatten().to_numpy().astype("<f4").reshape(len(batch), -1)
        )
        yield pa.record_batch(
            {"id": batch["id"], "vector": [row.tobytes() for row in matrix]}
        )


def _deserialize_unit_vectors(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and the deserialized vectors, normalized to unit length."""
    values = np.frombuffer(
        b"".join(batch["vector"].to_numpy(zero_copy_only=False)), "<f4"
    )
    matrix = values.astype(np.float64).reshape(len(batch), -1)
    return batch["id"].to_numpy(), matrix / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )


def _build_hits_batch(
    ids: np.ndarray,
    hit_counts: np.ndarray,
    neighbor_ids: np.ndarray,
    scores: np.ndarray,
) -> pa.RecordBatch:
    hits = pa.StructArray.from_arrays([neighbor_ids, scores], ["neighbor_id", "score"])
    offsets = np.append(0, hit_counts.cumsum()).astype(np.int32)
    return pa.record_batch({"id": ids, "hits": pa.ListArray.from_arrays(offsets, hits)})


def _top_k_neighbors(
    ids: np.ndarray,
    unit_vectors: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    size: int,
) -> pa.RecordBatch:
    """Return ``(id, hits)`` with up to ``size`` nearest candidates per vector, excluding itself."""
    similarity = unit_vectors.astype(np.float32) @ candidates.astype(np.float32).T
    _, *self_indices = np.intersect1d(ids, candidate_ids, return_indices=True)
    similarity[*self_indices] = -np.inf
    row_indices = np.arange(len(ids))
    top_indices = []
    valid_mask = []
    for _ in range(size):
        top_indices.append(similarity.argmax(axis=1))
        valid_mask.append(np.isfinite(similarity[row_indices, top_indices[-1]]))
        similarity[row_indices, top_indices[-1]] = -np.inf
    top_indices = np.column_stack(top_indices)
    valid_mask = np.column_stack(valid_mask)
    scores = np.clip(
        1 + (unit_vectors[:, None, :] * candidates[top_indices]).sum(axis=2), 0, 2
    )
    return _build_hits_batch(
        ids,
        valid_mask.sum(axis=1),
        candidate_ids[top_indices][valid_mask],
        scores[valid_mask],
    )


def _compute_exact_thresholds(
    vectors_df: DataFrame, ids: np.ndarray, unit_vectors: np.ndarray, size: int
) -> dict[int, float]:
    """Return the exact ``size``-th highest score for each sampled vector."""

    def score_batches(batches: Batches) -> Batches:
        return (
            _top_k_neighbors(ids, unit_vectors, *_deserialize_unit_vectors(batch), size)
            for batch in filter(len, batches)
        )

    candidates_df = vectors_df.mapInArrow(score_batches, _HITS).select(
        "id", inline("hits")
    )
    ranked_df = top_per_group(candidates_df, ["id"], [desc("score")], size)
    return dict(ranked_df.where(col("rank") == size).select("id", "score").collect())


def _find_candidate_neighbors(
    vectors_df: DataFrame, count: int, orderings: range, centroid: np.ndarray, size: int
) -> DataFrame:
    """Return one ``(id, hits)`` row of candidate neighbors per vector and ordering."""
    num_levels = math.ceil(math.log2(count) / _BITS_PER_LEVEL)
    window_margin = _REACH << orderings.start // _ORDERINGS_PER_REACH

    def add_lsh_codes(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            # Subtract the centroid so codes stay diverse even if all vectors point the same way.
            centered_vectors = (_deserialize_unit_vectors(batch)[1] - centroid).astype(
                np.float32
            )
            for ordering in orderings:
                codes = _compute_lsh_codes(centered_vectors, ordering, num_levels)
                yield batch.append_column("code", pa.array(codes))

    def search_windows(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            ordering = batch["code"].to_numpy() >> num_levels * _BITS_PER_LEVEL
            boundaries = np.flatnonzero(np.diff(ordering)) + 1
            for ids, vectors in zip(
                *(
                    np.split(array, boundaries)
                    for array in _deserialize_unit_vectors(batch)
                )
            ):
                for start in range(0, len(ids), _BLOCK):
                    block = slice(start, start + _BLOCK)
                    window = slice(
                        max(0, start - window_margin), start + _BLOCK + window_margin
                    )
                    yield _top_k_neighbors(
                        ids[block], vectors[block], ids[window], vectors[window], size
                    )

    num_partitions = _choose_partition_count(vectors_df, count * len(orderings))
    return (
        vectors_df.mapInArrow(add_lsh_codes, "id bigint, vector binary, code bigint")
        .repartitionByRange(num_partitions, "code", "id")
        .sortWithinPartitions("code", "id")
        .mapInArrow(search_windows, _HITS)
    )


def _compute_lsh_codes(
    vectors: np.ndarray, ordering: int, num_levels: int
) -> np.ndarray:
    """Compute LSH codes prefixed with the ordering index; closer vectors share more leading bits."""
    rng = np.random.default_rng(ordering)
    row_indices = np.arange(len(vectors))
    codes = np.full(len(vectors), ordering, dtype=np.int64)
    for _ in range(num_levels):
        axes = rng.standard_normal((vectors.shape[1], _AXES), dtype=np.float32)
        projections = vectors @ (axes / np.linalg.norm(axes, axis=0))
        nearest_axis = np.abs(projections).argmax(axis=1)
        codes = (
            codes << _BITS_PER_LEVEL
            | nearest_axis << 1
            | (projections[row_indices, nearest_axis] < 0)
        )
    return codes


def _merge_top_k(candidates_df: DataFrame, count: int, size: int) -> DataFrame:
    """Merge each vector's per-ordering candidate lists into one deduplicated top-k list."""

    def merge_bucket(table: pa.Table) -> pa.Table:
        hits = table["hits"].combine_chunks()
        row_ids = table["id"].to_numpy()
        top_k = (
            pa.Table.from_struct_array(hits.flatten())
            .to_pandas()
            .assign(id=row_ids[hits.value_parent_indices()])
            .drop_duplicates(["id", "neighbor_id"])
            .sort_values(["id", "score", "neighbor_id"], ascending=[True, False, True])
            .groupby("id")
            .head(size)
        )
        ids = np.unique(row_ids)
        hit_counts = top_k["id"].value_counts().reindex(ids, fill_value=0)
        return pa.table(
            _build_hits_batch(
                ids, *map(np.array, (hit_counts, top_k.neighbor_id, top_k.score))
            )
        )

    bucketed_df = candidates_df.withColumn(
        "share", pmod(xxhash64("id"), 1 + count // _VECTORS_PER_MERGE)
    )
    repartitioned_df = bucketed_df.repartition(
        _choose_partition_count(candidates_df, count * _FIRST_ORDERINGS), "share"
    )
    return repartitioned_df.groupBy("share").applyInArrow(merge_bucket, _HITS)


def _choose_partition_count(df: DataFrame, count: int) -> int:
    """Choose a partition count for ``count`` rows, capped to limit neighbors lost at boundaries."""
    target_partitions = max(
        shuffle_partitions(df.sparkSession), count // _ROWS_PER_TASK
    )
    return min(target_partitions, 1 + count // (32 * _BLOCK))


def _estimate_recall(
    top_k_df: DataFrame, thresholds: dict[int, float], size: int
) -> float:
    """Return the fraction of sampled hits meeting their threshold; 0 if any vector has too few."""
    sample_scores = when(
        expr(f"id IN ({', '.join(map(str, thresholds))})"), struct("id", "hits.score")
    )
    min_hits, samples = top_k_df.agg(
        F.min(F.size("hits")), collect_list(sample_scores)
    ).first()
    num_correct = sum(
        score >= thresholds[id_] - _TOLERANCE
        for id_, scores in samples
        for score in scores
    )
    return num_correct / (len(thresholds) * size) if min_hits == size else 0.0


def _estimate_additional_orderings(
    measured_recall: float, target_recall: float, num_orderings: int
) -> int:
    if measured_recall >= target_recall:
        return 0
    # Orderings are independent, so the miss rate decays roughly geometrically.
    num_required = (
        num_orderings
        * math.log(max(1 - target_recall, 1e-3))
        / math.log(1 - max(measured_recall, 1e-3))
    )
    return min(
        max(math.ceil(1.2 * num_required) - num_orderings, 1), _ORDERINGS_PER_PASS
    )
