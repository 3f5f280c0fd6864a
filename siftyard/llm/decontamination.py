"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Template windows from documents and benchmark items are joined on their hashes. Windows that match
at the same relative offset form an alignment, which counts if its slots are filled consistently.
A size-bounded Bloom filter drops nearly all non-matching corpus windows before the shuffle.

Documents that match the same windows at the same relative positions get the same result, so only
one representative per group is evaluated. This avoids a join explosion when many documents and
many items share a phrase, as the phrase is joined to each item only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from siftyard.llm.arrays import iter_blocks, concat_ranges
from siftyard.llm.frames import (
    join_results,
    column,
    document_identity,
    packed,
    text_column,
)
from siftyard.llm.templates import Slot, Templates
from siftyard.plans.scratch import materialize
from siftyard.plans.skew import skew_aware_join

WINDOW_TOKENS, SHORTEST_ITEM = 8, 5

_FILTER_WORDS_PER_WINDOW = 4
_MOST_FILTER_WORDS = 1 << 23
# Each window sets three bits in one Bloom filter word, indexed by its hash at these bit offsets.
_FILTER_SHIFTS = (46, 52, 58)
_WINDOW = (
    "window long, position int, tokens int, values array<long>, slots array<tinyint>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_tokens: int = 13,
    min_share: float = 0.8,
) -> DataFrame:
    """Add the ``contaminated``, ``items``, ``matched_tokens`` and ``reparameterized`` columns.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item matches if matching windows cover
    ``min_tokens`` of its tokens or ``min_share`` of them, ignoring case and punctuation. Within an
    alignment, name and unit substitutions must be one-to-one, or windows with substitutions do not
    count. Numbers are unconstrained, as equal numbers in a question may be different quantities.

    ``items`` lists the matched item ids, ``matched_tokens`` is the maximum over those items, and
    ``reparameterized`` is true if any matched only through its template. Items with fewer than five
    tokens, including null ones, are too short to be distinctive and never match. Rows with
    duplicate or null ids are each evaluated on their own text.
    """
    representatives, matches = _find_benchmark_matches(
        docs, benchmark, key, text, min_tokens, min_share
    )
    results = matches.groupBy("stand_in").agg(
        lit(True).alias("contaminated"),
        sort_array(collect_set("item.id")).alias("items"),
        F.max("matched").alias("matched_tokens"),
        F.max("reparameterized").alias("reparameterized"),
    )
    defaults = {
        "contaminated": False,
        "items": [],
        "matched_tokens": 0,
        "reparameterized": False,
    }
    return join_results(
        docs, document_identity(key, text), _propagate_results(results, representatives)
    ).withColumns(
        {name: coalesce(column(name), lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_tokens: int = 13,
    min_share: float = 0.8,
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, with their original columns."""
    representatives, matches = _find_benchmark_matches(
        docs, benchmark, key, text, min_tokens, min_share
    )
    contaminated = _propagate_results(
        matches.select("stand_in").distinct(), representatives
    )
    keyed_docs = docs.select(
        document_identity(key, text).alias("identity"), packed(docs, [])
    )
    return keyed_docs.join(contaminated, "identity", "left_anti").select("document.*")


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str,
    text: str,
    min_tokens: int,
    min_share: float,
) -> tuple[DataFrame, DataFrame]:
    """Return each identity's representative, and one row per representative and matched item."""
    benchmark_windows = _extract_windows(
        benchmark, "item_id", "text", range(SHORTEST_ITEM, WINDOW_TOKENS + 1)
    )
    count, widths = benchmark_windows.agg(
        F.count("*"), collect_set(size("values"))
    ).first()
    doc_windows = _extract_windows(
        docs, key, text, widths, _build_bloom_filter(benchmark_windows, count)
    )
    # Windows without names or units need no alignment, so deduplicate them within each document.
    doc_position = when(exists("slots", _is_bound_slot), col("position")).alias("place")
    hits = doc_windows.select(
        "window", "identity", doc_position, col("values").alias("fillers")
    ).distinct()
    benchmark_hashes = benchmark_windows.select("window").distinct()
    hits = materialize(
        skew_aware_join(
            hits, benchmark_hashes, "window", spread_by="identity", how="left_semi"
        )
    )
    representatives = _select_representatives(hits)
    representative_hits = hits.join(
        representatives.filter("identity = stand_in"), "identity"
    ).drop("identity")
    item_windows = benchmark_windows.withColumnRenamed("identity", "item")
    matches = skew_aware_join(
        representative_hits, item_windows, "window", spread_by="stand_in"
    )
    return representatives, _consistent(matches, min_tokens, min_share)


def _select_representatives(hits: DataFrame) -> DataFrame:
    """Map each ``identity`` to the smallest one with the same hits at the same relative offsets.

    Hit sets are compared by size and a 128-bit digest to avoid collecting a set into a single row.
    """
    offset = col("place") - F.min("place").over(Window.partitionBy("identity"))
    digest = (
        bit_xor(xxhash64(lit(seed), "window", "offset", "fillers")) for seed in (0, 1)
    )
    signature = struct(F.count("*"), *digest).alias("profile")
    signatures = materialize(
        hits.withColumn("offset", offset).groupBy("identity").agg(signature)
    )
    representatives = signatures.groupBy("profile").agg(
        F.min("identity").alias("stand_in")
    )
    return materialize(
        skew_aware_join(
            signatures, representatives, "profile", spread_by="identity"
        ).drop("profile")
    )


def _propagate_results(results: DataFrame, representatives: DataFrame) -> DataFrame:
    """Copy the result of each representative (``stand_in``) to every ``identity`` in its group."""
    joined = skew_aware_join(
        representatives, materialize(results), "stand_in", spread_by="identity"
    )
    return materialize(joined.drop("stand_in"))


def _consistent(matches: DataFrame, min_tokens: int, min_share: float) -> DataFrame:
    """Return ``(stand_in, item)`` pairs whose consistent alignments meet the coverage threshold."""
    positions = sequence("position", col("position") + size("values") - 1)
    slot_values = arrays_zip("slots", "values", "fillers")
    bindings = F.filter(slot_values, lambda x: _is_bound_slot(x["slots"]))
    alignments = matches.groupBy(
        "stand_in", "item", "tokens", expr("place - position")
    ).agg(
        _collect_array_union(positions).alias("covered"),
        _collect_array_union(when(col("values") == col("fillers"), positions)).alias(
            "verbatim"
        ),
        _collect_array_union(bindings).alias("bindings"),
    )
    distinct_counts = (
        size(array_distinct(f"bindings.{side}")) for side in ("values", "fillers")
    )
    consistent_positions = when(
        least(*distinct_counts) == size("bindings"), col("covered")
    )
    threshold = least(lit(min_tokens), min_share * col("tokens"))
    return (
        alignments.groupBy("stand_in", "item", "tokens")
        .agg(
            size(
                _collect_array_union(consistent_positions.otherwise(col("verbatim")))
            ).alias("matched"),
            (size(_collect_array_union(col("verbatim"))) < threshold).alias(
                "reparameterized"
            ),
        )
        .filter(col("matched") >= threshold)
    )


def _is_bound_slot(slot: Column) -> Column:
    return slot.isin(int(Slot.NAME), int(Slot.UNIT))


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    num_words = min(
        1 << (_FILTER_WORDS_PER_WINDOW * count).bit_length(), _MOST_FILTER_WORDS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(window >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    words = windows.groupBy(col("window").bitwiseAND(num_words - 1)).agg(
        expr(f"bit_or({mask_expr})")
    )
    indices, values = (array.to_numpy() for array in words.toArrow().columns)
    bloom = np.zeros(num_words, np.uint64)
    bloom[indices] = values.view(np.uint64)
    return bloom


def _bloom_might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom.take(hashes.view(np.int64) & (len(bloom) - 1))
    first, second, third = (words >> (hashes >> shift & 63) for shift in _FILTER_SHIFTS)
    return (first & second & third & 1).astype(bool)


def _extract_windows(
    df: DataFrame,
    key: str,
    text: str,
    widths: list[int] | range,
    bloom: np.ndarray | None = None,
) -> DataFrame:
    """Extract and materialize the template windows of each text.

    With a Bloom filter, return the windows of all widths that pass it. Without one, return only
    the windows of the largest width that fits each text.
    """
    texts = df.select(
        document_identity(key, text).alias("identity"), text_column(text).alias("text")
    )
    schema = StructType([texts.schema["identity"], *StructType.fromDDL(_WINDOW)])
    return materialize(
        texts.mapInArrow(partial(_generate_window_batches, widths, bloom), schema)
    )


def _generate_window_batches(
    widths: list[int] | range,
    bloom: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        identities = batch["identity"]
        for block in iter_blocks(batch["text"]):
            templates = Templates(block.to_pylist())
            token_counts = np.diff(templates.bounds)
            for width in widths:
                window_counts = np.maximum(token_counts - width + 1, 0)
                if bloom is None:
                    window_counts *= np.minimum(token_counts, WINDOW_TOKENS) == width
                positions = concat_ranges(templates.bounds[:-1], window_counts)
                for starts, hashes in templates.windows(positions, width):
                    selection = (
                        slice(None)
                        if bloom is None
                        else _bloom_might_contain(bloom, hashes)
                    )
                    yield _build_window_batch(
                        identities,
                        templates,
                        starts[selection],
                        hashes[selection],
                        width,
                    )
            identities = identities[len(block) :]


def _build_window_batch(
    identities: pa.Array,
    templates: Templates,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(templates.bounds, starts, "right") - 1
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return pa.record_batch(
        {
            "identity": identities.take(doc_indices),
            "window": hashes.view(np.int64),
            "position": (starts - templates.bounds[doc_indices]).astype(np.int32),
            "tokens": np.diff(templates.bounds)[doc_indices].astype(np.int32),
            "values": pa.ListArray.from_arrays(
                offsets, templates.values[token_indices].view(np.int64)
            ),
            "slots": pa.ListArray.from_arrays(
                offsets, templates.slots[token_indices].view(np.int8)
            ),
        }
    )
