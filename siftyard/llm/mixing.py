"""Sample a corpus from possibly overlapping sources to match target weights.

Documents are grouped by membership pattern, the set of sources they belong to. A min-cost flow
allocates each group's tokens to its sources. Each group is then put in a seeded random order,
repeated once per epoch, and each source takes a contiguous interval of the cumulative token offsets.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftright,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from siftyard.llm.flow import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from siftyard.llm.frames import column, document_identity, columns_except, packed
from siftyard.plans.scratch import materialize
from siftyard.session import shuffle_partitions

Weights = Mapping[Source, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BANDS_PER_TASK = 8
_ALLOCATION_SCHEMA = "pattern string, supply long, stretches array<struct<source:string, lo:long, hi:long>>"


@dataclass(frozen=True)
class MixPlan:
    """Per-source token allocations and per-document sampling decisions for a data mixture."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    flow: dict[Pattern, dict[Source, int]]
    _chosen: DataFrame

    def choices(self) -> DataFrame:
        """Return each input row with its ``size`` and ``drawn_for``, the source of each copy."""
        result_cols = ["size", "drawn_for"]
        col_names = columns_except(self._chosen.select("document.*"), result_cols)
        doc_cols = (col("document")[name].alias(name) for name in col_names)
        return self._chosen.select(*doc_cols, *result_cols)

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated unchanged as often as it was sampled."""
        return self._chosen.select("document", explode("drawn_for")).select(
            "document.*"
        )


def word_count(text: str) -> Column:
    """Count the words in a text column, splitting on ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count(column(text), lit(_WORD_PATTERN)), lit(0))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    sources: str = "source",
    key: str = "doc_id",
    text: str = "text",
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``share`` times the total tokens, using each row at most ``max_epochs`` times.

    ``sources`` names a column holding one source or an array of sources. Null is a valid source,
    but a null or empty array means no source. ``weights`` is a mapping, or a function that builds
    one from the observed sources (sorted, nulls last). Sources without a weight get no tokens.
    ``size`` is a row's token count and defaults to its word count. Rows with no tokens are never
    sampled.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources. Each allocated interval is matched to within half a document at either
    end. Sources that share documents can jointly miss their targets; see ``MixPlan.flow``.

    Duplicate rows and rows with null ids are treated like any other row. Sampling is deterministic
    given the rows and the seed. The flow is solved on the driver, so more than ``max_patterns``
    distinct source combinations raise ValueError.
    """
    is_array = isinstance(docs.select(column(sources)).schema[0].dataType, ArrayType)
    source_array = (column(sources) if is_array else array(column(sources))).cast(
        "array<string>"
    )
    band_bits = (_BANDS_PER_TASK * shuffle_partitions(docs.sparkSession)).bit_length()
    doc_hash = xxhash64(lit(seed), document_identity(key, text))
    hashed_df = docs.select(
        packed(docs, []),
        to_json(array_sort(array_distinct(coalesce(source_array, array())))).alias(
            "pattern"
        ),
        greatest(word_count(text) if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        doc_hash.alias("draw"),
        shiftright(doc_hash, 64 - band_bits).alias("band"),
    )
    bands_df = materialize(
        hashed_df.groupBy("pattern", "band").agg(F.sum("size").alias("size"))
    )
    pattern_sizes = (
        bands_df.groupBy("pattern").agg(F.sum("size")).take(max_patterns + 1)
    )
    if len(pattern_sizes) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} combinations of sources"
        )
    join_keys = {tuple(json.loads(encoded)): encoded for encoded, _ in pattern_sizes}
    supply = {
        tuple(json.loads(encoded)): tokens for encoded, tokens in sorted(pattern_sizes)
    }

    source_sizes = _source_sizes(supply)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    if share < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the share and the weights cannot be negative, nor max_epochs below 1"
        )
    caps = {source: max_epochs * tokens for source, tokens in source_sizes.items()}
    targets = allocate_capped_shares(share * sum(supply.values()), weights, caps)
    flow = solve_min_cost_flow(
        supply, {name: round(target) for name, target in targets.items()}, max_epochs
    )

    allocations = [
        (join_keys[p], supply[p], _allocate_intervals(quotas))
        for p, quotas in flow.items()
    ]
    allocations_df = broadcast(
        docs.sparkSession.createDataFrame(allocations, _ALLOCATION_SCHEMA)
    )
    joined_df = _with_midpoints(hashed_df, bands_df).join(allocations_df, "pattern")
    choices_df = joined_df.select(
        "document", "size", _sampled_sources(max_epochs).alias("drawn_for")
    )
    return MixPlan(source_sizes, targets, flow, choices_df)


def _source_sizes(supply: Mapping[Pattern, int]) -> dict[Source, int]:
    sizes = Counter()
    for pattern, tokens in supply.items():
        sizes.update(dict.fromkeys(pattern, tokens))
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def _allocate_intervals(quotas: Mapping[Source, int]) -> list[tuple[Source, int, int]]:
    ends = list(accumulate(quotas.values()))
    return list(zip(quotas, [0, *ends], ends))


def _with_midpoints(df: DataFrame, bands_df: DataFrame) -> DataFrame:
    """Add each row's ``midpoint`` as a cumulative token offset within its pattern.

    The running sum is partitioned by band so that no task has to process a whole pattern.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    pattern_window = Window.partitionBy("pattern").orderBy("band").rowsBetween(*frame)
    band_window = (
        Window.partitionBy("pattern", "band")
        .orderBy("draw", "size")
        .rowsBetween(*frame)
    )
    band_offset = F.sum("size").over(pattern_window) - col("size")
    joined_df = df.join(
        bands_df.select("pattern", "band", band_offset.alias("base")),
        ["pattern", "band"],
    )
    end_offset = col("base") + F.sum("size").over(band_window)
    return joined_df.withColumn("midpoint", end_offset - col("size") / 2)


def _sampled_sources(max_epochs: int) -> Column:
    """Return the source of each interval containing the row's midpoint, in epoch order."""

    def sources_for_epoch(epoch: Column) -> Column:
        pos = col("midpoint") + epoch * col("supply")
        matches = F.filter(
            "stretches", lambda s: (s.lo <= pos) & (pos < s.hi) & (col("size") > 0)
        )
        return matches.source

    return flatten(transform(sequence(lit(0), lit(max_epochs - 1)), sources_for_epoch))
