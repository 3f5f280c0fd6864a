"""Exact and sloppy phrase matching on a document's word positions.

A word with phrase offset ``o`` at document position ``p`` implies that the phrase starts at
``p - o``. The match distance is the difference between the largest and smallest implied start:
0 for an exact match, 1 with one intervening word, and 2 for transposed adjacent words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_repeat,
    coalesce,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)

from siftyard.functions.predicates import all_of


@dataclass(frozen=True)
class PhraseWord:
    """A distinct word's phrase offsets and document positions, both in ascending order."""

    offsets: Sequence[int]
    positions: Column


def phrase_distances(phrase: Sequence[PhraseWord], slop: int) -> Column:
    """Return the minimum match distance for each occurrence of the phrase's first word.

    Occurrences with no match within ``slop`` are omitted. Each repetition of a word in the phrase
    must match a distinct position.
    """
    distances = (
        _sloppy_match_distances(phrase, slop) if slop else _find_exact_matches(phrase)
    )
    all_present = all_of(*(word.positions.isNotNull() for word in phrase))
    return when(all_present, distances).otherwise(array())


def _find_exact_matches(phrase: Sequence[PhraseWord]) -> Column:
    """Return a distance of 0 for each start position implied by all the words."""

    def get_start_positions(word: PhraseWord, offset: int) -> Column:
        return transform(word.positions, lambda position: position - offset)

    candidate_starts = (
        get_start_positions(word, offset) for word in phrase for offset in word.offsets
    )
    return array_repeat(lit(0), size(reduce(array_intersect, candidate_starts)))


def _sloppy_match_distances(phrase: Sequence[PhraseWord], slop: int) -> Column:
    first_word = phrase[0]
    # Enumerate all spans of start positions around the first word's implied start, narrowest first.
    spans = flatten(
        transform(
            sequence(lit(0), lit(slop)),
            lambda width: transform(
                sequence(lit(0), width),
                lambda lead: struct(width.alias("width"), lead.alias("lead")),
            ),
        )
    )

    def matches_span(anchor: Column, span: Column) -> Column:
        start = anchor - first_word.offsets[0] - span.lead
        first_word_repeats = PhraseWord(first_word.offsets[1:], first_word.positions)
        return all_of(
            _fits_in_span(first_word_repeats, start, span.width, after=anchor),
            *(
                _fits_in_span(word, start, span.width, after=lit(-1))
                for word in phrase[1:]
            ),
        )

    def find_min_distance(anchor: Column) -> Column:
        return aggregate(
            spans,
            lit(None).cast("int"),
            lambda acc, span: coalesce(
                acc, when(matches_span(anchor, span), span.width)
            ),
        )

    return array_compact(transform(first_word.positions, find_min_distance))


def _fits_in_span(
    word: PhraseWord, start: Column, width: Column, after: Column
) -> Column:
    """Check that each of the word's offsets can be greedily assigned a position within the span."""
    if not word.offsets:
        return lit(True)

    def assign_position(prev_pos: Column, offset: Column) -> Column:
        next_pos = _find_next_position(
            word.positions, greatest(start + offset, prev_pos + 1)
        )
        return when(
            prev_pos.isNotNull() & (next_pos <= start + offset + width), next_pos
        )

    return aggregate(
        lit(list(word.offsets)), after.cast("long"), assign_position
    ).isNotNull()


def _find_next_position(positions: Column, min_pos: Column) -> Column:
    """Binary search the sorted positions for the first one that is at least ``min_pos``."""
    highest_bit = floor(log2(size(positions))).cast("int")

    def advance_index(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return when(get(positions, next_index - 1) < min_pos, next_index).otherwise(
            index
        )

    return get(
        positions, aggregate(sequence(highest_bit, lit(0)), lit(0), advance_index)
    )
