"""Candidate segment generation and span-level feature extraction for PII detection."""

from collections.abc import Iterator, Sequence

import numpy as np

from siftyard.llm.arrays import (
    GOLDEN,
    Characters,
    SpanHasher,
    isin_words,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    hash_integers,
)
from siftyard.llm.semi_crf import FEATURE_BUCKETS, Candidates

MAX_TOKENS = 16

# Gazetteers: all words in a list share a feature.
GIVEN_NAMES = """
    Ahmed Aisha Alice Ana Andrea Anna Carlos Carmen Chen Claire Daniel David Elena Emily Emma Fatima
    Hans Hiroshi Ivan James Jane Jean John José Julia Laura Luca Luis Maria Marie Mark Mary Michael
    Mohamed Olga Paul Pedro Peter Pierre Priya Robert Sarah Sofia Thomas Wei William Yuki
""".split()
STREET_TYPES = "Street Road Avenue Lane Drive Boulevard Way Court St Rd Ave".split()

_DIGIT, _UPPER, _LOWER, _CAPITAL = 1, 2, 4, 8
_LUHN_DOUBLES = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


class Tokens:
    """A block of texts tokenized into alphanumeric runs, single symbols and line breaks."""

    def __init__(self, texts: Sequence[str]):
        self.characters = characters = Characters(texts)
        classes = characters.map(_classify_character, np.uint8)
        classes[::2] += classes[::2] == 2
        self.starts, self.ends = starts, ends = find_runs(classes)
        self._words = SpanHasher(characters.lowered())(starts, ends)
        self._signs = np.where(classes[starts] > 1, characters.codes[starts] + 1, 0)
        self._is_break = self._is_sign("\n")
        no_space_before = (
            (starts == np.roll(ends, 1)) & ~np.roll(self._is_break, 1) & ~self._is_break
        )

        cases = characters.map(_classify_case, np.uint8)
        self._digit_places = np.flatnonzero(cases == _DIGIT)
        self._cases = np.bitwise_or.reduceat(cases, starts) + _CAPITAL * (
            cases[starts] == _UPPER
        )
        self._shapes = (self._signs * 16 + self._cases) * 2 + no_space_before
        self._is_plain_word = (self._cases == _LOWER) & ~no_space_before
        self._sizes = np.minimum(ends - starts, np.where(self._cases & _DIGIT, 31, 2))

    def candidates(self) -> Candidates:
        """Return single-line segments of up to ``MAX_TOKENS`` tokens that could be PII.

        The first and last tokens must each be capitalised, contain a digit, or be a word near an
        at sign. A segment may also start with ``+`` or ``(`` followed by a number.
        """
        lines = sizes_to_offsets(self._is_break)[:-1]
        near_at_sign = np.zeros(len(lines), bool)
        at_signs = np.flatnonzero(self._is_at())[:, None]
        windows = np.clip(
            at_signs + np.arange(-MAX_TOKENS, MAX_TOKENS), 0, len(lines) - 1
        )
        near_at_sign[windows[lines[windows] == lines[at_signs]]] = True
        can_end = (self._signs == 0) & (
            (self._cases & (_DIGIT | _CAPITAL) > 0) | near_at_sign
        )
        is_number_prefix = self._is_sign("+(") & (np.roll(self._cases, -1) == _DIGIT)
        first_idx = np.flatnonzero(can_end | is_number_prefix)
        last_idx = np.flatnonzero(can_end)

        limits = np.minimum(
            first_idx + MAX_TOKENS, np.flatnonzero(self._is_break)[lines[first_idx]]
        )
        nearest = last_idx.searchsorted(first_idx)
        counts = last_idx.searchsorted(limits) - nearest
        starts = first_idx.repeat(counts)
        ends = last_idx[concat_ranges(nearest, counts)] + 1
        features = [
            _hash_feature(*feature)
            for feature in enumerate(self._features(starts, ends))
        ]
        return Candidates(starts, ends, lines[starts], np.array(features).T)

    def digit_counts(self, candidates: Candidates) -> np.ndarray:
        """Return the number of digits in each candidate."""
        digit_starts = self._digit_places.searchsorted(self.starts[candidates.starts])
        return (
            self._digit_places.searchsorted(self.ends[candidates.ends - 1])
            - digit_starts
        )

    def _features(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the value arrays of each feature, using only context from the segment's line."""

        def count_per_span(values: np.ndarray) -> np.ndarray:
            prefix_sums = sizes_to_offsets(values)
            return prefix_sums[ends] - prefix_sums[starts]

        shapes = self._shapes
        words = self._words
        last_idx = ends - 1
        span_shapes = SpanHasher(hash_integers(shapes))(starts, ends)
        n_plain_words = np.minimum(count_per_span(self._is_plain_word), 3)
        n_at_signs = count_per_span(self._is_at())
        n_digits, passes_luhn = self._digits(starts, ends)
        yield (np.zeros_like(starts),)
        yield (ends - starts,)
        yield (span_shapes,)
        yield (SpanHasher(hash_integers(shapes * 32 + self._sizes))(starts, ends),)
        yield n_plain_words, n_at_signs
        yield np.minimum(n_digits, 30), n_plain_words > 0, self._cases[starts]
        yield np.clip(n_digits, 12, 20), passes_luhn & (n_digits > 12)
        yield tuple(
            np.minimum(count_per_span(self._is_sign(symbol)), 4) for symbol in ".,:-"
        )
        yield (words[starts],)
        yield (words[last_idx],)
        yield (words[np.minimum(starts + 1, last_idx)],)
        yield isin_words(words[starts], GIVEN_NAMES), span_shapes
        yield isin_words(words[starts], GIVEN_NAMES), self._cases[starts], n_plain_words
        yield isin_words(words[last_idx], STREET_TYPES), self._cases[
            starts
        ], n_plain_words

        lookahead_shapes = np.where(
            self._is_break[ends], 0, shapes.take(ends + 1, mode="clip")
        )
        yield shapes[starts - 1], shapes[starts], n_at_signs
        yield shapes[last_idx], shapes[ends], lookahead_shapes
        yield shapes[starts], shapes[np.minimum(starts + 1, last_idx)], n_at_signs
        yield shapes[np.maximum(last_idx - 1, starts)], shapes[last_idx], n_at_signs

        # Context words are the nearest words on either side, skipping symbols but not line breaks.
        is_context = (self._signs == 0) | self._is_break
        context_words = words[is_context]
        is_break = self._is_break[is_context]
        context_offsets = sizes_to_offsets(is_context)
        prev_idx = context_offsets[starts] - 1
        second_prev_idx = np.where(is_break[prev_idx], prev_idx, prev_idx - 1)
        yield (context_words[prev_idx],)
        yield (context_words[second_prev_idx],)
        yield context_words[prev_idx], span_shapes
        yield (context_words[context_offsets[ends]],)

    def _digits(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's digit count and whether its digits pass the Luhn check."""
        digit_starts = self._digit_places.searchsorted(self.starts[starts])
        digit_ends = self._digit_places.searchsorted(self.ends[ends - 1])
        digits = self.characters.codes[self._digit_places] - ord("0")
        parities = np.arange(len(digits)) % 2
        weighted = (
            np.where(parities == parity, _LUHN_DOUBLES[digits], digits)
            for parity in (0, 1)
        )
        prefix_sums = np.array([sizes_to_offsets(values) for values in weighted])
        return (
            digit_ends - digit_starts,
            (
                prefix_sums[digit_ends % 2, digit_ends]
                - prefix_sums[digit_ends % 2, digit_starts]
            )
            % 10
            == 0,
        )

    def _is_sign(self, symbols: str) -> np.ndarray:
        return np.logical_or.reduce(
            [self._signs == ord(symbol) + 1 for symbol in symbols]
        )

    def _is_at(self) -> np.ndarray:
        """Return a mask of at signs, including the obfuscated forms ``(at)`` and ``[at]``."""
        is_obfuscated = np.roll(self._is_sign("(["), 1)
        is_obfuscated[is_obfuscated] = isin_words(self._words[is_obfuscated], ["at"])
        return self._is_sign("@") | is_obfuscated


def _hash_feature(feature_id: int, values: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.uint64(feature_id)
    for array in values:
        hashes = (array.astype(np.uint64) * np.uint64(GOLDEN) + hashes) * np.uint64(
            GOLDEN
        )
        hashes ^= hashes >> 32
    return (hash_integers(hashes) % FEATURE_BUCKETS).astype(np.int32)


def _classify_character(character: str) -> int:
    """Return 0 for a token separator, 1 for an alphanumeric, or 2 for a single-character token."""
    return (
        1 if character.isalnum() else 2 * (character == "\n" or not character.isspace())
    )


def _classify_case(character: str) -> int:
    if "0" <= character <= "9":
        return _DIGIT
    return character.isalpha() * (_UPPER if character.isupper() else _LOWER)
