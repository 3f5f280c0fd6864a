"""Convert texts to templates by masking numbers, names and units with typed placeholders."""

import unicodedata
from collections.abc import Iterator, Sequence
from enum import IntEnum

import numpy as np

from siftyard.llm.arrays import (
    Characters,
    SpanHasher,
    isin_words,
    sizes_to_offsets,
    find_runs,
)


class Slot(IntEnum):
    """The type of a token in a template. ``WORD`` tokens are never masked."""

    WORD = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3
    PRONOUN = 4


NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency and degree; each also matches with a plural "s".
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year cent dollar euro yen rupee percent
    degree
""".split()
# Abbreviations and symbols that count as units only when adjacent to a number.
UNIT_ABBREVIATIONS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph".split()
)
UNIT_SIGNS = "$€£¥₹%°"
PRONOUNS = "he she they him her them his hers their himself herself themselves".split()
# Common sentence-initial words, which are not treated as names when capitalized.
OPENING_WORDS = """
    a after all an and answer as at before both but by calculate compute determine each every
    explain find for from given how if in is it last let next now of on question since so solve
    suppose that the then there these this to today we what when where which while who why with you
""".split()

# Each view masks all slot types up to and including this one. The first view is verbatim, and the
# second still matches a lowercased copy.
_VIEWS = (Slot.WORD, Slot.UNIT, Slot.PRONOUN)
_MIN_FIXED_WORDS = 4
_GAP, _LETTER, _DIGIT, _SEPARATOR, _SIGN, _IDEOGRAPH = range(6)


class Templates:
    """The tokens of a block of texts, ignoring case and punctuation.

    ``values`` has a hash of each token, ``slots`` its type, and ``bounds`` cuts both into texts.
    """

    def __init__(self, texts: Sequence[str]):
        normalized = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts
        ]
        characters = Characters(normalized)
        classes = _character_classes(characters)
        starts, ends = find_runs(classes)
        hashes = SpanHasher(characters.lowered())(starts, ends)

        is_number = (classes[starts] == _DIGIT) | isin_words(hashes, NUMBER_WORDS)
        after_number = np.roll(is_number, 1)
        before_number = np.roll(is_number, -1)
        offsets = np.searchsorted(starts, characters.bounds)
        after_number[offsets[offsets < len(starts)]] = before_number[
            offsets[offsets > 0] - 1
        ] = False
        is_symbol = classes[starts] == _SIGN
        is_unit = (
            isin_words(
                hashes, [word + suffix for word in UNIT_WORDS for suffix in ("", "s")]
            )
            | is_symbol
        )
        is_unit[after_number] |= isin_words(hashes[after_number], UNIT_ABBREVIATIONS)
        cases = characters.map(lambda char: char.isupper() - char.islower(), np.int8)
        is_name = (cases[starts] > 0) & (cases[ends - 1] < 0)
        is_name[is_name] = ~isin_words(hashes[is_name], OPENING_WORDS)
        slots = np.select(
            [is_number, is_unit, isin_words(hashes, PRONOUNS), is_name],
            [Slot.NUMBER, Slot.UNIT, Slot.PRONOUN, Slot.NAME],
        )

        keep_mask = ~is_symbol | after_number | before_number
        self.values = hashes[keep_mask]
        self.slots = slots[keep_mask].astype(np.uint8)
        self.bounds = np.searchsorted(starts[keep_mask], characters.bounds)

    def windows(
        self, starts: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each view, yield the starts and hashes of windows that differ from the previous view.

        A window that is mostly placeholders is too generic, so it is only matched verbatim.
        """
        ends, prev_num_masked = starts + width, -1
        for view in _VIEWS:
            is_masked = (self.slots != Slot.WORD) & (self.slots <= view)
            prefix_counts = sizes_to_offsets(is_masked)
            num_masked = prefix_counts[ends] - prefix_counts[starts]
            valid_starts = starts[
                (num_masked > prev_num_masked)
                & (width - num_masked >= _MIN_FIXED_WORDS)
            ]
            prev_num_masked = num_masked
            tokens = np.where(is_masked, self.slots, self.values)
            yield valid_starts, SpanHasher(tokens)(valid_starts, valid_starts + width)


def _character_classes(characters: Characters) -> np.ndarray:
    """Classify characters so that runs form tokens: 1,000.5 is one token, as is each ideograph."""
    classes = characters.map(_classify_character, np.uint8)
    separators = np.flatnonzero(classes == _SEPARATOR)
    between_digits = (classes[separators - 1] == _DIGIT) & (
        classes[separators + 1] == _DIGIT
    )
    classes[separators] = np.where(between_digits, _DIGIT, _GAP)
    classes[::2] += classes[::2] == _IDEOGRAPH
    return classes


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if unicodedata.category(character)[0] in "LM":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    if character in ".,":
        return _SEPARATOR
    return _SIGN if character in UNIT_SIGNS else _GAP
