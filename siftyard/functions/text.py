"""Column functions for tokenizing, normalizing and highlighting text."""

import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from siftyard.functions.columns import ColumnOrName, as_column, let

# Matches a sequence of letters, digits and underscores, allowing internal apostrophes and dots.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long words.
WORD = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"

# HTML entities to decode. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&amp;": "&",
}

# ASCII transliterations for Latin letters that have no Unicode decomposition.
SPECIAL_LETTERS = {
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ß": "ss",
}


def split_words(text: ColumnOrName) -> Column:
    """Tokenize text into words, preserving case."""
    return regexp_extract_all(text, lit(WORD), 0)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words."""
    return transform(split_words(text), lower)


def strip_html(text: ColumnOrName) -> Column:
    """Replace each HTML tag with a space, then decode common entities once."""
    # Each match starts where the last one ended, so an unclosed "<" is scanned only once.
    stripped = regexp_replace(text, r"\G([^<]*+)<[^>]*+>", "$1 ")
    return _replace_all(stripped, HTML_ENTITIES)


def fold_accents(text: ColumnOrName) -> Column:
    """Strip accents and expand ligatures in Latin letters, leaving other scripts unchanged."""
    text = as_column(text)
    accent_map = _build_accent_map()
    translated = translate(text, "".join(accent_map), "".join(accent_map.values()))
    # Also strip separate combining marks, such as those produced by case conversion.
    folded = _replace_all(
        regexp_replace(translated, r"(\p{IsLatin})\p{M}+", "$1"), SPECIAL_LETTERS
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(folded)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each accented Latin letter to its base letter using Unicode NFD decomposition."""
    letters = (chr(code) for code in range(0xC0, 0x1F00))
    latin = (
        letter for letter in letters if unicodedata.name(letter, "").startswith("LATIN")
    )
    base_letters = {letter: unicodedata.normalize("NFD", letter)[0] for letter in latin}
    return {letter: base for letter, base in base_letters.items() if letter != base}


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def highlight_words(
    text: ColumnOrName,
    select_indexes: Callable[[Column], Column],
    pre_tag: str,
    post_tag: str,
) -> Column:
    """Wrap the selected words in tags and return a ``(hits, text)`` struct.

    ``select_indexes`` takes the array of words and returns the indexes to highlight, in ascending
    order. ``hits`` is the number of highlighted words.
    """
    text = as_column(text)

    def apply_highlights(tokens: Column, indexes: Column) -> Column:
        def build_mask(token_index: Column, hit_index: Column) -> Column:
            gap_size = token_index - coalesce(get(indexes, hit_index - 1) + 1, lit(0))
            return array_append(array_repeat(lit(False), gap_size), True)

        def wrap_word(word: Column, is_hit: Column) -> Column:
            return when(is_hit, concat(lit(pre_tag), word, lit(post_tag))).otherwise(
                word
            )

        wrapped = zip_with(tokens, flatten(transform(indexes, build_mask)), wrap_word)
        segments = zip_with(
            split(text, WORD), wrapped, lambda sep, word: array(sep, word)
        )
        tagged = array_join(flatten(segments), "")
        hits = size(indexes)
        return struct(
            hits.alias("hits"), when(hits > 0, tagged).otherwise(text).alias("text")
        )

    return let(
        split_words(text),
        lambda tokens: let(
            array_distinct(select_indexes(tokens)),
            lambda indexes: apply_highlights(tokens, indexes),
        ),
    )
