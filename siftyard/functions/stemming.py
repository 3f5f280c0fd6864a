"""The Porter stemmer for English, implemented as a Column expression.

Follows M. F. Porter, "An algorithm for suffix stripping" (1980), with the paper's stem conditions
written as regular expressions. A "y" that acts as a consonant is temporarily replaced with "Y", so
each letter can be classified as a vowel or consonant without context.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    str_to_map,
    substring_index,
    when,
)

from siftyard.functions.columns import ColumnOrName, as_column, let

_V, _C = "[aeiouy]", "[^aeiouy]"
_HAS_VOWEL = f"{_C}*+{_V}"
_MEASURE_ABOVE_0 = f"{_C}*+{_V}++{_C}"
_MEASURE_ABOVE_1 = f"{_C}*+{_V}++{_C}++{_V}++{_C}"
_SHORT_STEM = f"{_C}++{_V}[^aeiouywxY]"

# Step 1: plurals and participles. "#" marks where -ed or -ing was removed, for subsequent rules.
_STEP_1 = [
    (r"(?<=ss|i)es$|(?<!s)s$", ""),
    (rf"^({_HAS_VOWEL}.*)(?:(?<!e)ed|ing)$", "$1#"),
    (rf"^({_MEASURE_ABOVE_0}.*ee)d$", "$1"),
    (rf"(at|bl|iz|^{_SHORT_STEM})#", "$1e"),
    (r"(?:([^aeiouylsz])\1)?#", "$1"),
    (rf"^({_HAS_VOWEL}.*)[yY]$", "$1i"),
]

# Steps 2 to 4: the paper's suffix tables, written as suffix:replacement.
_STEP_2 = """
    ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e
    ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous
    aliti:al iviti:ive biliti:ble
"""
_STEP_3 = "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"
_STEP_4 = """
    al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous: ive:
    ize:
"""

# Step 5: remove a trailing -e and reduce a trailing -ll to -l.
_STEP_5 = [
    (rf"^(?!{_SHORT_STEM}e$)({_MEASURE_ABOVE_0}.*)e$", "$1"),
    (rf"^(?={_MEASURE_ABOVE_1})(.*l)l$", "$1"),
]

# The rules strip suffixes and append at most a trailing -le, -l, -e or -i.
ADDED_SUFFIX_PATTERN = r"(?<=.)(?:le|[lei])$"


def porter_stem(word: ColumnOrName) -> Column:
    """Stem words made up of three or more letters a-z, returning other words unchanged."""
    word = as_column(word)
    stem = _apply_rules(word, [(f"(^|{_V})y", "$1Y"), *_STEP_1])
    stem = _replace_longest_suffix(stem, _STEP_2, _MEASURE_ABOVE_0)
    stem = _replace_longest_suffix(stem, _STEP_3, _MEASURE_ABOVE_0)
    stem = _replace_longest_suffix(stem, _STEP_4, f"(?!.*[^st]#ion$){_MEASURE_ABOVE_1}")
    return when(
        word.rlike(r"\A[a-z]{3,}\z"), lower(_apply_rules(stem, _STEP_5))
    ).otherwise(word)


def stem_root(stem: str) -> str:
    """Return a prefix shared by all words with this stem."""
    return re.sub(ADDED_SUFFIX_PATTERN, "", stem)


def _apply_rules(word: Column, rules: list[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        word = regexp_replace(word, pattern, replacement)
    return word


def _replace_longest_suffix(word: Column, suffix_table: str, condition: str) -> Column:
    """Replace the longest matching suffix if ``stem#suffix`` matches the ``condition`` regex."""
    rules = suffix_table.split()
    suffix_pattern = "|".join(rule.split(":")[0] for rule in rules)
    replacements = str_to_map(lit(",".join(rules)))

    def replace_suffix(marked_word: Column) -> Column:
        stem, suffix = substring_index(marked_word, "#", 1), substring_index(
            marked_word, "#", -1
        )
        new_suffix = when(
            marked_word.rlike(f"^{condition}.*#"), replacements[suffix]
        ).otherwise(suffix)
        return when(marked_word.contains("#"), concat(stem, new_suffix)).otherwise(
            marked_word
        )

    return let(regexp_replace(word, f"({suffix_pattern})$", "#$1"), replace_suffix)
