"""Bounded edit distance between a column of words and a search term."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    exists,
    expr,
    length,
    levenshtein,
    lit,
    nullif,
    reverse,
    split,
    substr,
    substring,
    when,
    zip_with,
)

from siftyard.functions.columns import ColumnOrName, as_column, let

MAX_EDITS = 2

# Characters consumed from each string by a substitution, deletion, insertion and transposition.
_EDIT_OPERATIONS = """
    CAST(array((1, 1), (1, 0), (0, 1), (2, 2)) AS array<struct<of_left:int, of_right:int>>)"""


def get_auto_max_edits(term: str) -> int:
    """Return the edit limit for a term: 0 for up to 2 characters, 1 for up to 5, otherwise 2."""
    return 0 if len(term) <= 2 else 1 if len(term) <= 5 else 2


def edit_distance(
    word: ColumnOrName, term: str, max_edits: int, transpositions: bool = True
) -> Column:
    """Return the edit distance between ``word`` and ``term``, or null if it exceeds ``max_edits``.

    Insertions, deletions and substitutions each count as one edit. With ``transpositions``, so does
    swapping adjacent characters (optimal string alignment). Spark's ``levenshtein`` counts that as
    two edits, so this mode checks candidate words with a custom expression.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"edits must be between 0 and {MAX_EDITS}, not {max_edits}")
    word, term_col = as_column(word), lit(term)
    if not transpositions:
        return nullif(levenshtein(word, term_col, max_edits), lit(-1))
    distance = coalesce(
        *(
            when(_is_within_edit_distance(word, term_col, n), n)
            for n in range(max_edits + 1)
        )
    )
    return when(is_fuzzy_candidate(word, term, max_edits), distance)


def is_fuzzy_candidate(word: ColumnOrName, term: str, max_edits: int) -> Column:
    """Prefilter words for fuzzy matching. Has no false negatives, with or without transpositions.

    The term is split into ``max_edits + 1`` segments separated by one character. Each edit affects
    at most one segment, so a matching word must contain at least one segment unchanged.
    """
    word = as_column(word)
    stride = max(1, (len(term) + 1) // (max_edits + 1))
    segments = [term[i * stride : (i + 1) * stride - 1] for i in range(max_edits)]
    contains_segment = word.contains(term[max_edits * stride :])
    for segment in segments:
        contains_segment |= word.contains(segment)
    return contains_segment & length(word).between(
        len(term) - max_edits, len(term) + max_edits
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two strings are within ``max_edits`` of each other.

    It is sufficient to try each edit operation at the first mismatch.
    """
    if max_edits == 0:
        return left == right

    def try_edits_at(pos: Column) -> Column:
        can_transpose = substring(left, pos, 2) == reverse(substring(right, pos, 2))

        def matches_after_edit(edit: Column) -> Column:
            suffixes = substr(left, pos + edit.of_left), substr(
                right, pos + edit.of_right
            )
            return ((edit.of_left < 2) | can_transpose) & _is_within_edit_distance(
                *suffixes, max_edits - 1
            )

        return exists(expr(_EDIT_OPERATIONS), matches_after_edit)

    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return let(
        array_position(array_append(char_matches, False), False).cast("int"),
        try_edits_at,
    )
