from itertools import product

import pytest

from siftyard.functions.edit_distance import get_auto_max_edits, edit_distance
from tests.brute_force import edits_between
from tests.support import evaluate

WORDS = [
    "".join(letters)
    for length in range(6)
    for letters in product("ab.🍋", repeat=length)
]


@pytest.mark.parametrize("term", ["a", "ba", "a.b", "ab🍋a"])
@pytest.mark.parametrize("swaps", [True, False])
def test_edit_distance_matches_recursive_reference(spark, term, swaps):
    exact_distances = [edits_between(term, word, swaps) for word in WORDS]
    actual = evaluate(spark, lambda word: edit_distance(word, term, 2, swaps), WORDS)
    assert actual == [
        distance if distance <= 2 else None for distance in exact_distances
    ]


def test_handles_long_terms(spark):
    term = "abcdefghij" * 30
    typo = term[:100] + "ba" + term[102:-1]
    assert evaluate(spark, lambda word: edit_distance(word, term, 2), [typo, None]) == [
        2,
        None,
    ]


def test_short_terms_allow_fewer_edits():
    assert [get_auto_max_edits("x" * length) for length in (2, 3, 5, 6)] == [0, 1, 1, 2]


def test_rejects_max_edits_above_two(spark):
    with pytest.raises(ValueError, match="between 0 and 2"):
        edit_distance("word", "term", 3)
