import random

from siftyard.functions.stemming import porter_stem, stem_root
from tests.brute_force import STEP_2, STEP_3, STEP_4, stem_of
from tests.support import evaluate

# Words from Porter's paper, with their expected stems after all five steps.
EXAMPLES = """
    caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan
    falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
    relational:relat rational:ration hopefulness:hope adoption:adopt probate:probat rate:rate
    cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil
"""


def generate_random_words():
    rng = random.Random(7)
    suffixes = [
        *STEP_2,
        *STEP_3,
        *STEP_4,
        "s",
        "ies",
        "sses",
        "eed",
        "ed",
        "ing",
        "y",
        "e",
        "ll",
    ]
    return sorted(
        {
            "".join(rng.choices("aeiouyybstlzwr", k=rng.randint(0, 6)))
            + "".join(rng.choices(suffixes, k=rng.randint(0, 3)))
            for _ in range(30_000)
        }
    )


def test_porter_stem_matches_published_examples(spark):
    words, stems = zip(*(example.split(":") for example in EXAMPLES.split()))
    assert evaluate(spark, porter_stem, words) == list(stems)


def test_porter_stem_leaves_unsupported_words_unchanged(spark):
    words = ["is", "Working", "cafés", "chef's", "4things", "", None]
    assert evaluate(spark, porter_stem, words) == words


def test_porter_stem_matches_reference_implementation(spark):
    words = generate_random_words()
    assert dict(zip(words, evaluate(spark, porter_stem, words))) == {
        w: stem_of(w) for w in words
    }


def test_stem_root_is_prefix_of_original_word():
    assert all(
        word.startswith(stem_root(stem_of(word))) for word in generate_random_words()
    )
