from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size

from siftyard.functions.columns import find_indexes
from siftyard.functions.text import fold_accents, highlight_words, strip_html, words
from tests.support import WORD, evaluate, tokenize_words

TEXTS = st.lists(st.text("aB7_ .'’-é抹🙂\n<>", max_size=25), min_size=20, max_size=30)


def test_words_keep_inner_apostrophes_and_dots(spark):
    actual = evaluate(
        spark, words, ["The Chef's 1.5 slow-cooked... DISHES! :-)", "?!", None]
    )
    assert actual == [["the", "chef's", "1.5", "slow", "cooked", "dishes"], [], None]


@given(TEXTS)
def test_words_match_reference_tokenizer(spark, texts):
    assert evaluate(spark, words, texts) == [tokenize_words(text) for text in texts]


def test_long_dotted_word_does_not_cause_stack_overflow(spark):
    assert evaluate(spark, lambda text: size(words(text)), ["a." * 200_000]) == [1]


def test_strip_html_removes_tags_then_decodes_entities_once(spark):
    cases = {
        'a<b class="x"\n>b</b>c': "a b c",
        "&lt;i&gt; &amp;lt; &copy; it&apos;s": "<i> &lt; &copy; it's",
        "1 < 2 <br> 3 < 4": "1   3 < 4",
        "<" * 100_000: "<" * 100_000,
    }
    assert evaluate(spark, strip_html, list(cases)) == list(cases.values())


def test_fold_accents_only_changes_latin_letters(spark):
    cases = {
        "crème": "creme",
        "BLÅBÆR": "BLABAER",
        "Straße": "Strasse",
        "søt": "sot",
        "йод": "йод",
    }
    cases |= {"İz".lower(): "iz", "ǿ": "o"}
    assert evaluate(spark, fold_accents, list(cases)) == list(cases.values())


@given(TEXTS)
def test_highlight_words_only_changes_matching_tokens(spark, texts):
    def find_matches(tokens):
        return find_indexes(tokens, lambda word: word.contains("a"))

    actual = evaluate(
        spark, lambda text: highlight_words(text, find_matches, "[", "]"), texts
    )
    for text, (hit_count, highlighted) in zip(texts, actual):
        assert highlighted == WORD.sub(
            lambda m: f"[{m[0]}]" if "a" in m[0] else m[0], text
        )
        assert hit_count == highlighted.count("[")
