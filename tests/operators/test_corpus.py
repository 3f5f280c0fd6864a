import pytest

from siftyard.operators import analysis
from siftyard.operators.analysis import (
    KEYWORD,
    LOWERCASE,
    STEM,
    UPPERCASE,
    Analyzer,
    synonyms,
)
from siftyard.operators.corpus import Corpus, Field
from siftyard.operators.stored_index import StoredIndex
from tests.support import assert_rows, get_executed_plan


def make_single_document_corpus(spark, text, *token_filters):
    df = spark.createDataFrame([(1, text), (2, None), (3, "?")], "id int, text string")
    return Corpus(df, "id", {"text": Field("text", Analyzer(token_filters))})


def test_token_filters_apply_in_order(spark):
    stop_filter = analysis.language_stop_words("danish")
    stop_first_df = make_single_document_corpus(
        spark, "salt og peber", stop_filter, UPPERCASE
    ).tokens("text")
    stop_last_df = make_single_document_corpus(
        spark, "salt og peber", UPPERCASE, stop_filter
    ).tokens("text")
    assert_rows(stop_first_df.select("pos", "term"), [(0, "SALT"), (2, "PEBER")])
    assert_rows(
        stop_last_df.select("pos", "term"), [(0, "SALT"), (1, "OG"), (2, "PEBER")]
    )


def test_synonyms_apply_once_and_share_a_position(spark, tmp_path):
    rules_path = tmp_path / "rules.txt"
    rules_path.write_text(
        "# drinks\n\ncola, soda => pop\npop => fizz, bang\n tea , chai\n"
    )
    corpus = make_single_document_corpus(
        spark,
        "Soda pop tea",
        LOWERCASE,
        analysis.synonyms_from_file(spark, str(rules_path)),
    )
    expected = [(0, "pop"), (1, "fizz"), (1, "bang"), (2, "tea"), (2, "chai")]
    assert_rows(corpus.tokens("text").select("pos", "term"), expected)
    assert_rows(corpus.lengths("text"), [(1, 3)])


def test_synonyms_with_same_stem_are_deduplicated(spark):
    corpus = make_single_document_corpus(
        spark, "the cook", analysis.stop_words(), synonyms(["cook, cooks"]), STEM
    )
    assert_rows(corpus.postings("text"), [(1, "cook", 1, [1], 1)])
    assert_rows(corpus.tokens("text"), [(1, 1, "cook", "cook")])


@pytest.mark.parametrize("rule", ["ice cream, gelato", "a => b => c", "a =>"])
def test_rejects_unsupported_synonym_rules(rule):
    with pytest.raises(ValueError, match="single words"):
        synonyms([rule])


def test_positions_continue_across_array_elements(spark):
    df = spark.createDataFrame(
        [(1, ["Red Tea", None, "tea", ""])], "id int, tags array<string>"
    )
    fields = {
        "words": Field("tags", many=True),
        "whole": Field("tags", KEYWORD, many=True),
    }
    tokenized_df, keyword_df = (
        Corpus(df, "id", fields).postings(name).drop("id") for name in fields
    )
    assert_rows(tokenized_df, [("red", 1, [0], 3), ("tea", 2, [1, 2], 3)])
    assert_rows(
        keyword_df, [("Red Tea", 1, [0], 3), ("tea", 1, [2], 3), ("", 1, [3], 3)]
    )


def test_postings_tokenize_once_without_shuffle(spark):
    plan = get_executed_plan(
        make_single_document_corpus(spark, "a b a", LOWERCASE)
        .postings("text")
        .filter("tf > 1")
    )
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


def test_index_rebuild_removes_stale_terms(spark, tmp_path):
    StoredIndex.build(
        make_single_document_corpus(spark, "That", LOWERCASE), str(tmp_path)
    )
    rebuilt_index = StoredIndex.build(
        make_single_document_corpus(spark, "That", UPPERCASE), str(tmp_path)
    )
    index = StoredIndex.open(spark, str(tmp_path), "id", rebuilt_index.fields)
    assert_rows(index.postings("text").select("term"), [("THAT",)])
    assert_rows(index.lengths("text"), [(1, 1)])
