import math
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import coalesce, col, lit

from siftyard.operators.analysis import (
    KEYWORD,
    LOWERCASE,
    STEM,
    UPPERCASE,
    Analyzer,
    stop_words,
    synonyms,
)
from siftyard.operators.batch_search import batch_search
from siftyard.operators.corpus import Corpus, Field
from siftyard.operators.fuzzy_search import FuzzyQuery, fuzzy_search
from siftyard.operators.search import Query, find_candidates, highlight
from siftyard.operators.stored_index import StoredIndex
from tests.brute_force import bm25_scores
from tests.support import assert_rows, get_executed_plan, tokenize_words


def make_corpus(spark, texts, analyzer=Analyzer()):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return Corpus(df, "id", {"text": Field("text", analyzer)})


def hits(candidates, score):
    return dict(candidates.rows.select("id", score.alias("score")).dropna().collect())


def random_texts(seed, count, max_words):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aaaabbbccdefg", k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


TEXTS = [*random_texts(0, 150, 9), None]
SCORES = bm25_scores(
    {
        doc_id: [[word] for word in tokenize_words(text)]
        for doc_id, text in enumerate(TEXTS)
    }
)


@pytest.fixture(scope="module", params=["table", "stored index"])
def source(request, spark, tmp_path_factory):
    corpus = make_corpus(spark, TEXTS)
    if request.param == "table":
        return corpus
    return StoredIndex.build(corpus, str(tmp_path_factory.mktemp("index")))


@pytest.mark.parametrize("operator, needed", [("or", any), ("and", all)])
def test_match_scores_are_bm25(source, operator, needed):
    candidates = find_candidates(source, {"q": Query("text", "A, d!")})
    expected = {
        doc_id: scores.get("a", 0) + scores.get("d", 0)
        for doc_id, scores in SCORES.items()
        if needed(term in scores for term in "ad")
    }
    assert hits(candidates, candidates["q"].match(operator)) == pytest.approx(expected)


def test_queries_without_indexed_terms_match_nothing(source):
    candidates = find_candidates(
        source, {"blank": Query("text", "?!"), "unknown": Query("text", "zebra")}
    )
    for query in candidates.evidence.values():
        assert (
            hits(
                candidates, coalesce(query.match(), query.match("and"), query.phrase())
            )
            == {}
        )


def test_unknown_field_error_includes_field_name(source):
    with pytest.raises(ValueError, match="no field 'title', only text"):
        find_candidates(source, {"q": Query("title", "a")})


def min_phrase_distances(text, phrase):
    term_positions = [
        [pos for pos, word in enumerate(tokenize_words(text)) if word == term]
        for term in phrase.split()
    ]
    min_distances = {}
    for positions in product(*term_positions):
        first_term_positions = [
            pos for pos, term in zip(positions, phrase.split()) if term == phrase[0]
        ]
        if len(set(positions)) == len(positions) and positions[0] == min(
            first_term_positions
        ):
            starts = [pos - offset for offset, pos in enumerate(positions)]
            min_distances[positions[0]] = min(
                max(starts) - min(starts), min_distances.get(positions[0], math.inf)
            )
    return list(min_distances.values())


@pytest.mark.parametrize("phrase", ["a", "a b", "b a c", "a b a", "b a a"])
def test_phrase_distances_match_brute_force(source, phrase):
    candidates = find_candidates(source, {"q": Query("text", phrase)})
    slops = (0, 1, 4)
    rows = candidates.rows.select(
        "id", *(candidates["q"].phrase_distances(slop) for slop in slops)
    ).collect()
    for doc_id, *distances_by_slop in rows:
        all_distances = min_phrase_distances(TEXTS[doc_id], phrase)
        assert distances_by_slop == [
            [distance for distance in all_distances if distance <= slop]
            for slop in slops
        ]


def test_batch_search_matches_brute_force(spark, source):
    queries = [*random_texts(1, 40, 5), "A", "zebra", "zebra g", None]
    expected = []
    for query in set(queries):
        terms = set(tokenize_words(query))
        totals = {
            doc_id: sum(scores.get(term, 0) for term in terms)
            for doc_id, scores in SCORES.items()
        }
        ranked_ids = sorted(
            filter(totals.get, totals),
            key=lambda doc_id: (-round(totals[doc_id], 6), doc_id),
        )
        expected += [
            (query, rank, doc_id, totals[doc_id])
            for rank, doc_id in enumerate(ranked_ids[:4], 1)
        ]
    queries_df = spark.createDataFrame([(query,) for query in queries], "query string")
    assert_rows(batch_search(source, "text", queries_df, "query", size=4), expected)


def test_stored_index_prunes_partitions_and_pushes_down_term_filter(
    spark, configure, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    index = StoredIndex.build(make_corpus(spark, TEXTS), str(tmp_path))
    plan = get_executed_plan(index.postings_of({"text": ["a"]}))
    assert re.search(
        r"PartitionFilters: \[[^]]*field#\d+ = text[^]]*bucket#\d+ = \d", plan
    )
    assert "EqualTo(term,a)" in plan


def test_filter_preserves_scores_and_returns_only_candidates(source):
    candidates = find_candidates(
        source, {"q": Query("text", "g")}, keep=["text"], where=col("id") < 70
    )
    expected = [
        (k, TEXTS[k], scores["g"])
        for k, scores in SCORES.items()
        if "g" in scores and k < 70
    ]
    assert_rows(candidates.rows.select("id", "text", candidates["q"].match()), expected)
    assert find_candidates(
        source, {"q": Query("text", "g")}, every_row=True
    ).rows.count() == len(TEXTS)
    assert find_candidates(
        source, {"q": Query("text", "g")}, where=lit(False)
    ).rows.isEmpty()


def test_removed_stop_word_leaves_position_gap_in_phrase(spark):
    texts = ["bread and butter", "bread with butter", "bread butter"]
    corpus = make_corpus(spark, texts, Analyzer([LOWERCASE, stop_words()]))
    candidates = find_candidates(corpus, {"q": Query("text", "the bread or butter")})
    assert hits(candidates, candidates["q"].phrase()).keys() == {0, 1}


@pytest.mark.parametrize("slop", [0, 3])
def test_phrase_does_not_match_across_array_elements(spark, tmp_path, slop):
    tags = [
        (0, ["iced", None, "tea"]),
        (1, ["cold", "Iced Tea"]),
        (2, ["hot tea", "iced"]),
    ]
    df = spark.createDataFrame(tags, ["id", "tags"])
    corpus = Corpus(df, "id", {"tags": Field("tags", many=True)})
    for search_source in (corpus, StoredIndex.build(corpus, str(tmp_path))):
        candidates = find_candidates(search_source, {"q": Query("tags", "iced tea")})
        assert hits(candidates, candidates["q"].phrase(slop)).keys() == {1}


def test_query_can_override_field_analyzer(spark):
    corpus = make_corpus(spark, ["Fresh bread"], Analyzer([UPPERCASE]))
    candidates = find_candidates(
        corpus, {"own": Query("text", "bread"), "raw": Query("text", "bread", KEYWORD)}
    )
    assert_rows(
        candidates.rows.select(
            candidates["own"].matches(), candidates["raw"].matches()
        ),
        [(True, False)],
    )


def test_synonyms_and_stems_match_and_are_highlighted(spark):
    analyzer = Analyzer([LOWERCASE, synonyms(["bake, roast"]), STEM])
    corpus = make_corpus(
        spark, ["We ROAST <b>peppers</b>.", "A baker's pepper", "none"], analyzer
    )
    candidates = find_candidates(corpus, {"q": Query("text", "bake b pepper")})
    assert hits(candidates, candidates["q"].phrase()).keys() == {0}
    highlighted_df = highlight(corpus.rows, "text", "bake pepper", analyzer, "[", "]")
    assert_rows(
        highlighted_df.select("hits", "highlighted"),
        [(2, "We [ROAST] <b>[peppers]</b>."), (1, "A baker's [pepper]"), (0, "none")],
    )


def test_fuzzy_search_counts_transposition_as_one_edit(spark):
    queries = {
        "swap": FuzzyQuery("text", "Braed"),
        "no_swap": FuzzyQuery("text", "braed", swaps=False),
        "both": FuzzyQuery("text", "ry bread", edits=1, operator="and"),
        "blank": FuzzyQuery("text", "", operator="and"),
    }
    result_df = fuzzy_search(
        make_corpus(spark, ["Rye bread", "brad braed", "tea"]), queries
    )
    expected = [("swap", 0, 1), ("swap", 1, 0), ("no_swap", 1, 0), ("both", 0, 1)]
    assert_rows(result_df.drop("score"), expected)
