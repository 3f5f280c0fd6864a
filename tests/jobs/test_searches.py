"""Check searches that cannot be expressed in SQL against Python reference implementations."""

from collections import Counter

from siftyard.jobs import text_indexing, text_search, vector_search
from tests.brute_force import (
    bm25_scores,
    edits_between,
    is_valid_vector,
    neighbor_recall,
    stem_of,
)
from tests.support import WORD, assert_rows, fetch_sql_rows, tokenize_words

SYNONYMS = {"firm": ["company"], "love": ["love", "enjoy"], "enjoy": ["love", "enjoy"]}
QUERY_TERMS = {"love", "enjoi", "work"}


def read_product_texts(data_dir, column):
    return dict(fetch_sql_rows(data_dir, f"SELECT product_id, {column} FROM products"))


def word_forms(word):
    return {stem_of(term) for term in SYNONYMS.get(word, [word])}


def test_description_stems_and_frequencies_match_reference(spark, data_dir):
    documents = [
        tokenize_words(text)
        for text in read_product_texts(data_dir, "description").values()
    ]
    counts = Counter(word for words in documents for word in words)
    doc_freqs = Counter(
        stem for words in documents for stem in set(map(stem_of, words))
    )
    expected = [
        (word, stem_of(word), n, doc_freqs[stem_of(word)]) for word, n in counts.items()
    ]
    assert_rows(text_indexing.description_stems(spark, data_dir), expected)


def test_bm25_scoring_with_synonyms_and_stemming(spark, data_dir):
    descriptions = read_product_texts(data_dir, "description").items()
    scores = bm25_scores(
        {key: list(map(word_forms, tokenize_words(text))) for key, text in descriptions}
    )
    expected = [
        (
            key,
            max(term_scores.get("love", 0), term_scores.get("enjoi", 0))
            + term_scores.get("work", 0),
        )
        for key, term_scores in scores.items()
        if QUERY_TERMS & term_scores.keys()
    ]
    assert_rows(text_search.search_synonyms_stems(spark, data_dir), expected)


def test_highlighting_with_synonyms_and_stemming(spark, data_dir):
    def is_hit(word):
        return bool(word_forms(word.lower()) & QUERY_TERMS)

    expected = [
        (
            key,
            hit_count,
            WORD.sub(
                lambda word: f"<em>{word[0]}</em>" if is_hit(word[0]) else word[0], text
            ),
        )
        for key, text in read_product_texts(data_dir, "description").items()
        if (hit_count := sum(map(is_hit, tokenize_words(text))))
    ]
    assert_rows(text_search.search_highlight(spark, data_dir), expected)


def test_fuzzy_search_hits_and_scores_match_reference(spark, data_dir):
    requests = {
        "auto": (["l0bster"], 2),
        "both": (["l0bster", "love"], 1),
        "swap": (["lvie"], 1),
        "no_swap": (["lvie"], 1),
        "raw_term": (["LOBSTER"], 2),
    }
    names = read_product_texts(data_dir, "name").items()
    expected = []
    for key, scores in bm25_scores(
        {k: [[w] for w in tokenize_words(name)] for k, name in names}
    ).items():
        for request, (terms, max_edits) in requests.items():
            term_hits = [
                [
                    (edits, score / (1 + edits))
                    for word, score in scores.items()
                    if (edits := edits_between(term, word, request != "no_swap"))
                    <= max_edits
                ]
                for term in terms
            ]
            if all(term_hits):
                score = sum(max(score for _, score in hits) for hits in term_hits)
                expected.append(
                    (request, key, sum(min(hits)[0] for hits in term_hits), score)
                )
    assert_rows(text_search.search_fuzzy(spark, data_dir), expected)


def test_approximate_neighbor_recall_is_at_least_90_percent(spark, data_dir):
    rows = fetch_sql_rows(data_dir, "SELECT vector_id, vector FROM named_vectors")
    vectors = {key: vector for key, vector in rows if is_valid_vector(vector)}
    neighbors = vector_search.vector_neighbors_approx(spark, data_dir).collect()
    assert neighbor_recall(vectors, neighbors) >= 0.9
