"""Brute-force reference implementations used to verify the Spark algorithms."""

import json
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np

# Suffix rules for steps 2 to 4 of the Porter stemmer (Porter, 1980).
STEP_2 = dict(
    ational="ate",
    tional="tion",
    enci="ence",
    anci="ance",
    izer="ize",
    abli="able",
    alli="al",
    entli="ent",
    eli="e",
    ousli="ous",
    ization="ize",
    ation="ate",
    ator="ate",
    alism="al",
    iveness="ive",
    fulness="ful",
    ousness="ous",
    aliti="al",
    iviti="ive",
    biliti="ble",
)
STEP_3 = dict(icate="ic", ative="", alize="al", iciti="ic", ical="ic", ful="", ness="")
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def letter_classes(word):
    classes = ""
    for letter in word:
        classes += (
            "v" if letter in "aeiou" or letter == "y" and classes[-1:] == "c" else "c"
        )
    return classes


def measure(stem):
    return letter_classes(stem).count("vc")


def ends_with_cvc(stem):
    return letter_classes(stem).endswith("cvc") and stem[-1] not in "wxy"


def replace_suffix(word, rules, min_measure):
    suffix = max(
        (suffix for suffix in rules if word.endswith(suffix)), key=len, default=None
    )
    if suffix is None:
        return word
    stem = word.removesuffix(suffix)
    rule_applies = measure(stem) >= min_measure and (
        suffix != "ion" or stem.endswith(("s", "t"))
    )
    return stem + rules[suffix] if rule_applies else word


def strip_participle_suffix(word):
    if word.endswith("eed"):
        return replace_suffix(word, {"eed": "ee"}, 1)
    stem = replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if stem == word or "v" not in letter_classes(stem):
        return word
    if stem.endswith(("at", "bl", "iz")) or measure(stem) == 1 and ends_with_cvc(stem):
        return stem + "e"
    has_double_consonant = letter_classes(stem).endswith("cc") and stem[-1] == stem[-2]
    return stem[:-1] if has_double_consonant and stem[-1] not in "lsz" else stem


@cache
def stem_of(word):
    if len(word) < 3 or not all("a" <= letter <= "z" for letter in word):
        return word
    word = strip_participle_suffix(
        replace_suffix(word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, 0)
    )
    if word.endswith("y") and "v" in letter_classes(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((STEP_2, 1), (STEP_3, 1), (STEP_4, 2)):
        word = replace_suffix(word, rules, min_measure)
    word = replace_suffix(word, {"e": ""}, 2 if ends_with_cvc(word[:-1]) else 1)
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


@cache
def edits_between(left, right, swaps=True):
    if not left or not right:
        return len(left) + len(right)
    costs = [
        edits_between(left[1:], right[1:], swaps) + (left[0] != right[0]),
        edits_between(left[1:], right, swaps) + 1,
        edits_between(left, right[1:], swaps) + 1,
    ]
    if swaps and len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(edits_between(left[2:], right[2:], swaps) + 1)
    return min(costs)


def bm25_scores(documents):
    """Compute BM25 scores as ``{id: {term: score}}`` from ``{id: [terms at each position]}``."""
    documents = {
        doc_id: positions for doc_id, positions in documents.items() if positions
    }
    term_freqs = {
        doc_id: Counter(t for terms in positions for t in terms)
        for doc_id, positions in documents.items()
    }
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    avg_doc_length = sum(map(len, documents.values())) / max(len(documents), 1)

    def score_term(term, tf, doc_length):
        idf = math.log(
            1 + (len(documents) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_length / avg_doc_length))

    return {
        doc_id: {
            term: score_term(term, tf, len(documents[doc_id]))
            for term, tf in counts.items()
        }
        for doc_id, counts in term_freqs.items()
    }


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_bulk_actions(lines):
    """Yield valid ``(op, id, document)`` product actions from ``(file_name, line_no, line)`` rows."""
    for _, rows in groupby(sorted(lines), key=lambda row: row[0]):
        objects = [parse_json_object(line) for _, _, line in rows if line.strip()]
        for action, document in zip(objects[::2], objects[1::2]):
            if action is None or document is None or len(action) != 1:
                continue
            ((op, metadata),) = action.items()
            is_supported = op in ("index", "create", "update", "delete") and isinstance(
                metadata, dict
            )
            if is_supported and metadata.get("_index", "products") == "products":
                doc_id = metadata.get("_id")
                if type(doc_id) is int or isinstance(doc_id, str) and doc_id.isdigit():
                    yield op, int(doc_id), document


def replay_actions(table, actions):
    """Apply ``(op, id, document)`` actions to ``{id: row}`` in order; return their success flags."""
    outcomes = []
    for op, doc_id, document in actions:
        outcomes.append(op != ("create" if doc_id in table else "update"))
        if op == "delete":
            table.pop(doc_id, None)
        elif outcomes[-1]:
            table[doc_id] = table[doc_id] | document if op == "update" else document
    return outcomes


def neighbor_recall(vectors, results, k=5):
    """Validate ``(id, rank, neighbor, score)`` rows against ``{id: vector}``; return recall@k."""
    index_by_id = {vector_id: index for index, vector_id in enumerate(vectors)}
    unit_vectors = np.array(list(vectors.values()), dtype=np.float32).astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    k, hits_by_id, true_positives = min(k, len(index_by_id) - 1), defaultdict(list), 0
    for vector_id, _, neighbor, score in sorted(results):
        hits_by_id[vector_id].append((-score, neighbor))
    assert hits_by_id.keys() == index_by_id.keys()
    for vector_id, hits in hits_by_id.items():
        scores = unit_vectors @ unit_vectors[index_by_id[vector_id]] + 1
        scores[index_by_id[vector_id]] = -1
        assert (
            hits == sorted(hits)
            and len({neighbor for _, neighbor in hits}) == len(hits) == k
        )
        assert all(
            abs(score + scores[index_by_id[neighbor]]) < 1e-9
            for score, neighbor in hits
        )
        true_positives += sum(
            -score >= np.partition(scores, -k)[-k] - 1e-5 for score, _ in hits
        )
    return true_positives / len(results)


def is_valid_vector(vector):
    is_complete = vector is not None and len(vector) == 50 and None not in vector
    return is_complete and all(map(math.isfinite, vector)) and any(vector)


def fit_nearest_centroid(examples):
    """Fit a nearest-centroid classifier on ``(label, vector)`` pairs; return a predict function."""
    vectors_by_label = defaultdict(list)
    for label, vector in examples:
        vectors_by_label[label].append(vector)
    centroids = {
        label: np.mean(vectors_by_label[label], axis=0)
        for label in sorted(vectors_by_label)
    }
    return lambda vector: min(
        centroids, key=lambda label: np.linalg.norm(centroids[label] - vector)
    )


def catalogue_after_bulk_load(products, lines):
    """Return ``(product_id, name, price, in_stock, tags)`` rows after applying the bulk actions."""
    field_types = {"name": str, "price": int, "in_stock": int, "tags": list}
    table = {
        product_id: dict(zip(field_types, values)) for product_id, *values in products
    }
    replay_actions(table, parse_bulk_actions(lines))

    def null_if_mistyped(value, expected_type):
        if type(value) is not expected_type:
            return None
        return (
            [null_if_mistyped(tag, str) for tag in value]
            if expected_type is list
            else value
        )

    return [
        (
            product_id,
            *(
                null_if_mistyped(row.get(name), expected_type)
                for name, expected_type in field_types.items()
            ),
        )
        for product_id, row in table.items()
    ]
