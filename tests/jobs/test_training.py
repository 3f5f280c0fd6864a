import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from siftyard.jobs import training
from tests.brute_force import is_valid_vector, parse_json_object, fit_nearest_centroid
from tests.support import assert_rows, assert_same_rows, fetch_sql_rows, tokenize_words


def named_vectors(data_dir):
    return fetch_sql_rows(
        data_dir, "SELECT vector_id, dataset, label, vector FROM named_vectors"
    )


def examples_by_dataset(data_dir):
    examples = defaultdict(dict)
    for vector_id, dataset, label, vector in named_vectors(data_dir):
        if dataset is not None and label is not None and is_valid_vector(vector):
            examples[dataset][vector_id] = label, vector
    return examples


def test_splits_and_encodes_stories(spark, data_dir):
    sql = "SELECT story_id, content FROM stories WHERE content IS NOT NULL"
    stories = {
        story_id: tokenize_words(content)
        for story_id, content in fetch_sql_rows(data_dir, sql)
    }
    counts = Counter(word for words in stories.values() for word in words)
    vocab = {
        word: n
        for n, word in enumerate(sorted(counts, key=lambda w: (-counts[w], w)), 1)
    }
    rows = training.text_dataset_prepare(spark, data_dir).collect()
    assert sorted(row.story_id for row in rows) == sorted(stories)
    test_size = math.ceil(len(rows) / 10)
    assert Counter(row.split for row in rows) == {
        "test": test_size,
        "train": len(rows) - test_size,
    }
    for row in rows:
        padded_ids = ([vocab[word] for word in stories[row.story_id]] + [0] * 128)[:128]
        assert row.input_ids == row.labels == padded_ids
        assert row.attention_mask == [min(token_id, 1) for token_id in padded_ids]


def test_encodes_stories_as_subwords(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{training.SUBWORD_TOKENIZER}"
    )
    sql = "SELECT story_id, content FROM stories WHERE content IS NOT NULL"
    stories = dict(fetch_sql_rows(data_dir, sql))
    rows = training.text_dataset_subwords(spark, data_dir).collect()
    assert sorted(row.story_id for row in rows) == sorted(stories)
    assert sum(row.split == "test" for row in rows) == math.ceil(len(rows) / 10)
    for row in rows:
        token_ids = tokenizer.encode(
            stories[row.story_id], add_special_tokens=False
        ).ids
        assert row.input_ids == row.labels == (token_ids + [50_256] * 128)[:128]
        assert row.attention_mask == [
            int(position < len(token_ids)) for position in range(128)
        ]


def test_classifiers_fit_on_train_split_only(spark, data_dir):
    rows = training.classifier_train_evaluate(spark, data_dir).collect()
    expected = []
    splits = {row.vector_id: row.split for row in rows}
    for dataset, examples in examples_by_dataset(data_dir).items():
        predict = fit_nearest_centroid(
            pair for k, pair in examples.items() if splits[k] == "train"
        )
        test_set = [
            pair for vector_id, pair in examples.items() if splits[vector_id] == "test"
        ]
        accuracy = float(
            np.mean([predict(vector) == label for label, vector in test_set])
        )
        assert len(test_set) == math.ceil(len(examples) / 10)
        assert len(examples) < 200 or accuracy > 0.6
        for vector_id, (label, vector) in examples.items():
            expected.append(
                (
                    vector_id,
                    dataset,
                    label,
                    splits[vector_id],
                    predict(vector),
                    accuracy,
                )
            )
    assert_same_rows(rows, expected)


def test_routes_each_vector_to_its_dataset_model(spark, data_dir):
    examples = examples_by_dataset(data_dir)
    expected = []
    models = {
        dataset: fit_nearest_centroid(examples[dataset].values())
        for dataset in examples
    }
    for vector_id, dataset, _, vector in named_vectors(data_dir):
        if not is_valid_vector(vector):
            expected.append((vector_id, dataset, "bad_vector", None))
        elif dataset not in models:
            expected.append((vector_id, dataset, "no_model", None))
        else:
            expected.append((vector_id, dataset, "ok", models[dataset](vector)))
    assert_rows(training.routed_label_prediction(spark, data_dir), expected)


def test_sentiment_agrees_with_logged_predictions(spark, data_dir):
    sql = "SELECT message_id, payload FROM topic_messages WHERE topic = 'feedback'"
    messages = {
        message_id: parse_json_object(payload) or {}
        for message_id, payload in fetch_sql_rows(data_dir, sql)
    }
    scores_by_message = defaultdict(list)
    label_matches = []
    for message_id, label, score, rank in training.sentiment_scores(
        spark, data_dir
    ).collect():
        scores_by_message[message_id].append((-score, label, rank))
    assert scores_by_message.keys() == {
        k for k, body in messages.items() if isinstance(body.get("query"), str)
    }
    for message_id, entries in scores_by_message.items():
        negated_scores, labels, ranks = zip(*sorted(entries))
        assert ranks == (1, 2, 3) and sorted(labels) == list(training.SENTIMENTS)
        assert -sum(negated_scores) == pytest.approx(1)
        if logged_match := re.match(
            r"\[\[\{'label': '(\w+)'", str(messages[message_id].get("response"))
        ):
            label_matches.append(labels[0] == logged_match[1])
    assert np.mean(label_matches) >= 0.65


def test_assigns_label_ids_in_sorted_order_per_dataset(spark, sample_dir):
    counts = Counter(
        row[1:3] for row in named_vectors(sample_dir) if None not in row[1:3]
    )
    expected = [
        (
            dataset,
            label,
            sum(
                other_label < label
                for other_dataset, other_label in counts
                if other_dataset == dataset
            ),
            count,
        )
        for (dataset, label), count in counts.items()
    ]
    assert_rows(training.label_dictionary(spark, sample_dir), expected)
