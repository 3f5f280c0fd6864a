import pytest

from siftyard.models import classifiers
from siftyard.models.sentiment import TextClassifier
from tests.support import assert_rows, get_executed_plan


@pytest.mark.parametrize("most_shared", [0, 1_000])
def test_predicts_each_row_with_its_group_model(spark, monkeypatch, most_shared):
    monkeypatch.setattr(classifiers, "MOST_SHARED_WEIGHTS", most_shared)
    examples = [
        ("a", "low", [0.0]),
        ("a", "low", [2.0]),
        ("a", "high", [5.0]),
        ("b", "only", [0.0]),
    ]
    train_df = spark.createDataFrame(
        examples, "kind string, label string, v array<float>"
    )
    models_df = classifiers.fit_classifiers(train_df, "kind", "label", "v", 1)
    assert ("a", "low", 1, 2, [1.0]) in models_df.collect()
    inputs = [
        ("a", [2.0]),
        ("a", [3.0]),
        ("b", [5.0]),
        ("c", [1.0]),
        (None, [1.0]),
        ("a", None),
    ]
    rows = [(key, *row) for key, row in enumerate(inputs)]
    test_df = spark.createDataFrame(
        rows, "id int, kind string, v array<float>"
    ).coalesce(2)
    predictions_df = classifiers.predict_labels(
        test_df, models_df, "id", "kind", "v", 1
    )
    assert_rows(
        predictions_df.drop("kind"),
        enumerate(["low", "high", "only", None, None, None]),
    )
    assert ("Join" in get_executed_plan(predictions_df)) == (most_shared == 0)


def test_accuracy_counts_null_prediction_as_incorrect(spark):
    df = spark.createDataFrame(
        [("a", "a"), ("b", "a"), (None, "a"), ("b", "b")], ["said", "label"]
    )
    assert df.agg(classifiers.accuracy("said", "label")).first()[0] == 0.5


def test_scores_label_without_training_examples(spark):
    train_df = spark.createDataFrame(
        [("Lovely", "yes"), ("awful", "no")] * 5, ["text", "label"]
    )
    classifier = TextClassifier.fit(train_df, "text", "label", ["maybe", "no", "yes"])
    test_df = spark.createDataFrame(
        [(1, "so lovely"), (2, None)], "id int, text string"
    )
    text_scores, null_text_scores = (
        row.scores for row in sorted(classifier.score(test_df, "id", "text").collect())
    )
    assert [label for label, _ in text_scores] == ["yes", "no", "maybe"]
    assert [label for label, _ in null_text_scores] == ["no", "yes", "maybe"]
