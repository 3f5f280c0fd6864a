"""Jobs for dataset preparation, model training and inference."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, when

from siftyard.functions.json_values import as_double, as_string, parse_fields
from siftyard.functions.vectors import is_valid_vector
from siftyard.jobs.document_loads import VECTOR_DIMS
from siftyard.jobs.feedback import FEEDBACK_TOPIC
from siftyard.models.classifiers import accuracy, fit_classifiers, predict_labels
from siftyard.models.datasets import (
    encode_subwords,
    encode_words,
    build_label_index,
    build_vocabulary,
)
from siftyard.models.sentiment import TextClassifier
from siftyard.models.splits import assign_train_test_split
from siftyard.operators.conformance import require_strings
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize, scratch_folder
from siftyard.plans.skew import skew_aware_join
from siftyard.sources.tables import (
    read_collection,
    read_table,
    read_text_table,
    read_topic,
)
from siftyard.sources.versions import read_current, write_version

SENTIMENTS = ("negative", "neutral", "positive")
NEGATIVE_UP_TO, POSITIVE_FROM = 2, 4
# This vocabulary has no padding token, so pad with the end-of-text token.
SUBWORD_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50_256


def run_text_preparation(
    stories: DataFrame, output_dir: str, seed: int = 0
) -> DataFrame:
    """Split stories 90/10 (train/test) and encode each as 128 word IDs, attention mask and labels.

    Writes ``vocabulary`` and ``examples``. Examples are partitioned by split and omit the raw text.
    """
    texts = _select_story_texts(stories)
    vocabulary = write_version(
        build_vocabulary(texts, "content"), f"{output_dir}/vocabulary"
    )
    split_df = assign_train_test_split(texts, "story_id", seed=seed)
    examples = encode_words(split_df, "story_id", "content", vocabulary, keep=["split"])
    return write_version(examples, f"{output_dir}/examples", partition_by=["split"])


def run_subword_preparation(
    stories: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    padding_id: int,
    seed: int = 0,
) -> DataFrame:
    """Split stories 90/10 (train/test) and encode each with a pretrained subword tokenizer."""
    split_df = assign_train_test_split(
        _select_story_texts(stories), "story_id", seed=seed
    )
    examples = encode_subwords(
        split_df, "story_id", "content", tokenizer_file, padding_id, keep=["split"]
    )
    return write_version(examples, f"{output_dir}/examples", partition_by=["split"])


def run_classifier_training(
    vectors: DataFrame, output_dir: str, seed: int = 0
) -> DataFrame:
    """Train a classifier on each dataset's labelled vectors and evaluate it on a 10% holdout.

    Writes ``models`` (including label IDs) and ``accuracy``. Returns predictions for both splits.
    """
    split_df = assign_train_test_split(
        _filter_labelled_vectors(vectors), "vector_id", "dataset", seed=seed
    )
    models = _fit_and_save(
        split_df.filter(col("split") == "train"), f"{output_dir}/models"
    )
    predictions = materialize(_predict(split_df, models))
    test_by_dataset = predictions.filter(col("split") == "test").groupBy("dataset")
    metrics = test_by_dataset.agg(
        accuracy("predicted_label", "label").alias("accuracy")
    )
    saved_metrics = write_version(metrics, f"{output_dir}/accuracy")
    joined_df = skew_aware_join(
        predictions, saved_metrics, "dataset", spread_by="vector_id"
    )
    return joined_df.select(*predictions.columns, "accuracy")


def run_routed_prediction(
    spark: SparkSession, vectors: DataFrame, models_dir: str
) -> DataFrame:
    """Predict each vector's label with its dataset's saved model; report failures in ``status``."""
    valid_vector = when(is_valid_vector("vector", VECTOR_DIMS), col("vector"))
    features = evaluate_once(
        vectors.select("vector_id", "dataset", "vector"), vector=valid_vector
    )
    features = features.withColumn("valid", col("vector").isNotNull())
    status = (
        when(~col("valid"), "bad_vector")
        .when(col("predicted_label").isNull(), "no_model")
        .otherwise("ok")
    )
    predictions = _predict(features, read_current(spark, models_dir))
    return predictions.select(
        "vector_id", "dataset", status.alias("status"), "predicted_label"
    )


def run_sentiment_training(review_requests: DataFrame, model_dir: str) -> DataFrame:
    """Train a sentiment model on raw reviews with text and a numeric rating; save its weights."""
    reviews = evaluate_once(
        review_requests, review=parse_fields("body", ["content", "rating"])
    )
    parsed_df = evaluate_once(
        reviews, content=as_string("review.content"), rating=as_double("review.rating")
    )
    rating, (negative, neutral, positive) = col("rating"), SENTIMENTS
    sentiment = (
        when(rating <= NEGATIVE_UP_TO, negative)
        .when(rating >= POSITIVE_FROM, positive)
        .when(rating.isNotNull(), neutral)
    )
    examples = parsed_df.withColumn("sentiment", sentiment)
    classifier = TextClassifier.fit(examples, "content", "sentiment", SENTIMENTS)
    return write_version(classifier.weights, model_dir)


def run_sentiment_scoring(messages: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each JSON message's ``query`` with saved weights and return a ranked row per label."""
    queries = require_strings(messages, "payload", ["query"]).filter(
        col("error").isNull()
    )
    scored_df = TextClassifier(weights).score(queries, "message_id", "query")
    ranked_df = scored_df.select(
        "message_id", posexplode_outer("scores").alias("place", "scored")
    )
    return ranked_df.selectExpr("message_id", "scored.*", "place + 1 AS rank")


def text_dataset_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stories as word-level train and test examples."""
    return run_text_preparation(
        read_text_table(spark, data_dir, "stories"), scratch_folder(spark)
    )


def text_dataset_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and encode the stories using the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_file = (
        f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{SUBWORD_TOKENIZER}"
    )
    stories = read_text_table(spark, data_dir, "stories")
    return run_subword_preparation(
        stories, scratch_folder(spark), tokenizer_file, END_OF_TEXT_ID
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bidirectional mapping between labels and IDs for each labelled dataset."""
    return build_label_index(
        read_table(spark, data_dir, "named_vectors"), "dataset", "label"
    )


def classifier_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled vector's split and prediction, with its dataset's test accuracy."""
    vectors = read_table(spark, data_dir, "named_vectors")
    return run_classifier_training(vectors, scratch_folder(spark))


def routed_label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on all labelled vectors, then run inference on every vector."""
    vectors = read_table(spark, data_dir, "named_vectors")
    models_dir = scratch_folder(spark)
    _fit_and_save(_filter_labelled_vectors(vectors), models_dir)
    return run_routed_prediction(spark, vectors, models_dir)


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three ranked sentiment scores for each query on the feedback topic."""
    reviews = read_collection(spark, data_dir, "reviews")
    weights = run_sentiment_training(reviews, scratch_folder(spark))
    return run_sentiment_scoring(read_topic(spark, data_dir, FEEDBACK_TOPIC), weights)


def _select_story_texts(stories: DataFrame) -> DataFrame:
    return stories.filter(col("content").isNotNull()).select("story_id", "content")


def _filter_labelled_vectors(vectors: DataFrame) -> DataFrame:
    labelled_df = vectors.select("vector_id", "dataset", "label", "vector").dropna()
    return labelled_df.filter(is_valid_vector("vector", VECTOR_DIMS))


def _fit_and_save(train_df: DataFrame, models_dir: str) -> DataFrame:
    models = fit_classifiers(train_df, "dataset", "label", "vector", VECTOR_DIMS)
    return write_version(models, models_dir)


def _predict(df: DataFrame, models: DataFrame) -> DataFrame:
    return predict_labels(df, models, "vector_id", "dataset", "vector", VECTOR_DIMS)
