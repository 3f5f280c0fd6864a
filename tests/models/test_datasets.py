import math

import pytest

from siftyard.models import datasets
from siftyard.models.splits import assign_train_test_split
from tests.support import assert_rows


def held_out(df, **options):
    split_df = assign_train_test_split(df, "id", **options)
    return {row.id for row in split_df.filter("split = 'test'").collect()}


def test_stratified_split_holds_out_exact_count_per_group(spark):
    sizes = {"one": 1, "ten": 10, "eleven": 11, "thirty": 30, "hot": 3_000}
    teams = [team for team, size in sizes.items() for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(teams)), "id long, team string")
    counts_df = (
        assign_train_test_split(df, "id", "team")
        .filter("split = 'test'")
        .groupBy("team")
        .count()
    )
    assert_rows(
        counts_df, [(team, math.ceil(size / 10)) for team, size in sizes.items()]
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    test_ids = held_out(spark.range(300_000))
    assert len(test_ids) == 30_000
    assert test_ids == held_out(spark.range(300_000, numPartitions=3))
    assert len(test_ids & held_out(spark.range(300_000), seed=1)) < 4_000


def test_words_are_encoded_truncated_and_padded(spark, at_scale):
    df = spark.createDataFrame(enumerate(["c B b a", "?", "é"]), "id int, text string")
    encoded_df = datasets.encode_words(
        df, "id", "text", datasets.build_vocabulary(df, "text"), length=3
    )
    expected = [
        (0, [3, 1, 1], [1, 1, 1]),
        (1, [0, 0, 0], [0, 0, 0]),
        (2, [4, 0, 0], [1, 0, 0]),
    ]
    assert_rows(encoded_df.drop("labels"), expected)


def test_subword_encoding_uses_ids_from_tokenizer_file(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    model = tokenizers.models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    tokenizers.Tokenizer(model).save(f"{tmp_path}/tokenizer.json")
    df = spark.createDataFrame(enumerate(["aab", "bbbb", None]), "id int, text string")
    encoded_df = datasets.encode_subwords(
        df, "id", "text", f"{tmp_path}/tokenizer.json", 9, length=3
    )
    expected = [
        (0, [0, 2, 9], [1, 1, 0]),
        (1, [1, 1, 1], [1, 1, 1]),
        (2, [9, 9, 9], [0, 0, 0]),
    ]
    assert_rows(encoded_df.drop("labels"), expected)
