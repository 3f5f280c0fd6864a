"""Tests for the tables that batch jobs write to their output directories."""

import json

import pytest

from siftyard.jobs import catalogue_changes, field_mapping, organisation, training
from siftyard.sources.versions import read_current
from tests import small_tables
from tests.support import assert_rows, make_table


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: read_current(spark, f"{tmp_path}/{name}")


def requests(spark, *documents):
    rows = (
        dict(request_id=index, body=json.dumps(body))
        for index, body in enumerate(documents)
    )
    return make_table(spark, "raw_documents", *rows)


def test_writes_one_table_per_relation_with_its_own_schema(spark, tmp_path, written):
    nodes_df = make_table(
        spark,
        "org_nodes",
        dict(node_id="d", join_field=("department", "c"), budget=5.0, age=1),
        dict(node_id="x", join_field=("Department", "c")),
    )
    organisation.run_relation_split(nodes_df, str(tmp_path))
    assert_rows(written("department"), [("d", None, "c", 5.0, None)])
    assert all(written(name).isEmpty() for name in ("company", "supplier", "employee"))


def test_bulk_validation_writes_changes_and_rejects(spark, tmp_path, written):
    lines_df = make_table(spark, "bulk_lines", *small_tables.bulk_lines())
    catalogue_changes.run_bulk_validation(
        lines_df, f"{tmp_path}/changes", f"{tmp_path}/rejects"
    )
    expected_counts = {"update": 2, "delete": 1, "create": 3, "index": 1}
    assert_rows(written("changes").groupBy("op").count(), expected_counts.items())
    assert_rows(
        written("rejects").groupBy("status").count(),
        [("bad_action", 2), ("unpaired", 1)],
    )


def test_strict_load_preserves_dynamic_fields_of_accepted_documents(
    spark, tmp_path, written
):
    documents_df = requests(
        spark, {"specifications": {"other": {"fan": "quiet"}}}, {"tint": "red"}
    )
    field_mapping.run_strict_load(documents_df, f"{tmp_path}/computers")
    assert_rows(
        written("computers").select("status", "fields", "rejected_paths"),
        [
            ("accepted", [("specifications.other.fan", "quiet")], []),
            ("rejected", [], ["tint"]),
        ],
    )


def test_writes_people_with_types_from_mapping_rules(spark, tmp_path, written):
    person = {
        "age": 30,
        "employer": {"name": {"first_name": "Ona", "last_name": "Vey"}},
    }
    field_mapping.run_rule_typing(requests(spark, person), f"{tmp_path}/people")
    typed_df = written("people").select("integer_fields.age", "full_name")
    assert_rows(typed_df, [([30], ["Ona", "Vey"])])


def test_writes_examples_without_raw_text(spark, tmp_path, written):
    stories_df = make_table(
        spark, "stories", *(dict(story_id=n, content="b a b") for n in range(11))
    )
    training.run_text_preparation(stories_df, str(tmp_path))
    assert_rows(written("vocabulary"), [("b", 1, 22), ("a", 2, 11)])
    assert_rows(
        written("examples").groupBy("split").count(), [("train", 9), ("test", 2)]
    )
    assert "content" not in written("examples").columns


def test_pads_subword_examples_with_given_pad_id(spark, tmp_path, written):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizers.Tokenizer(tokenizers.models.BPE({"a": 0}, [])).save(
        f"{tmp_path}/tokenizer.json"
    )
    stories_df = make_table(spark, "stories", dict(story_id=1, content="aa"))
    training.run_subword_preparation(
        stories_df, str(tmp_path), f"{tmp_path}/tokenizer.json", 7
    )
    assert_rows(written("examples").select("input_ids"), [([0, 0] + [7] * 126,)])


def test_saved_classifiers_can_label_new_vectors(spark, tmp_path, written):
    vectors_df = make_table(spark, "named_vectors", *small_tables.named_vectors())
    training.run_classifier_training(vectors_df, str(tmp_path))
    assert_rows(written("models").select("label", "label_id"), [("C", 0), ("c", 1)])
    assert_rows(written("accuracy"), [("pets", 1.0)])
    unseen_df = make_table(
        spark, "named_vectors", dict(vector_id=1, dataset="pets", vector=[-1.0] * 50)
    )
    predictions_df = training.run_routed_prediction(
        spark, unseen_df, f"{tmp_path}/models"
    )
    assert_rows(predictions_df, [(1, "pets", "ok", "C")])
