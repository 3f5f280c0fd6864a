import json

from siftyard.operators.conformance import (
    DeclaredFields,
    validate_declared_fields,
    coerce,
    require_strings,
)
from siftyard.operators.field_types import (
    TypeRule,
    apply_type_rules,
    infer_types,
    summarize_rule_usage,
    build_typed_table,
)
from tests.support import assert_rows, get_executed_plan


def make_json_documents(spark, *documents):
    return spark.createDataFrame(
        list(enumerate(map(json.dumps, documents))), "id int, body string"
    )


def test_require_strings_accepts_empty_strings_and_rejects_other_types(spark):
    validated_df = require_strings(
        make_json_documents(spark, {"a": ""}, {"a": 7}, {}, ["a"]), "body", ["a"]
    )
    errors = [None, "a must be a string", "a must be a string", "not a JSON object"]
    assert_rows(validated_df.select("id", "error"), enumerate(errors))


def test_coerce_reports_first_invalid_field(spark):
    df = make_json_documents(
        spark,
        {"price": 2.5, "shop": {"open": True}, "extra": 1},
        {"price": "2.5", "shop.open": None},
        {"price": "cheap", "shop.open": "maybe"},
        {"price": 1, "shop.open": "maybe"},
        {},
        42,
    )
    coerced_df = coerce(
        df, "body", {"price": "double", "shop.open": "boolean"}, required=["price"]
    )
    assert_rows(
        coerced_df.drop("body"),
        [
            (0, "ok", True, (2.5, (True,))),
            (1, "ok", False, (2.5, (None,))),
            (2, "bad_price", False, None),
            (3, "bad_shop.open", False, None),
            (4, "bad_price", False, None),
            (5, "malformed", False, None),
        ],
    )


def test_parses_json_once_with_downstream_filters(spark):
    coerced_df = coerce(
        make_json_documents(spark, {}), "body", {"a": "long", "b": "date"}
    )
    assert (
        get_executed_plan(coerced_df.filter("status = 'ok' AND document.a > 1")).count(
            "from_json"
        )
        == 1
    )


def test_applies_undeclared_field_policy_per_object(spark):
    declared_fields = DeclaredFields(
        ["a.b"], {"": "reject", "a": "set_aside", "a.open": "admit"}
    )
    df = make_json_documents(
        spark,
        {"a": {"b": 1, "c": {"d": 2}, "open": {"x": [3], "y": None}}, "a.open.x.z": 4},
        {"Z": None, "b.c": {}, "b.d": 1},
        "text",
    )
    accepted, rejected, malformed = (
        validate_declared_fields(df, "body", declared_fields).orderBy("id").collect()
    )
    assert (accepted.status, accepted.set_aside_paths) == ("accepted", ["a.c"])
    assert accepted.admitted_paths == ["a.open.x", "a.open.y"]
    assert sorted(accepted.fields) == [
        ("a.b", "1"),
        ("a.open.x", "3"),
        ("a.open.x.z", "4"),
    ]
    assert (rejected.status, rejected.rejected_paths) == ("rejected", ["Z", "b"])
    assert (malformed.status, malformed.rejected_paths) == ("malformed", None)


def test_infers_type_from_all_values(spark):
    df = make_json_documents(
        spark,
        {"n": [1, 2], "m": "3", "day": "31.12.2020", "mix": True, "never": None},
        {"n": 2.0, "m": 4, "day": "2020-02-29", "mix": 1},
    )
    assert_rows(
        infer_types(df, "body"),
        [
            ("n", "float", 3, 2),
            ("m", "text", 2, 2),
            ("day", "text", 2, 2),
            ("mix", "text", 2, 2),
        ],
    )
    detected_types_df = infer_types(
        df, "body", detect_numbers=True, date_formats=["dd.MM.yyyy"]
    )
    expected = {"n": "float", "m": "long", "day": "date", "mix": "text"}
    assert_rows(detected_types_df.select("path", "field_type"), expected.items())


def test_type_rules_build_typed_table_without_data_loss(spark):
    rules = [
        TypeRule("whole", "integer", kinds=["long"]),
        TypeRule("names", "text", path_match="owner.*", copy_to="all_names"),
        TypeRule("rest", exact_up_to=3),
    ]
    df = make_json_documents(
        spark,
        {"age": 7, "owner": {"first": "Ona"}, "tags": ["a", "long"]},
        {"age": 2**53 + 1, "Age": [1.5, 3]},
        {"age": "old", "huge": 10**30},
    )
    rule_matches_df = apply_type_rules(df, "body", rules).drop("body")
    assert ("tags", "rest", "string", 2, 1) in summarize_rule_usage(
        rule_matches_df
    ).collect()
    typed_rows = [
        {name: value for name, value in row.asDict().items() if value}
        for row in build_typed_table(rule_matches_df, rules)
        .orderBy("id")
        .drop("id")
        .collect()
    ]
    assert typed_rows == [
        {
            "integer_fields": {"age": [7]},
            "string_fields": {"tags": ["a", "long"]},
            "text_fields": {"owner.first": ["Ona"]},
            "all_names": ["Ona"],
        },
        {
            "integer_fields": {"age": [2**53 + 1], "Age": [3]},
            "float_fields": {"Age": [1.5]},
        },
        {"string_fields": {"age": ["old"]}, "untyped_fields": {"huge": [str(10**30)]}},
    ]


def test_types_all_paths_in_wide_document(spark):
    rules = [TypeRule("whole", "integer")]
    document = {f"f{n}": n for n in range(1_000)}
    typed_df = build_typed_table(
        apply_type_rules(make_json_documents(spark, document), "body", rules), rules
    )
    assert typed_df.first().integer_fields == {
        path: [value] for path, value in document.items()
    }
    assert "Python" not in get_executed_plan(typed_df)
