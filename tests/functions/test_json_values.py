import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, get

from siftyard.functions import json_values
from siftyard.functions.json_leaves import leaves
from siftyard.functions.json_values import (
    is_object,
    get_nested_value,
    parse_fields,
    parse_object,
)
from tests.brute_force import parse_json_object
from tests.support import evaluate


def read(spark, reader, values):
    texts = [f'{{"v": {value}}}' for value in values]
    return evaluate(
        spark, lambda text: reader(get_nested_value(parse_object(text), "v")), texts
    )


OBJECT_VALIDATORS = [
    is_object,
    lambda text: parse_object(text).isNotNull(),
    lambda text: parse_object(text, "struct<a: int>", lenient=True).isNotNull(),
    lambda text: parse_fields(text, ["a"]).isNotNull(),
    lambda text: leaves(text).isNotNull(),
]
# Valid documents that the tests truncate and splice to generate malformed JSON.
VALID_JSON_TEXTS = [
    '{"found":[{"a":1}],"tags":["a"],"a":{"b":[{},"}"],"b":2}}',
    '[{"a":{"":{"a":null},"x":null}},{"a":[1.5e3,"\\"",true],"a":{}}]',
]


def test_validators_match_strict_parser_on_truncated_and_spliced_json(spark):
    splits = [
        (document, offset)
        for document in VALID_JSON_TEXTS
        for offset in range(len(document) + 1)
    ]
    texts = {
        document[offset:][:end]
        for document, offset in splits
        for end in range(len(document))
    }
    texts = sorted(
        texts
        | {
            head[:end] + tail[offset:]
            for head, end in splits
            for tail, offset in splits
        }
    )
    results = evaluate(
        spark,
        lambda text: array(*(validator(text) for validator in OBJECT_VALIDATORS)),
        texts,
    )
    mismatches = [
        t
        for t, actual in zip(texts, results)
        if set(actual) != {parse_json_object(t) is not None}
    ]
    assert mismatches == []


@pytest.mark.parametrize("accepts", OBJECT_VALIDATORS)
def test_accepts_only_single_well_formed_object(spark, accepts):
    valid = ["{}", ' \n{"a": [1]} ']
    # Intentionally malformed test inputs.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}, {}',
        '{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid += ['[{"a": 1}]', '"{}"', "42", "null", "", None]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "x\n, "b": 1}',
        '{"b": "\\q"}',
    ]
    invalid += ['{"a": 1}, "b": 2', '{"b": [1}', '{"b": "tab\there"}']
    assert evaluate(spark, accepts, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_duplicate_keys_keep_last_value(spark):
    texts = ['{"a": 1, "A": 3, "a": 2}']
    assert evaluate(
        spark, lambda t: json_values.as_long(parse_fields(t, ["a"]).a), texts
    ) == [2]
    assert evaluate(spark, lambda t: leaves(t).value, texts) == [["3", "2"]]


def test_nested_duplicate_keys_keep_last_value(spark):
    texts = ['{"a": {"b": {"c": 1, "c": 2}}}']
    assert evaluate(
        spark, lambda t: parse_fields(t, ["a.b.c"])["a.b.c"].cast("int"), texts
    ) == [2]
    assert evaluate(spark, leaves, texts) == [[("a.b.c", "long", "2")]]


def test_unpaired_surrogate_does_not_fail_parsing(spark):
    assert evaluate(spark, lambda text: leaves(text).value, ['{"a": "x\\ud83c"}']) == [
        ["x?"]
    ]


def test_strict_readers_accept_only_their_own_type(spark):
    values = ['"7"', "7", "7.0", "true", "null", "[7]"]
    assert read(spark, json_values.as_string, values) == [
        "7",
        None,
        None,
        None,
        None,
        None,
    ]
    assert read(spark, json_values.as_long, values) == [None, 7, None, None, None, None]
    assert read(spark, json_values.as_double, values) == [
        None,
        7.0,
        7.0,
        None,
        None,
        None,
    ]
    assert read(spark, json_values.as_boolean, values) == [
        None,
        None,
        None,
        True,
        None,
        None,
    ]


def test_string_coercion(spark):
    longs = ['"007"', '"-7"', '"7 "', str(2**63 - 1), str(2**63), f'"{2**63}"']
    assert read(spark, json_values.coerce_long, longs) == [
        7,
        None,
        None,
        2**63 - 1,
        None,
        None,
    ]
    doubles = ['"-2.50"', '"2,5"', '"1e3"', "1e3", '"x2.5"', "false"]
    assert read(spark, json_values.coerce_double, doubles) == [
        -2.5,
        None,
        None,
        1e3,
        None,
        None,
    ]
    assert read(spark, json_values.coerce_boolean, ['"false"', '"no"', "1"]) == [
        False,
        None,
        None,
    ]


def test_only_integer_literals_are_inferred_as_long(spark):
    values = ["5", "-0", str(10**25), "5.0", "5e0", "0.25"]
    actual = evaluate(
        spark, lambda text: leaves(text)[0].kind, [f'{{"v": {v}}}' for v in values]
    )
    assert actual == ["long"] * 3 + ["float"] * 3


def test_dotted_and_nested_keys_resolve_to_same_field(spark):
    documents = [
        {"a.b.c": 1, "a": {"b": {"c": 9}}},
        {"a": {"b": {"c": 2}}},
        {"a.b": {"c": 3}},
        {"a": {"b.c": 4}},
        {"a": 5},
    ]
    actual = evaluate(
        spark,
        lambda text: json_values.as_long(parse_fields(text, ["a.b.c"])["a.b.c"]),
        [json.dumps(document) for document in documents],
    )
    assert actual == [1, 2, 3, 4, None]


def flatten_leaf_types(value, path):
    if isinstance(value, dict) and (value or not path):
        return [
            leaf
            for key, item in value.items()
            for leaf in flatten_leaf_types(item, [*path, key])
        ]
    if isinstance(value, list) and value:
        return [leaf for item in value for leaf in flatten_leaf_types(item, path)]
    type_names = {str: "string", bool: "boolean", int: "long", float: "float"}
    return [(".".join(path), type_names.get(type(value), "null"))]


KEYS = st.text('ab.["é', max_size=2)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.floats(-9, 9)
    | st.text("x{[", max_size=2)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(KEYS, inner, max_size=3),
)


@given(st.lists(st.dictionaries(KEYS, VALUES, max_size=4), min_size=10, max_size=20))
def test_leaves_match_recursive_traversal(spark, documents):
    results = evaluate(spark, leaves, [json.dumps(document) for document in documents])
    for document, actual in zip(documents, results):
        assert sorted((leaf.path, leaf.kind) for leaf in actual) == sorted(
            flatten_leaf_types(document, [])
        )


def test_leaves_are_found_at_any_depth(spark):
    nested_json = '{"k": [' * 400 + '"bottom"' + "]}" * 400
    actual = evaluate(spark, lambda text: get(leaves(text), 0), [nested_json, "[]"])
    assert actual == [(".".join("k" * 400), "string", "bottom"), None]


def test_long_escaped_string_is_single_leaf(spark):
    value = '{"\\[' * 100_000
    assert evaluate(spark, leaves, [json.dumps({"a": [value]})]) == [
        [("a", "string", value)]
    ]
