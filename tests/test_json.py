"""Tests for strict JSON parsing and schema validation. The malformed inputs are synthetic."""

from pyspark.sql import functions as F

from faunaflow.functions.json_text import encode, as_variant_array, parse_json_strict
from faunaflow.functions.shapes import (
    INTEGER,
    TEXT,
    matches_schema,
    find_schema_violations,
    array_schema,
    object_schema,
)

JSON_SCHEMA = object_schema(
    id=INTEGER,
    tags=array_schema(TEXT),
    parts=array_schema(object_schema(of=object_schema(n=TEXT))),
)


def evaluate_on_json(spark, texts, expr) -> dict:
    parsed_df = spark.createDataFrame(texts, "string").withColumn(
        "json", parse_json_strict("value")
    )
    return dict(parsed_df.select("value", expr).collect())


def test_strict_parsing_accepts_only_one_complete_json_value(spark):
    valid = {
        ' {"a": 1}\n': '{"a":1}',
        "null": "null",
        "[1, null]": "[1,null]",
        '"x"': '"x"',
    }
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "[1]]",
        "1,2",
        "{'a': 1}",
        "NaN",
    ]
    assert evaluate_on_json(
        spark, [*valid, *invalid], F.to_json("json")
    ) == valid | dict.fromkeys(invalid)


def test_wraps_non_array_value_in_single_element_array(spark):
    sizes = {"[]": 0, "[null, [1, 2]]": 2, "{}": 1, "null": 1, '"[1, 2]"': 1, "[": None}
    assert (
        evaluate_on_json(spark, list(sizes), F.array_size(as_variant_array("json")))
        == sizes
    )


def test_detects_missing_keys_and_null_containers_at_any_depth(spark):
    expected = {
        '{"id": null, "tags": [null], "parts": [], "extra": 1}': [],
        '{"id": 1, "tags": [], "parts": [{"of": {"n": null}}]}': [],
        '{"ID": 1, "tags": null, "parts": []}': [("id", "absent"), ("tags", "null")],
        '{"id": 1, "tags": [], "parts": [null, {}, {"of": null}, {"of": {}}]}': [
            ("parts[]", "null"),
            ("parts[].of", "absent"),
            ("parts[].of", "null"),
            ("parts[].of.n", "absent"),
        ],
    }
    assert (
        evaluate_on_json(
            spark, list(expected), find_schema_violations("json", JSON_SCHEMA)
        )
        == expected
    )
    is_valid = evaluate_on_json(
        spark, list(expected), matches_schema("json", JSON_SCHEMA)
    )
    assert is_valid == {text: not violations for text, violations in expected.items()}


def test_serializes_compact_json_in_schema_field_order(spark):
    text = r'{"tags": ["é\/", "\"\\\n"], "extra": 1, "id": null}'
    serialized = evaluate_on_json(
        spark, [text], encode(F.col("json").cast(JSON_SCHEMA))
    )
    assert serialized[text] == r'{"id":null,"tags":["é/","\"\\\n"],"parts":null}'
