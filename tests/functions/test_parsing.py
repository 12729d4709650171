import json
import random

from pyspark.sql import functions as F

from touchline.functions.parsing import (
    is_valid_json,
    merge_json_objects,
    parse_json,
    to_integer,
    to_number,
    drop_json_fields,
)
from touchline.functions.shapes import (
    extract_fields,
    extract_field_paths,
    to_json_shape,
)

# Synthetic payload that the tests deliberately corrupt.
PAYLOAD = '{"a":[1,{"b":null}],"shot":{"xg":0.5,"x":[true],"outcome":{"id":2,"name":"Goal"}},"z":"é\\n"}'


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def generate_corrupted_payloads(num_mutations):
    """Yield every prefix of the payload, then variants with random deletions, insertions and substitutions."""
    rng = random.Random(1)
    yield from (PAYLOAD[:length] for length in range(len(PAYLOAD) + 1))
    for _ in range(num_mutations):
        offset = rng.randrange(len(PAYLOAD) + 1)
        noise = rng.choice(["", *"{}[],:\"'\\ \t0.-x", "NaN", "null", "/**/"])
        yield PAYLOAD[:offset] + noise + PAYLOAD[offset + rng.choice([0, 1, 3]) :]


def parse_with_stdlib(text):
    """Parse the text with Python's JSON parser and return ``(is_valid, has_xg, is_goal)``."""

    def reject_constant(constant):
        raise ValueError(constant)

    def get_field(value, name):
        return value.get(name) if isinstance(value, dict) else None

    try:
        shot = get_field(json.loads(text, parse_constant=reject_constant), "shot")
    except ValueError:
        return False, False, False
    return (
        True,
        get_field(shot, "xg") is not None,
        get_field(get_field(shot, "outcome"), "name") == "Goal",
    )


def test_corrupted_payload_parsing_matches_strict_parser(spark):
    shot = parse_json(
        "text", "struct<shot: struct<xg: double, outcome: struct<name: string>>>"
    )["shot"]
    parsed_df = texts(spark, generate_corrupted_payloads(5000)).select(
        "text",
        is_valid_json("text"),
        shot["xg"].isNotNull(),
        shot["outcome"]["name"].eqNullSafe("Goal"),
    )
    assert [
        text
        for text, *actual in parsed_df.collect()
        if tuple(actual) != parse_with_stdlib(text)
    ] == []


def test_json_shape_validity_matches_input_validity(spark):
    validity_df = texts(spark, generate_corrupted_payloads(5000)).select(
        "text", is_valid_json(to_json_shape("text"))
    )
    assert [
        text
        for text, is_valid in validity_df.collect()
        if is_valid != parse_with_stdlib(text)[0]
    ] == []


def test_type_mismatch_nulls_only_affected_field(spark):
    text = json.dumps(
        {
            "a": "7",
            "b": {"c": "n/a", "d": [1, "2.5", {}]},
            "e": "flat",
            "f": {"g": [None]},
            "h": 1,
        }
    )
    schema = "a int, b struct<c: int, d: array<double>>, e struct<x: int>, f string, h bigint"
    (parsed,) = texts(spark, [text]).select(parse_json("text", schema)).first()
    assert parsed == (7, (None, [1.0, 2.5, None]), None, '{"g":[null]}', 1)


def test_to_number_accepts_only_finite_numeric_literals(spark):
    valid_numbers = {"1.5": 1.5, "-2e-1": -0.2, "7": 7.0}
    expected = {
        **valid_numbers,
        **dict.fromkeys(
            ["", " 1", "1\n", "1d", "0x1", "NaN", "Infinity", "1e999", "n/a", None]
        ),
    }
    assert (
        dict(texts(spark, expected).select("text", to_number(F.col("text"))).collect())
        == expected
    )


def test_to_integer_accepts_only_in_range_integer_literals(spark):
    expected = {
        "45": 45,
        "-1": -1,
        **dict.fromkeys(["45+1", "45.0", " 4", "", str(2**31), None]),
    }
    assert (
        dict(
            texts(spark, expected)
            .select("text", to_integer(F.col("text"), "int"))
            .collect()
        )
        == expected
    )


def test_infers_json_types_without_coercion(spark):
    json_types = {
        **dict.fromkeys(["1", "-1.5", "1e3", "9" * 50], "number"),
        **dict.fromkeys(
            ['"1"', '"{}"', '""', '"true"', json.dumps('"\\' * 50_000)], "string"
        ),
        **dict.fromkeys(["true", "false"], "boolean"),
        "{}": "object",
        "[{}]": "array",
        "null": "null",
    }
    expected = {
        f'{{"a" : {value}}}': json_type for value, json_type in json_types.items()
    }
    assert (
        dict(
            texts(spark, expected)
            .select("text", extract_fields(to_json_shape("text"))[0]["kind"])
            .collect()
        )
        == expected
    )


def test_field_paths_stop_at_depth_two_and_use_last_duplicate_key(spark):
    text = (
        '{"a": {"gone": 1}, "é 1": {"b": {"deep": 1}, "c": 1, "c": null}, "a": "last"}'
    )
    paths_df = (
        texts(spark, [text])
        .select(F.inline(extract_field_paths(to_json_shape("text"))))
        .select("name", "kind")
    )
    assert sorted(paths_df.collect()) == [
        ("a", "string"),
        ("é 1", "object"),
        ("é 1.b", "object"),
        ("é 1.c", "null"),
    ]


def test_merge_drops_null_fields_and_preserves_string_contents(spark):
    embedded_json = '{"a":null,"b":null}'
    cases = [
        ({"a": None, "b": None}, {}),
        ({"a": None, "b": embedded_json, "c": None}, {"b": embedded_json}),
        ({"a": {"b": None, "c": [None, {"d": None}]}}, {"a": {"c": [None, {}]}}),
        ({}, {}),
        ([1], {}),
    ]
    input_df = texts(spark, [json.dumps(value) for value, _ in cases])
    merged_rows = input_df.select(
        merge_json_objects(F.col("text"), F.lit('{"id":1}'))
    ).collect()
    assert [json.loads(text) for (text,) in merged_rows] == [
        {**expected, "id": 1} for _, expected in cases
    ]


def test_json_with_trailing_tokens_is_invalid(spark):
    # Synthetic inputs that are deliberately malformed.
    values = ['{"event_id":"a"}', '"Pass"', '[{"id":"a"}]']
    suffixes = [
        ',"b":1',
        ",1",
        ',"whole":true}',
        "]",
        "}",
        '],"b":[1',
        ',"value":{}',
        "] ,1",
    ]
    malformed_df = texts(
        spark, [value + suffix for value in values for suffix in suffixes]
    )
    for schema in ("event_id string", "map<string, string>", "array<string>"):
        assert (
            malformed_df.select(
                is_valid_json("text"), parse_json("text", schema)
            ).collect()
            == [(False, None)] * 24
        )


def test_drops_only_top_level_fields(spark):
    objects = [
        {"id": 1},
        {"id": {"id": [1, "}"]}, "a": 2},
        {"a": {"b": 1, "id": 3}, "id": "x", "c": ',"id":'},
        {"a": [{"id": 1}], "team": 4, "idle": 5},
        {},
    ]
    for dump_options in ({"indent": 1}, {"separators": (",", ":")}):
        input_df = texts(spark, [json.dumps(obj, **dump_options) for obj in objects])
        actual = [
            json.loads(row[0])
            for row in input_df.select(
                drop_json_fields(F.col("text"), ["id", "team"])
            ).collect()
        ]
        assert actual == [
            {key: obj[key] for key in obj.keys() - {"id", "team"}} for obj in objects
        ]
