"""Test the JSON expressions against Python's parser. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerfline.functions.json_editing import (
    remove_line_breaks,
    with_member,
    without_members,
)
from kerfline.functions.json_pieces import parse_typed
from kerfline.functions.json_text import (
    TEXT_MAP,
    is_object,
    object_keys,
    mask_values,
    parse_object,
    mask_simple_values,
    build_string_schema,
)
from tests.builders import evaluate

VALID_JSON_OBJECTS = [
    "{}",
    " { }\t",
    '{"a":"x","b":"y"}',
    '\n{ "a" : [1, {"a": "}]"}] ,\r\n "b": null }\n',
    '{"a":1,"b":{"a":2,"a":3},"a":"last"}',
    '{"\\u0061":"spelled otherwise","b":true}',
    '{":":":","k":[":",":"],"e":"\\":\\"","f":"\\\\"}',
    '{"big":12345678901234567890123,"fine":0.10000000000000000001,"a":-1.5E+300}',
    '{"":"","점검":"\U0001f600,{[","b":[[],{}]}',
]
INVALID_JSON_OBJECTS = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{}{}",
        "{},",
        '{},"a":{}',
    ],
    *[
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":+1}',
        '{"a":1.}',
        "{} x",
    ],
    *[
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":1}//',
        "\ufeff{}",
        "{}\x00",
        '{"a":[1}}',
        "{}}}",
    ],
]


def parse_strict_json_object(text: str | None) -> dict | None:
    """Parse ``text`` as a strict JSON object, or return None. Floats are kept as raw bytes."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "", parse_constant=reject_constant, parse_float=str.encode
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def structure(value):
    if isinstance(value, dict):
        return [(key, structure(member)) for key, member in value.items()]
    if isinstance(value, list):
        return tuple(map(structure, value))
    return "number" if type(value) in (int, bytes) else type(value)


@pytest.fixture(scope="module")
def mutants() -> list[str]:
    """Return JSON objects with random character mutations; about a quarter remain valid."""
    rng = random.Random(3)
    texts = []
    for text in rng.choices(VALID_JSON_OBJECTS, k=20_000):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            fragment = rng.choice(
                [*'{}[]",:\\ a1e-.\t', '":"', '"a":', ',"a":[]', "null"]
            )
            text = text[:pos] + fragment + text[pos + rng.randrange(3) :]
        texts.append(text)
    return VALID_JSON_OBJECTS + texts


@pytest.fixture(scope="module")
def objects(mutants) -> list[str]:
    return [text for text in mutants if parse_strict_json_object(text) is not None]


def test_is_object_accepts_only_a_single_strict_json_object(spark):
    actual = evaluate(
        spark, is_object("raw"), VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS
    )
    assert actual == [True] * len(VALID_JSON_OBJECTS) + [False] * len(
        INVALID_JSON_OBJECTS
    )


def test_is_object_matches_python_parser(spark, mutants):
    expected = [parse_strict_json_object(text) is not None for text in mutants]
    assert evaluate(spark, is_object("raw"), mutants) == expected


def test_parse_object_returns_members_as_strings(spark):
    cases = {
        '{"a":" \\u00e9\\n"}': " é\n",
        '{"a":""}': "",
        '{"a":12345678901234567890}': "12345678901234567890",
        '{"a":false}': "false",
        '{"a": { "z" : [1, null], "b":"x" }}': '{"z":[1,null],"b":"x"}',
        '{"a":"first","a":null}': None,
        '{"A":"other case"}': None,
    }
    member = parse_object("raw", build_string_schema(["a"]))["a"]
    assert evaluate(spark, member, cases) == list(cases.values())


def test_parse_object_preserves_numeric_literals(spark):
    numbers = [
        "12345678.5",
        "1e2",
        "20.99999999999999999999",
        "1e999",
        "0.0001",
        "-0",
        "-61.25",
    ]
    texts = [f'{{"a": {number}, "b":[ {number} ]}}' for number in numbers]
    expected = [{"a": number, "b": f"[{number}]"} for number in numbers]
    assert (
        evaluate(spark, parse_object("raw", build_string_schema("ab")), texts)
        == expected
    )


def test_no_limit_on_nesting_depth_or_number_and_key_length(spark):
    members = [
        ("b", "[" * 5_000 + "]" * 5_000),
        ("b", "9" * 5_000),
        ("k" * 60_000, "true"),
    ]
    texts = [f'{{"{key}":{value},"a":"x"}}' for key, value in members]
    malformed = [text.replace('"x"', '"\\x"') for text in texts] + [
        text[:-1] for text in texts
    ]
    assert (
        evaluate(spark, is_object("raw"), texts + malformed) == [True] * 3 + [False] * 6
    )
    assert evaluate(spark, object_keys("raw"), texts) == [
        [key, "a"] for key, _ in members
    ]
    parsed = evaluate(spark, parse_object("raw", TEXT_MAP), texts)
    assert parsed == [[member, ("a", "x")] for member in members]
    edited = evaluate(spark, with_member("raw", "a", F.lit("1")), texts)
    assert edited == [text.replace('"x"', "1") for text in texts]


def test_parse_typed_matches_python_parser(spark, objects):
    def matches_schema(entries) -> bool:
        is_object_array = isinstance(entries, list) and all(
            isinstance(e, dict | None) for e in entries
        )
        return entries is None or is_object_array

    def parses_to(text: str | None, value) -> bool:
        return (
            text
            if isinstance(value, str | None)
            else parse_strict_json_object(f'{{"":{text}}}')[""]
        ) == value

    texts = [*objects, '{"b":[ {"a":1,"a":[2]} , null,{}],"a":{ }}', '{"b":7,"b":[ ]}']
    schema = build_string_schema(["a"]).add("b", ArrayType(build_string_schema(["a"])))
    for text, parsed in zip(
        texts, evaluate(spark, F.expr(parse_typed("raw", schema)), texts)
    ):
        entries = parse_strict_json_object(text).get("b")
        assert (parsed is not None) == matches_schema(entries), text
        if parsed is not None:
            assert parses_to(parsed["a"], parse_strict_json_object(text).get("a")), text
            assert (parsed["b"] is None) == (entries is None), text
            for actual, entry in zip(parsed["b"] or [], entries or [], strict=True):
                assert (
                    actual is None
                    if entry is None
                    else parses_to(actual["a"], entry.get("a"))
                ), text


def test_no_limit_on_string_length(spark):
    length = F.length(parse_object("raw", build_string_schema(["a"]))["a"])
    assert evaluate(spark, length, [json.dumps({"a": "x" * 21_000_000})]) == [
        21_000_000
    ]


def test_mask_simple_values_preserves_validity_and_structure(spark, mutants):
    for text, masked in zip(
        mutants, evaluate(spark, mask_simple_values("raw"), mutants)
    ):
        assert structure(parse_strict_json_object(masked)) == structure(
            parse_strict_json_object(text)
        ), text


def test_mask_values_preserves_structure(spark, objects):
    for text, masked in zip(objects, evaluate(spark, mask_values("raw"), objects)):
        assert structure(parse_strict_json_object(masked)) == structure(
            parse_strict_json_object(text)
        ), text


def test_setting_a_member_preserves_other_members(spark, objects):
    edit_expr = remove_line_breaks(with_member("raw", "a", F.lit('"new"')))
    for text, edited in zip(objects, evaluate(spark, edit_expr, objects)):
        assert parse_strict_json_object(edited) == {
            **parse_strict_json_object(text),
            "a": "new",
        }, text
        assert len(json.loads(edited, object_pairs_hook=list)) == len(
            parse_strict_json_object(edited)
        ), text
        assert "\n" not in edited and "\r" not in edited


def test_removing_a_member_preserves_other_members(spark, objects):
    for text, edited in zip(
        objects, evaluate(spark, without_members("raw", "b"), objects)
    ):
        assert parse_strict_json_object(edited) == {
            key: value
            for key, value in parse_strict_json_object(text).items()
            if key != "b"
        }
