"""Tests for chat formatting. All conversations and tools are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from tastegrid.llm import jobs
from tastegrid.llm.chat import format_messages, pack_conversations
from tastegrid.llm.json_schema import parse_schema, schema_errors
from tastegrid.sources.views import local_table
from tests.support import get_physical_plan, rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string"}},
    "required": ["city"],
}
NESTED_SCHEMA = {
    "properties": {
        "a": {"items": {"properties": {"b": {"type": "integer"}}, "required": ["b"]}}
    }
}
OPTIONAL_SCHEMA = {"anyOf": [{"type": "string", "minLength": 2}, {"type": "null"}]}
TREE_SCHEMA = {
    "$defs": {
        "a/b": {
            "properties": {
                "n": {"type": "integer"},
                "kids": {"items": {"$ref": "#/$defs/a~1b"}},
            }
        }
    },
    "$ref": "#/$defs/a~1b",
}
RECURSIVE_LIST_SCHEMA = {
    "anyOf": [{"type": "integer"}, {"type": "array", "items": {"$ref": "#"}}]
}

VALIDATION_CASES = [
    (WEATHER_SCHEMA, {"city": "Ulm", "more": None}, []),
    (WEATHER_SCHEMA, {"city": 5}, ["$.city: type"]),
    (WEATHER_SCHEMA, {"city": None}, ["$.city: type"]),
    (WEATHER_SCHEMA, {}, ["$.city: required"]),
    (WEATHER_SCHEMA, [1], ["$: type"]),
    (
        NESTED_SCHEMA,
        {"a": [{"b": 1.0}, {"b": 1.5}, {}]},
        ["$.a[1].b: type", "$.a[2].b: required"],
    ),
    (NESTED_SCHEMA, {"a": [{"b": "1"}]}, ["$.a[0].b: type"]),
    (
        {"properties": {"a": {}}, "additionalProperties": False},
        {"a": 1, "b": 2},
        ["$.b: not allowed"],
    ),
    (
        {"additionalProperties": {"type": ["number", "null"]}},
        {"a": 1, "b": None, "c": True},
        ["$.c: type"],
    ),
    (
        {"items": {"enum": [1, "a", None, {"x": 1}]}},
        [1, "1", None, {"x": 1}],
        ["$[1]: enum"],
    ),
    (
        {"items": {"minimum": 1, "exclusiveMaximum": 3}},
        [0, 1, 3, "0"],
        ["$[0]: minimum", "$[2]: exclusiveMaximum"],
    ),
    (
        {"maxItems": 1, "uniqueItems": True, "items": {"maxLength": 1}},
        ["é", "é"],
        ["$: maxItems", "$: uniqueItems"],
    ),
    (
        {"const": "a", "anyOf": [], "if": {}},
        "b",
        ["$: anyOf", "$: const", "$: unsupported if"],
    ),
    ({"items": OPTIONAL_SCHEMA}, ["ab", None, "a", 1], ["$[2]: anyOf", "$[3]: anyOf"]),
    (
        {"items": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}},
        [2, 3, 6, 7],
        ["$[2]: oneOf", "$[3]: oneOf"],
    ),
    (
        {"items": {"not": OPTIONAL_SCHEMA}},
        ["ab", "a", None],
        ["$[0]: not", "$[2]: not"],
    ),
    (
        {"allOf": [OPTIONAL_SCHEMA, {"anyOf": [{"const": 1}, {"maxLength": 2}]}]},
        "ab",
        [],
    ),
    (
        {"allOf": [{"minimum": 5}, {"type": "string"}, True]},
        1,
        ["$: minimum", "$: type"],
    ),
    (
        {"items": {"contains": {"const": 1}}},
        [[0, 1], [0], [], "1"],
        ["$[1]: contains", "$[2]: contains"],
    ),
    (
        {"prefixItems": [{"type": "string"}, {}], "items": False},
        [1, 2, 3],
        ["$[0]: type", "$[2]: not allowed"],
    ),
    ({"prefixItems": [{}, False]}, [1], []),
    ({"items": {"multipleOf": 0.1}}, [0.3, 0.35, "x"], ["$[1]: multipleOf"]),
    ({"items": {"pattern": '^\\d+"$'}}, ['12"', "x", 5], ["$[1]: pattern"]),
    ({"anyOf": [{"pattern": "("}, {}]}, "x", ["$: unsupported pattern"]),
    (
        {"propertyNames": {"maxLength": 1}, "minProperties": 3},
        {"bc": 2},
        ["$.bc: maxLength", "$: minProperties"],
    ),
    (
        {"dependentRequired": {"a": ["b"], "c": ["d"]}, "maxProperties": 1},
        {"a": 1},
        ["$.b: dependentRequired"],
    ),
    (
        TREE_SCHEMA,
        {"kids": [{"kids": [{"kids": [{"n": 1}, {"n": "1"}]}]}]},
        ["$.kids[0].kids[0].kids[1].n: type"],
    ),
    (RECURSIVE_LIST_SCHEMA, [1, [[[[[2]]]]]], []),
    (RECURSIVE_LIST_SCHEMA, [1, [[[[["2"]]]]]], ["$: anyOf"]),
    (
        {"allOf": [{"type": "array"}], "items": {"$ref": "#/allOf/0"}},
        [[], 1],
        ["$[1]: type"],
    ),
    ({"$ref": "#"}, 1, ["$: unsupported $ref"]),
    (
        {"$ref": "other.json#/a", "items": [{}]},
        [1],
        ["$: unsupported $ref", "$: unsupported items"],
    ),
    (
        {"properties": 5, "required": 5, "anyOf": 5, "multipleOf": 0, "minimum": "x"},
        {"a": 1},
        [],
    ),
]


def make_tool_call(call_id, *depends_on, name="weather", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {"city": "Ulm"},
    }
    return "tool_call", json.dumps(body)


def result(call_id, content="sunny"):
    return "tool", json.dumps({"id": call_id, "content": content})


def make_chat_logs(spark, *conversations):
    turn_rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    return local_table(spark, turn_rows, TURNS_SCHEMA)


@pytest.fixture
def tools(spark):
    return local_table(
        spark,
        [("weather", json.dumps(WEATHER_SCHEMA))] * 2 + [(None, None)],
        "name STRING, parameters STRING",
    )


def test_schema_validation_reports_errors_at_any_depth(spark):
    cases = local_table(
        spark,
        [map(json.dumps, case[:2]) for case in VALIDATION_CASES],
        "schema STRING, value STRING",
    )
    parsed = cases.repartition(1).withColumn("parsed", parse_schema("schema"))
    actual = parsed.select(
        "schema", "value", schema_errors(parse_json("value"), col("parsed"))
    )
    assert sorted(rows(actual)) == sorted(
        (json.dumps(s), json.dumps(v), errors) for s, v, errors in VALIDATION_CASES
    )


def test_job_outputs_canonical_json_without_python_workers(spark, tools, tmp_path):
    arguments = {"z": [{"b": 1.50, "a": None}], "city": 'Ulm "é"\n'}
    argument_variants = (arguments, json.dumps(arguments, indent=2))
    turns = make_chat_logs(
        spark,
        *(
            [("user", "Hi"), result("a"), make_tool_call("a", arguments=variant)]
            for variant in argument_variants
        ),
    )
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    tools.write.parquet(f"{tmp_path}/tools.parquet")
    messages = [
        {"role": "user", "content": "Hi"},
        {
            "role": "assistant",
            "tool_call": {
                "id": "a",
                "name": "weather",
                "arguments": arguments,
                "depends_on": [],
            },
        },
        {"role": "tool", "tool_call_id": "a", "name": "weather", "content": "sunny"},
    ]
    canonical_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    packed = jobs.chat_transcripts(spark, str(tmp_path))
    assert sorted(rows(packed)) == [
        (conv_id, 0, 3, 1, [], canonical_json) for conv_id in (0, 1)
    ]
    assert not any(
        node in get_physical_plan(packed)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_topologically_sorts_shuffled_logs_and_preserves_ordered_logs(spark, tools):
    rng = random.Random(0)
    dependencies = {
        f"c{i}": [f"c{j}" for j in rng.sample(range(i), min(i, rng.randint(0, 2)))]
        for i in range(8)
    }
    ordered = [
        message
        for call_id, deps in dependencies.items()
        for message in (
            make_tool_call(call_id, *deps),
            result(call_id),
            ("user", call_id),
        )
    ]
    conversations = [
        ordered,
        ordered[::-1],
        *(rng.sample(ordered, len(ordered)) for _ in range(20)),
    ]
    actual = format_messages(make_chat_logs(spark, *conversations), tools).collect()
    assert not any(row.problems for row in actual)
    for conv_id in range(len(conversations)):
        conv_rows = sorted(row for row in actual if row.conv_id == conv_id)
        assert [row.position for row in conv_rows] == list(range(1, len(ordered) + 1))
        positions = {(row.role, row.call_id): row.position for row in conv_rows}
        assert all(
            positions["tool_call", call_id] < positions["tool", call_id]
            for call_id in dependencies
        )
        assert all(
            positions["tool", dep] < positions["tool_call", call_id]
            for call_id in dependencies
            for dep in dependencies[call_id]
        )
        turns = [row.turn for row in conv_rows if row.role == "user" or conv_id == 0]
        assert turns == sorted(turns)


def test_reports_validation_errors_without_dropping_messages(spark, tools):
    cases = [
        ([make_tool_call("a")], ["unanswered"]),
        ([result("a")], ["orphan_result"]),
        ([make_tool_call("a"), make_tool_call("a"), result("a")], ["repeated_id"]),
        ([make_tool_call("a"), result("a"), result("a", "rainy")], ["repeated_id"]),
        ([make_tool_call("a", name="tides"), result("a")], ["unknown_tool"]),
        ([make_tool_call("a", arguments="{not json"), result("a")], ["$: type"]),
        ([make_tool_call("a", "nothing"), result("a")], ["unknown_dependency"]),
        ([make_tool_call("a", "a"), result("a")], ["cyclic_dependency"]),
        (
            [
                make_tool_call("a", "c"),
                make_tool_call("b", "a"),
                make_tool_call("c", "b"),
                *map(result, "abc"),
            ],
            ["cyclic_dependency"],
        ),
        ([("tool_call", '{"id": '), ("tool", "[]"), ("tool", None)], ["malformed"]),
    ]
    packed = pack_conversations(
        format_messages(
            make_chat_logs(spark, *(messages for messages, _ in cases)), tools
        )
    )
    assert [(row.n_messages, row.problems) for row in sorted(packed.collect())] == [
        (len(m), p) for m, p in cases
    ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark, tools):
    input_rows = [
        (None, None, "user", "last"),
        (None, 1, *result("a")),
        (None, 1, *make_tool_call("a")),
        (1, 0, None, None),
    ]
    turns = local_table(
        spark,
        [*input_rows, (1, 0, None, None), (1, 1, "user", "long " * 200_000)],
        TURNS_SCHEMA,
    )
    turns_with_collisions = turns.withColumns(
        {name: lit(7) for name in ("call_id", "body", "position", "message", "place")}
    )
    packed = {
        row.conv_id: row
        for row in pack_conversations(
            format_messages(turns_with_collisions, tools)
        ).collect()
    }
    assert [
        message["role"] for message in json.loads(packed[None].json)["messages"]
    ] == ["assistant", "tool", "user"]
    assert [
        message["content"] for message in json.loads(packed[1].json)["messages"]
    ] == [None, None, "long " * 200_000]
    assert packed[None].problems == []
    assert (
        pack_conversations(format_messages(turns.limit(0), tools.limit(0))).collect()
        == []
    )


def test_large_conversation_is_numbered_across_tasks_and_split_into_parts(spark, tools):
    turns = make_chat_logs(
        spark, [("user", str(i)) for i in range(250)], [("user", "alone")]
    )
    parts = sorted(
        pack_conversations(
            format_messages(turns, tools, hot_rows=50), part_messages=100
        ).collect()
    )
    assert [part[:3] for part in parts] == [
        (0, 0, 100),
        (0, 1, 100),
        (0, 2, 50),
        (1, 0, 1),
    ]
    contents = [
        message["content"]
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]
    assert contents == [*map(str, range(250)), "alone"]
