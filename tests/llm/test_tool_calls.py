"""Arguments of tool calls against their schemas, and calls in odd tables. All calls are made up."""

from __future__ import annotations

import json

import pytest

from quarry.llm.tool_calls import canonical, fault, format_chats

ORDER = {
    "type": "object", "required": ["items"], "additionalProperties": False,
    "properties": {
        "items": {"type": "array", "minItems": 1, "maxItems": 3, "items": {
            "type": "object", "required": ["name"], "additionalProperties": {"type": "boolean"},
            "properties": {"name": {"type": "string", "minLength": 1, "maxLength": 5},
                           "count": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10}}}},
        "speed": {"enum": ["slow", 1, None]},
        "share": {"type": ["number", "null"], "exclusiveMinimum": 0, "maximum": 1},
        "version": {"const": 2}, "note": {}}}


@pytest.mark.parametrize("arguments, problem", [
    ('{"items":[{"name":"a","count":1.0,"gift":true}],"speed":null,"share":1,"version":2.0}', None),
    ('{"items":[{"name":"éèêëé","count":9}],"note":[{"x":1}],"share":null,"speed":1}', None),
    ("{}", "missing: items"),
    ('{"items":[{"name":"a"},{"count":2}]}', "missing: items[1].name"),
    ('{"items":[{"name":"a"}],"size":1,"age":2}', "unknown: age, size"),
    ('{"items":{"name":"a"}}', "wrong type: items"),
    ('{"items":[{"name":"a","count":true},{"name":3}]}', "wrong type: items[0].count, items[1].name"),
    ('{"items":[{"name":"a","gift":1}]}', "wrong type: items[0].gift"),
    ('{"items":[{"name":"a","count":1.5}]}', "wrong type: items[0].count"),
    ('{"items":[{"name":"a"}],"speed":true}', "not a listed value: speed"),
    ('{"items":[{"name":"a"}],"version":3}', "not a listed value: version"),
    ('{"items":[]}', "out of bounds: items"),
    ('{"items":[{"name":""},{"name":"abcdef"},{"name":"a","count":10},{"name":"a","count":0}]}',
     "out of bounds: items, items[0].name, items[1].name, items[2].count, items[3].count"),
    ('{"items":[{"name":"a"}],"share":0}', "out of bounds: share"),
    ('{"items":NaN}', "arguments are not JSON"), ("", "arguments are not JSON"),
    (None, "arguments are not JSON"), ("[" * 200_000, "arguments are not JSON"),
    ("[1]", "arguments are not an object")])
def test_arguments_are_checked_at_every_level(arguments, problem):
    assert fault("order", arguments, {"order": ORDER}) == problem
    assert fault(None, arguments, {"order": ORDER}) == "unknown tool"


def test_canonical_json_can_always_be_stored():
    half = json.loads('{"b":"\\ud800","a":"é"}')
    assert canonical(half) == '{"a":"é","b":"\\ud800"}'
    assert json.loads(canonical(half).encode()) == half


def test_tables_without_rows(spark):
    calls = spark.createDataFrame([(1, 1, "a", "order", '{"items":"\\ud800"}', None)],
                                  "conv_id long, turn long, call_id string, name string, "
                                  "arguments string, after string")
    messages = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    assert format_chats(messages, calls.limit(0), results, {"order": ORDER}).count() == 0
    only = format_chats(messages, calls, results, {"order": ORDER}).collect()
    assert [(r.part, r.problem) for r in only] == [(1, "wrong type: items")]
