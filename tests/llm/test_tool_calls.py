"""Tool calls: linking, order, validation and canonical JSON on a made-up conversation."""

from __future__ import annotations

import random

from linkloom.llm.tool_calls import fault, link_tool_calls

SCHEMA = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"}}}'
MESSAGES = (
    "conv_id long, turn int, role string, text string, "
    "calls array<struct<id:string,name:string,arguments:string>>, call_id string"
)


def test_calls_are_linked_ordered_and_checked(spark):
    rows = [  # made up for the test
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None,
         [("b", "find", '{"q": {"$result": "a"}}'), ("a", "find", '{"q":"x"}'),
          ("c", "find", '{"q":3}'), ("d", "none", "{}"), ("e", "find", "{"),
          ("f", "find", '{"q": {"$result": "f"}}')], None),
        (1, 2, "tool", "found a", None, "a"),
        (1, 3, "tool", "found b", None, "b"),
        (1, 4, "tool", "lost", None, "z"),
        (2, None, None, None, None, None),
    ]
    tools = spark.createDataFrame([("find", SCHEMA)], "name string, schema string")
    got = link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools).orderBy("position").collect()
    linked = [(r["role"], r["call_id"]) for r in got if r["call_id"] in ("a", "b")]
    assert linked == [("assistant", "a"), ("tool", "a"), ("assistant", "b"), ("tool", "b")]
    errors = {r["call_id"]: r["error"] for r in got if r["error"]}
    assert errors == {
        "c": "arguments.q is not of type string", "d": "there is no such tool",
        "e": "arguments are not JSON", "f": "it needs a result that cannot come first",
        "z": "there is no call",
    }
    assert got[0]["json"] == '{"content":"hi","role":"user"}'
    assert len(got) == 12


def linked(spark, rows, schema=SCHEMA):
    tools = spark.createDataFrame([("find", schema)], "name string, schema string")
    return link_tool_calls(spark.createDataFrame(rows, MESSAGES), tools).orderBy("position").collect()


def test_long_chains_and_needs_across_turns(spark):
    """A made-up turn in which each of 1,000 calls needs another one."""
    def call(k, need=None):
        return f"c{k}", "find", '{"q":{"$result":"%s"}}' % need if need else '{"q":"x"}'

    order = list(range(1000))
    random.Random(1).shuffle(order)
    rows = [(1, 1, "assistant", None, [call(k, f"c{k - 1}" if k else None) for k in order], None)]
    rows += [(1, 2, "tool", "ok", None, f"c{k}") for k in range(1000)]
    got = linked(spark, rows)
    assert [r["call_id"] for r in got[1:]] == [f"c{k}" for k in range(1000) for _ in "ab"]
    assert not any(r["error"] for r in got)

    rows = [(1, 1, "assistant", None, [call(1, "c3"), call(2, "c9")], None),
            (1, 3, "assistant", None, [call(3), call(4, "c1")], None)]
    rows += [(1, 5, "tool", "ok", None, f"c{k}") for k in range(1, 5)]
    late = "it needs a result that cannot come first"
    errors = {r["call_id"]: r["error"] for r in linked(spark, rows) if r["role"] == "assistant" and r["call_id"]}
    assert errors == {"c1": late, "c2": late, "c3": None, "c4": None}


def test_odd_arguments_and_schemas(spark):
    """Made-up arguments that cannot be used; each marks its own call only."""
    odd = {"half": '{"q":"\\ud83d"}', "deep": "[" * 100_000, "nan": '{"q":NaN}', "null": '{"q":null}',
           "none": None, "long": '{"q":"%s"}' % ("x" * 300_000)}
    rows = [(1, 1, "assistant", None, [(k, "find", v) for k, v in odd.items()], None)]
    rows += [(1, 2, "tool", "ok", None, k) for k in odd]
    either = '{"properties":{"q":{"type":["string","null"]}}}'
    errors = {r["call_id"]: r["error"] for r in linked(spark, rows, either) if r["error"]}
    assert errors == {"deep": "arguments are not JSON", "nan": "arguments are not JSON"}
    for schema in ("{", "[]", '{"type":"text"}', '{"properties":3}'):
        errors = {r["call_id"]: r["error"] for r in linked(spark, rows, schema) if r["error"]}
        assert errors["half"] == "the tool's schema cannot be used", schema
    assert linked(spark, []) == []


def test_faults():
    assert fault({"q": True}, {"properties": {"q": {"type": "integer"}}})
    assert fault({"x": 1}, {"additionalProperties": False}) == "arguments.x is unknown"
    assert fault([1, "a"], {"items": {"enum": [1]}}) == "arguments[1] is not an allowed value"
