"""Tool calls in conversations, linked to their results and written as canonical JSON.

Calls and results meet in a join on the conversation and the call's identifier.
A call may use the result of another one, written ``{"$result": "ID"}`` in its
arguments; calls of one turn are ordered so that each follows those it needs, and
calls that need a later turn are marked.
Every line of output is a row of its own, so one very long conversation
spreads over many tasks.
"""

from __future__ import annotations

import json
import re
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.ordering import with_positions
from linkloom.session import scratch_path, write_and_read

_NEEDS = r'"\$result"\s*:\s*"([^"]+)"'
_HALF = re.compile("[\ud800-\udfff]")
_KINDS = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "integer": int, "number": (int, float),
}


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spaces, so equal values give equal text.

    Half of a surrogate pair cannot be stored as text and stays escaped.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return _HALF.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fault(value: Any, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Understands type, enum, required, properties, additionalProperties and items.
    A reference to another call's result fits anywhere.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(
        isinstance(value, _KINDS[kind])
        and not (isinstance(value, bool) and kind in ("integer", "number")) for kind in kinds
    ):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    found = []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k} is missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{at}.{k} is unknown" for k in sorted(value.keys() - known.keys())]
        found += [fault(value[k], known[k], f"{at}.{k}") for k in sorted(value.keys() & known.keys())]
    elif isinstance(value, list) and "items" in schema:
        found += [fault(x, schema["items"], f"{at}[{i}]") for i, x in enumerate(value)]
    return next((x for x in found if x), None)


def _call_line(id_: pd.Series, name: pd.Series, arguments: pd.Series, schema: pd.Series
               ) -> pd.DataFrame:
    rows = []
    for call, tool, text, rules in zip(id_, name, arguments, schema, strict=True):
        try:
            value, error = json.loads(text or "{}", parse_constant=_no_number), None
            canonical(value)
        except (ValueError, RecursionError):
            value, error = text, "arguments are not JSON"
        if not rules:
            error = error or "there is no such tool"
        try:
            error = error or fault(value, json.loads(rules))
        except (ValueError, TypeError, LookupError, AttributeError, RecursionError):
            error = "the tool's schema cannot be used"
        line = {"role": "assistant", "tool_call": {"id": call, "name": tool, "arguments": value}}
        rows.append((canonical(line), error))
    return pd.DataFrame(rows, columns=["json", "error"])


def _text_line(role: pd.Series, text: pd.Series, call: pd.Series) -> pd.Series:
    return pd.Series(
        [
            canonical({"role": r, "content": t or ""} | ({"tool_call_id": c} if c else {}))
            for r, t, c in zip(role, text, call, strict=True)
        ],
        dtype=object,
    )


def turn_levels(calls: list[dict]) -> list[int | None]:
    """Level of each call of a turn: 0 without needs in the turn, else one above what it needs.

    Calls in a circle, and those that need them, get None.
    """
    place = {call["id"]: k for k, call in enumerate(calls)}
    needs = [[place[x] for x in call["needs"] if x in place] for call in calls]
    users = [[] for _ in calls]
    for k, own in enumerate(needs):
        for need in own:
            users[need].append(k)
    left, level = [len(own) for own in needs], [0] * len(calls)
    ready = [k for k, n in enumerate(left) if not n]
    for done in ready:  # grows while it is read
        for k in users[done]:
            left[k] -= 1
            level[k] = max(level[k], level[done] + 1)
            if not left[k]:
                ready.append(k)
    return [None if n else own for n, own in zip(left, level, strict=True)]


def call_order(calls: DataFrame) -> DataFrame:
    """Level of each call (conv_id, turn, id, arguments) within its turn; see ``turn_levels``.

    Turns follow each other, so only calls of one turn need an order.  Calls that need one of a
    later turn, or one that does not exist, get no level.
    """
    found = F.array_distinct(
        F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(_NEEDS))
    )
    asks = calls.select("conv_id", "turn", "id", found.alias("needs"))
    known = calls.select("conv_id", F.col("id").alias("need"), F.col("turn").alias("need_turn"))
    unmet = (
        asks.select("conv_id", "turn", "id", F.explode("needs").alias("need"))
        .join(known, ["conv_id", "need"], "left")
        .where("need_turn IS NULL OR need_turn > turn")
        .select("conv_id", "id", F.lit(True).alias("unmet"))
        .distinct()
    )

    def levels(turns: pd.Series) -> pd.Series:
        return pd.Series([turn_levels(list(calls)) for calls in turns])

    turns = asks.groupBy("conv_id", "turn").agg(F.collect_list(F.struct("id", "needs")).alias("calls"))
    placed = turns.withColumn("levels", F.pandas_udf(levels, "array<int>")("calls")).select(
        "conv_id", F.explode(F.arrays_zip(F.col("calls.id").alias("id"), "levels")).alias("call")
    )
    return placed.select("conv_id", "call.id", F.col("call.levels").alias("level")).join(
        unmet, ["conv_id", "id"], "left"
    ).where("unmet IS NULL AND level IS NOT NULL").drop("unmet")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per line of output: conv_id, position, turn, role, call_id, error, json.

    ``messages``: conv_id, turn, role, text, calls (array of id, name, arguments
    as JSON text) and call_id (on tool results).  ``tools``: name, schema.  Lines
    are in order of ``position``: by conversation and turn, each result right after
    its call.  Of several calls or results with one identifier the first counts
    and the others are marked.  ``error`` also marks calls without a result, with
    arguments that break their schema or are not JSON, or in need of a result that cannot come
    before them, and results without a call.
    """
    text = messages.where("call_id IS NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), "text"
    )
    first = Window.partitionBy("conv_id", "id").orderBy("turn", "at")
    calls = messages.select("conv_id", "turn", F.posexplode("calls").alias("at", "call")).select(
        "conv_id", "turn", "at", "call.*"
    ).withColumn("copy", F.row_number().over(first))
    results = messages.where("call_id IS NOT NULL").select(
        "conv_id", F.col("call_id").alias("id"), F.col("turn").alias("result_turn"), "text",
        F.lit(0).alias("at"),
    ).withColumn("copy", F.row_number().over(
        Window.partitionBy("conv_id", "id").orderBy("result_turn", "text")))
    levels = call_order(calls.where("copy = 1 AND id IS NOT NULL"))
    known = tools.groupBy("name").agg(F.first("schema").alias("schema"))
    calls = calls.join(levels, ["conv_id", "id"], "left").join(known, "name", "left")
    linked = calls.join(results.drop("at"), ["conv_id", "id", "copy"], "full_outer")
    asked = F.col("at").isNotNull()
    linked = write_and_read(
        linked.withColumns({"asked": asked, "answered": F.col("text").isNotNull()
                            | F.col("result_turn").isNotNull()}),
        scratch_path(messages.sparkSession, "linked-calls"),
    )
    place = [F.coalesce("turn", "result_turn").alias("turn"),
             F.coalesce("level", F.lit(1 << 30)).alias("level"), F.coalesce("at", F.lit(0)).alias("at")]
    line = F.pandas_udf(_call_line, "json string, error string")(
        "id", "name", "arguments", "schema"
    )
    text_line = F.pandas_udf(_text_line, "string")
    call_lines = linked.where("asked").withColumn("line", line).select(
        "conv_id", *place, F.lit(1).alias("kind"), F.lit("assistant").alias("role"),
        F.col("id").alias("call_id"),
        F.coalesce(
            F.when(F.col("copy") > 1, "the identifier repeats"), F.col("line.error"),
            F.when(F.col("level").isNull(), "it needs a result that cannot come first"),
            F.when(~F.col("answered"), "there is no result"),
        ).alias("error"),
        F.col("line.json").alias("json"),
    )
    result_lines = linked.where("answered").select(
        "conv_id", *place, F.lit(2).alias("kind"), F.lit("tool").alias("role"),
        F.col("id").alias("call_id"), F.when(~F.col("asked"), "there is no call").alias("error"),
        text_line(F.lit("tool"), "text", "id").alias("json"),
    )
    text_lines = text.select(
        "conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("at"), F.lit(0).alias("kind"),
        "role", F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("string").alias("error"),
        text_line("role", "text", F.lit(None).cast("string")).alias("json"),
    )
    lines = text_lines.unionByName(call_lines).unionByName(result_lines)
    order = [F.col("conv_id"), F.col("turn")]
    order += [(F.col("kind") > 0), *(F.col(c) for c in ("level", "at", "call_id", "kind", "json"))]
    return with_positions(lines, order).select(
        "conv_id", "position", "turn", "role", "call_id", "error", "json"
    )
