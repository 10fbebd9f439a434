"""Chat formatting: conversations whose assistant calls tools, as canonical JSON messages.

Calls are joined with their results by conversation and identifier, checked against the tools' schemas and put
in an order in which every call follows the one that it builds on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from operator import ge, gt, le, lt
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

#: A JSON Schema of a tool's arguments. Checked are type, enum, const, properties, required,
#: additionalProperties, items, and the bounds below; other keywords are passed over.
Schema = Mapping[str, Any]
TYPES = {"string": str, "number": (int, float), "array": list, "object": dict, "null": type(None)}
#: What each bound measures, and how a value breaks it.
BOUNDS = {
    "minimum": ("number", lt), "maximum": ("number", gt),
    "exclusiveMinimum": ("number", le), "exclusiveMaximum": ("number", ge),
    "minLength": ("string", lt), "maxLength": ("string", gt),
    "minItems": ("array", lt), "maxItems": ("array", gt)}
#: Kinds of problems; a call is reported with the first kind that it has.
PROBLEMS = ["missing", "unknown", "wrong type", "not a listed value", "out of bounds"]
HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces, and characters as they are; only halves of characters, which
    UTF-8 cannot hold, stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return HALF_CHARACTER.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def parsed(arguments: str | None) -> object:
    """The value of a JSON text; a ValueError if it is none, or too deeply nested to be read."""
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    try:
        return json.loads(arguments or "", parse_constant=refuse)
    except RecursionError as error:
        raise ValueError("too deeply nested") from error


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool) or kind == "boolean":
        return isinstance(value, bool) and kind == "boolean"
    if kind == "integer":
        return isinstance(value, int) or isinstance(value, float) and value.is_integer()
    return isinstance(value, TYPES[kind])


def _same(one: object, other: object) -> bool:
    numbers = _is(one, "number") and _is(other, "number")
    return one == other if numbers else canonical(one) == canonical(other)


def problems(value: object, schema: Schema, place: str = "") -> Iterator[tuple[str, str]]:
    """Each kind of problem of a value with the place where it is, such as ``filter.tags[2]``."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        yield "wrong type", place
        return
    options = [*schema.get("enum", []), *([schema["const"]] if "const" in schema else [])]
    if options and not any(_same(value, option) for option in options):
        yield "not a listed value", place
    for bound, (kind, breaks) in BOUNDS.items():
        if bound in schema and _is(value, kind) \
                and breaks(value if kind == "number" else len(value), schema[bound]):
            yield "out of bounds", place
    if isinstance(value, list) and "items" in schema:
        for number, item in enumerate(value):
            yield from problems(item, schema["items"], f"{place}[{number}]")
    if isinstance(value, dict):
        inside = f"{place}." if place else ""
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        yield from (("missing", inside + name) for name in schema.get("required", [])
                    if name not in value)
        for name, item in value.items():
            if name not in known and others is False:
                yield "unknown", inside + name
            elif isinstance(part := known.get(name, others), Mapping):
                yield from problems(item, part, inside + name)


def fault(name: str | None, arguments: str | None, tools: Mapping[str, Schema]) -> str | None:
    """What is wrong with a call's arguments; null if they fit the tool's schema."""
    if name not in tools:
        return "unknown tool"
    try:
        given = parsed(arguments)
    except ValueError:
        return "arguments are not JSON"
    if not isinstance(given, dict):
        return "arguments are not an object"
    found = set(problems(given, tools[name]))
    if not found:
        return None
    first = min((kind for kind, _ in found), key=PROBLEMS.index)
    places = ", ".join(sorted(place for kind, place in found if kind == first))
    return HALF_CHARACTER.sub("?", f"{first}: {places}")


def call_order(calls: DataFrame) -> DataFrame:
    """(call_id, place, depth) of calls with unique ``call_id``, ``turn`` and ``after``.

    ``place`` is the latest turn and ``depth`` the number of calls that a call builds on,
    directly or not. In the order of both, each call comes after those. A call in or behind a
    circle has a null depth; ``after`` that names no call counts as none. Each round looks twice
    as far back as the one before, so long chains take few rounds.
    """
    spark, folder = calls.sparkSession, work_dir(calls.sparkSession, "call-order")

    def stored(df: DataFrame, turn: int) -> DataFrame:
        df.write.parquet(f"{folder}/{turn}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{turn}")

    there = calls.select(F.col("call_id").alias("up"))
    links = stored(calls.join(there, F.col("after") == F.col("up"), "left").select(
        "call_id", "up", F.col("turn").alias("place"),
        F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("depth")), 0)
    total, turn = links.count(), 0
    while (1 << turn) <= total and not links.where("up is not null").isEmpty():
        turn += 1
        above = links.select(F.col("call_id").alias("up"), F.col("up").alias("next_up"),
                             F.col("place").alias("up_place"), F.col("depth").alias("up_depth"))
        links = stored(links.join(above, "up", "left").select(
            "call_id", F.col("next_up").alias("up"),
            F.greatest("place", "up_place").alias("place"),
            (F.col("depth") + F.coalesce("up_depth", F.lit(0))).alias("depth")), turn)
    return links.select("call_id", "place", F.when(F.col("up").isNull(), F.col("depth"))
                        .alias("depth"))


def _one_each(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``key``, the conversation and identifier: of rows that share it, the first by
    ``columns``. As one value, keys without a conversation are equal too."""
    return rows.where("call_id is not null") \
        .groupBy(F.struct("conv_id", "call_id").alias("key")) \
        .agg(F.min(F.struct(*columns)).alias("row")).select("key", "row.*")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame,
                 tools: Mapping[str, Schema]) -> DataFrame:
    """One row per message: ``conv_id``, its place (``turn``, ``depth``, ``part``), ``call_id``,
    ``problem`` and ``message`` (canonical JSON).

    ``messages`` has conv_id, turn, role and text; ``calls`` conv_id, turn, call_id, name,
    arguments (JSON) and after (the call that it builds on, or null); ``results`` conv_id, call_id
    and content. Identifiers need to be unique only within a conversation. Within a turn its text comes first (part 0), then each call (1) with its result (2).
    ``problem`` says why a call is unfit for training: bad arguments, no result, or a circle of
    calls. Such calls stay, with their arguments as text if they are no JSON. Of calls, or
    results, that share conversation and identifier the first by its columns stands; without an identifier, or
    without a call for a result, there is nothing to link and the row is left out. Repeated
    messages stay repeated.
    """
    calls = _one_each(calls, ["turn", "name", "arguments", "after"])
    results = _one_each(results, ["content"]).withColumn("answered", F.lit(True))
    order = call_order(calls.select(
        F.col("key").alias("call_id"), "turn",
        F.struct(F.col("key.conv_id"), F.col("after").alias("call_id")).alias("after")))
    linked = calls.join(results, "key", "left") \
        .join(order.withColumnRenamed("call_id", "key"), "key").drop("turn") \
        .withColumnRenamed("place", "turn").select("key.*", "*").drop("key")

    @F.pandas_udf("problem string, message string")
    def written_call(ids: pd.Series, names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = []
        for call, name, given in zip(ids, names, arguments, strict=True):
            problem = fault(name, given, tools)
            try:
                given = parsed(given)
            except ValueError:
                pass
            rows.append((problem, canonical({"role": "assistant", "tool_call": {
                "id": call, "name": name, "arguments": given}})))
        return pd.DataFrame(rows, columns=["problem", "message"], dtype=object)

    @F.pandas_udf("string")
    def written_text(roles: pd.Series, texts: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([canonical({"role": role, "content": text or ""}
                                    | ({} if call is None else {"tool_call_id": call}))
                          for role, text, call in zip(roles, texts, ids, strict=True)],
                         dtype=object)

    def row(turn: str, depth: Column, part: int, call: Column, problem: Column,
            message: Column) -> list[Column]:
        return [F.col("conv_id"), F.col(turn), depth.cast("long").alias("depth"),
                F.lit(part).alias("part"), call.alias("call_id"), problem.alias("problem"),
                message.alias("message")]

    nothing = F.lit(None).cast("string")
    texts = messages.select(*row("turn", F.lit(-1), 0, nothing, nothing, written_text(
        F.col("role"), F.col("text"), nothing)))
    checked = linked.withColumn("call", written_call("call_id", "name", "arguments"))
    problem = F.coalesce(F.when(F.col("depth").isNull(), "calls in a circle"), "call.problem",
                         F.when(F.col("answered").isNull(), "no result"))
    asked = checked.select(*row("turn", F.col("depth"), 1, F.col("call_id"), problem,
                                F.col("call.message")))
    answers = linked.where("answered").select(*row(
        "turn", F.col("depth"), 2, F.col("call_id"), nothing,
        written_text(F.lit("tool"), F.col("content"), F.col("call_id"))))
    return texts.unionByName(asked).unionByName(answers)
