"""Link tool calls with their results and write conversations as canonical JSON records.

A message is a row: ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``,
``name``, ``arguments``. An assistant row with a ``call_id`` calls the tool
``name`` with ``arguments`` (JSON); a row of the role ``tool`` with the same id
holds the result. Arguments may refer to another call's result as
``"$call:<id>"``. Messages may arrive out of order.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm import text as tx
from dimstar.llm.shared import checkpoint

CALL = ["conv_id", "call_id"]
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict,
         "array": list, "null": type(None)}


def schema_problem(value, schema: Mapping, at: str = "arguments") -> str | None:
    """First way in which a value breaks a JSON schema of type, enum, required, properties and items."""
    kind = schema.get("type")
    wrong_bool = isinstance(value, bool) and kind in ("integer", "number")
    if kind and (not isinstance(value, KINDS[kind]) or wrong_bool):
        return f"{at} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = [k for k in schema.get("required", ()) if k not in value]
        extra = [k for k in sorted(value) if k not in known]
        if missing:
            return f"{at}.{missing[0]} is missing"
        if extra and schema.get("additionalProperties") is False:
            return f"{at}.{extra[0]} is unknown"
        parts = ((value[k], known[k], f"{at}.{k}") for k in sorted(value) if k in known)
    elif isinstance(value, list) and "items" in schema:
        parts = ((x, schema["items"], f"{at}[{i}]") for i, x in enumerate(value))
    else:
        return None
    return next((p for p in (schema_problem(*part) for part in parts) if p), None)


def canonical_json(value) -> str:
    """JSON with sorted keys, no blanks between tokens, and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _serialise(*columns: pa.Array, schemas: Mapping[str, Mapping]) -> dict:
    records, problems = [], []
    for role, text, call_id, name, arguments, link in zip(*(c.to_pylist() for c in columns)):
        record, problem = {"role": role, "content": text}, link
        if call_id is not None and role == "tool":
            record["tool_call_id"] = call_id
        elif call_id is not None:
            try:
                value = json.loads(arguments or "")
                invalid = (schema_problem(value, schemas[name]) if name in schemas
                           else f"tool {name} is unknown")
            except ValueError:
                value, invalid = arguments, "arguments are not JSON"
            record["tool_call"] = {"id": call_id, "name": name, "arguments": value}
            problem = invalid or link
        records.append(canonical_json(record))
        problems.append(problem)
    return {"record": records, "problem": problems}


def _placed_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``at`` and ``depth`` of each call: after all results that it refers to.

    Each round places the calls whose references are all placed. Those left when
    a round places none refer to each other in a circle and have no place.
    """
    needs = (calls.select(*CALL, F.explode(F.regexp_extract_all(
        "arguments", F.lit(r'"\$call:([^"]+)"'), 1)).alias("_needed")).distinct())
    known = calls.select("conv_id", F.col("call_id").alias("_needed")).distinct()
    needs = checkpoint(needs.join(known, ["conv_id", "_needed"]))
    own = calls.groupBy(*CALL).agg(F.min("turn").alias("turn"))
    own = own.join(results.select(*CALL, F.col("turn").alias("_result_turn")), CALL, "left")
    free = own.join(needs.select(*CALL).distinct(), CALL, "left_anti")
    bound = checkpoint(own.join(needs.groupBy(*CALL).agg(F.count(F.lit(1)).alias("_needs")), CALL))
    placed = free.select(*CALL, F.col("turn").alias("at"), F.lit(0).alias("depth"), "_result_turn")
    latest = checkpoint(placed)
    done = [latest]
    while not bound.isEmpty():
        before = done[0]
        for part in done[1:]:
            before = before.union(part)
        ready = (needs.join(before.select(
            "conv_id", F.col("call_id").alias("_needed"),
            F.greatest("at", "_result_turn").alias("_at"), "depth"), ["conv_id", "_needed"])
            .groupBy(*CALL).agg(F.count(F.lit(1)).alias("_ready"), F.max("_at").alias("_at"),
                                F.max("depth").alias("_depth")))
        found = checkpoint(bound.join(ready, CALL).where("_ready = _needs").select(
            *CALL, F.greatest("turn", "_at").alias("at"), (F.col("_depth") + 2).alias("depth"), "_result_turn"))
        if found.isEmpty():
            break
        done.append(found)
        bound = checkpoint(bound.join(found.select(*CALL), CALL, "left_anti"))
    placed = done[0]
    for part in done[1:]:
        placed = placed.union(part)
    return placed


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Each message as a canonical JSON ``record``, with its place in the conversation.

    Order a conversation by ``at``, ``depth`` and ``turn``: results follow their
    calls, and calls follow the results that they refer to. ``problem`` names
    what is wrong with a call or result: arguments that are no JSON or break
    the tool's schema, an unknown tool, a call without result, a result without
    call, a later result of the same call, or references in a circle; null if
    nothing is. Messages without ``call_id`` keep their turn. Every row is kept;
    columns that are not part of a message are dropped.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "name", "arguments")
    linked = F.col("call_id").isNotNull()
    is_result = linked & F.coalesce(F.col("role") == "tool", F.lit(False))
    calls = rows.where(linked & ~is_result)
    results = rows.where(is_result).groupBy(*CALL).agg(F.min("turn").alias("turn"))
    placed = _placed_calls(calls, results)
    known = (calls.select(*CALL).distinct().withColumn("_called", F.lit(True))
             .join(placed, CALL, "left").join(results.withColumnRenamed("turn", "_first"), CALL, "full"))
    joined = rows.join(known, CALL, "left")
    link = (F.when(~linked, None)
            .when(F.col("_called").isNull(), "result without call")
            .when(F.col("depth").isNull(), "references in a circle")
            .when(~is_result & F.col("_first").isNull(), "call without result")
            .when(is_result & (F.col("turn") > F.col("_first")), "later result of the same call"))
    at = F.when(is_result, F.greatest("at", "turn")).otherwise(F.coalesce("at", "turn"))
    depth = F.coalesce(F.col("depth"), F.lit(0)) + F.when(is_result, 1).otherwise(0)
    ordered = joined.select("conv_id", at.alias("at"), depth.cast("int").alias("depth"), "turn", "role", "text",
                            "call_id", "name", "arguments", link.alias("_link"))
    parts = ["role", "text", "call_id", "name", "arguments", "_link"]
    return tx.add_columns(ordered, parts, partial(_serialise, schemas=schemas), "record string, problem string",
                          drop=["text", "name", "arguments", "_link"])
