"""Link tool calls of chat transcripts to their results and serialise them.

A call and its result carry the same identifier within a conversation. Both
are joined by a hash of that identifier, put in an order in which every call
follows the results it refers to, checked against the tool's schema and
written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import Scratch

#: An argument ``{"$result": "<call id>"}`` stands for the result of another call.
REFERENCE = r'"\$result"\s*+:\s*+"((?:[^"\\]++|\\.)*+)"'

_TYPES = {
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def canonical(value) -> str:
    """JSON with sorted keys and no optional white space; equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def schema_error(value, schema: dict, at: str = "$") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Knows type, enum, required, properties, additionalProperties and items. A
    reference to another call's result fits every type.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_TYPES[k](value) for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and not any(canonical(value) == canonical(e) for e in schema["enum"]):
        return f"{at}: not one of the listed values"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name in properties:
                if error := schema_error(value[name], properties[name], f"{at}.{name}"):
                    return error
            elif schema.get("additionalProperties", True) is False:
                return f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            if error := schema_error(item, schema["items"], f"{at}[{i}]"):
                return error
    return None


def _not_a_number(name: str):
    raise ValueError(f"{name} is not JSON")


def describe(call_id: str, name: str, arguments: str, result: str, schemas: dict[str, dict]) -> tuple[str | None, str]:
    """(what is wrong or None, canonical JSON of the call and its result)."""
    error, parsed = None, None
    try:
        parsed = json.loads(arguments, parse_constant=_not_a_number)
        canonical(parsed).encode()
    except (TypeError, ValueError, RecursionError):
        parsed, error = None, "$: not JSON"
    if error is None:
        error = schema_error(parsed, schemas[name]) if name in schemas else "unknown tool"
    return error, canonical({"arguments": parsed, "id": call_id, "name": name, "result": result})


def _levels(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no result, else one more than what they need.

    Each round settles the calls whose needs are settled, so there are as many
    rounds as the longest chain of references. Calls in or behind a circle
    never settle and are left out.
    """
    key = ["conv_id", "call_id"]
    needs = (calls.select(*key, F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1)).alias("written"))
             .select(*key, F.from_json(F.concat(F.lit('["'), "written", F.lit('"]')), "array<string>")[0].alias("needed")).distinct().join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]))
    needs = scratch.save(needs)
    settled = [calls.join(needs, key, "left_anti").select(*key, F.lit(0).alias("level"))]
    level = 0
    while not needs.isEmpty():
        level += 1
        last = settled[-1].select("conv_id", F.col("call_id").alias("needed"))
        left = scratch.save(needs.join(last, ["conv_id", "needed"], "left_anti"))
        ready = scratch.save(needs.select(*key).distinct().join(left, key, "left_anti").withColumn("level", F.lit(level)))
        if ready.isEmpty():
            break
        settled.append(ready)
        needs = left
    return reduce(DataFrame.unionByName, settled)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call identifier of a conversation, whether called, answered or both.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content. Other columns are
    ignored. Rows without a conversation or an identifier cannot be linked and
    are left out. Of repeated identifiers the earliest call counts, and the
    earliest result; ``n_calls`` and ``n_results`` tell how many there were.

    Returns conv_id, call_id, name, call_turn, result_turn, n_calls, n_results,
    ``level`` (sorting a conversation by level, call_turn and call_id puts
    every call behind those whose results it uses; NULL in a circle of
    references), ``status`` (linked, unanswered, orphan for a result without a
    call, early for a result before its call), ``error`` (how the arguments
    break the tool's schema, else NULL) and ``record`` (canonical JSON of call
    and result, NULL for orphans).
    """
    key = ["conv_id", "call_id"]
    given = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    scratch = Scratch(calls.sparkSession, "tool-calls")
    first_call = F.min(F.struct("turn", "name", "arguments"))
    first_result = F.min(F.struct("turn", "content"))
    asked = (calls.filter(given).groupBy(*key).agg(first_call.alias("call"), F.count("*").alias("n_calls"))
             .select(*key, F.col("call.turn").alias("call_turn"), "call.name", "call.arguments", "n_calls"))
    asked = scratch.save(asked)
    answers = (results.filter(given).groupBy(*key).agg(first_result.alias("result"), F.count("*").alias("n_results"))
               .select(*key, F.col("result.turn").alias("result_turn"), "result.content", "n_results"))
    linked = asked.join(_levels(asked, scratch), key, "left").join(answers, key, "full")

    @F.pandas_udf("error string, record string")
    def described(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in parts:
            rows = [describe(*(None if pd.isna(v) else v for v in row), schemas) for row in zip(*columns)]
            yield pd.DataFrame(rows, columns=["error", "record"], dtype=object)

    called = F.col("n_calls").isNotNull()
    status = (F.when(~called, "orphan").when(F.col("n_results").isNull(), "unanswered")
              .when(F.col("result_turn") < F.col("call_turn"), "early").otherwise("linked"))
    linked = linked.withColumn("_described", described("call_id", "name", "arguments", "content"))
    return linked.select(
        *key, "name", "call_turn", "result_turn", F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"), "level", status.alias("status"),
        F.when(called, F.col("_described.error")).alias("error"), F.when(called, F.col("_described.record")).alias("record"))
