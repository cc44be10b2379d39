"""Tool calls of chats: linked to their results, ordered, checked and written as canonical JSON.

All in DataFrame functions.  Calls and results are joined by identifier.  A call that uses the results
of others comes after them: calls are placed level by level, each level being those whose needed calls
all have a place.  Arguments are checked against the parameters that the tool declares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxcast.storage import new_run_dir, write_and_reload

KEY = ["conv_id", "call_id"]

#: JSON schema types, as the types that a parsed JSON value can have.
TYPE_PATTERN = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def _levels(calls: DataFrame, base: str) -> DataFrame:
    """``(conv_id, call_id, level)``: 0 for calls that need no other, else one more than the last they need.

    Calls in a circle, or that need one, get no level.
    """
    ids = calls.select(*KEY)
    needs = calls.select(*KEY, F.explode(F.array_distinct("depends_on")).alias("needed"))
    known = ids.select("conv_id", F.col("call_id").alias("needed"))
    needs = write_and_reload(needs.join(known, ["conv_id", "needed"]), f"{base}/needs")
    placed = write_and_reload(ids.join(needs, KEY, "left_anti").withColumn("level", F.lit(0)), f"{base}/level-0")
    waiting, level = needs, 0
    while True:
        level += 1
        last = placed.where(F.col("level") == level - 1).select("conv_id", F.col("call_id").alias("needed"))
        left = write_and_reload(waiting.join(last, ["conv_id", "needed"], "left_anti"), f"{base}/waiting-{level}")
        ready = waiting.select(*KEY).distinct().join(left, KEY, "left_anti").withColumn("level", F.lit(level))
        ready = write_and_reload(ready, f"{base}/level-{level}")
        if ready.isEmpty():
            return placed
        placed, waiting = placed.unionByName(ready), left


def _problem(arguments: Column, declared: Column) -> Column:
    """The first thing wrong with a call's arguments, or null."""
    values = arguments.cast("map<string, variant>")

    def given(p: Column) -> Column:
        return F.map_contains_key(values, p["name"])

    def fits(p: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(values, p["name"]))
        return F.regexp_like(kind, F.concat(F.lit("^("), p["pattern"], F.lit(")$")))

    missing = F.exists(declared, lambda p: p["required"] & ~given(p))
    wrong = F.exists(declared, lambda p: given(p) & ~fits(p))
    names = F.transform(declared, lambda p: p["name"])
    unknown = F.exists(F.map_keys(values), lambda name: ~F.array_contains(names, name))
    is_object = F.schema_of_variant(arguments).startswith("OBJECT")
    return (
        F.when(arguments.isNull() | ~is_object, "arguments are no JSON object")
        .when(declared.isNull(), "unknown tool")
        .when(missing, "missing argument")
        .when(wrong, "wrong type")
        .when(unknown, "unknown argument")
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``call_id``, ``level``, ``problem``, ``has_result`` and ``json``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON text) and ``depends_on``
    (ids of calls of the chat); ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``;
    ``parameters`` has one row per tool parameter: ``tool``, ``name``, ``type`` (as in JSON schema) and ``required``.

    Reading a chat by ``level``, then ``call_id``, puts each call behind those it needs.  ``level`` is null for
    calls in a circle.  ``json`` has sorted keys and no spaces at any depth, so equal calls have equal text.
    An id used again in a chat is one call, and one result: that of the first turn.  Calls without a chat or
    call id cannot be linked and are left out; a needed id that no call has is ignored.  Arguments
    that are null or no JSON object are reported in ``problem`` and written as null.  Empty tables
    give an empty result; further columns are ignored.
    """
    base = new_run_dir(calls.sparkSession, "tool-calls")
    first = F.min_by(F.struct("turn", "tool", "arguments", "depends_on"), F.struct("turn", "tool", "arguments"))
    unique = calls.dropna(subset=KEY).groupBy(*KEY).agg(first.alias("c")).select(*KEY, "c.*")
    unique = write_and_reload(unique, f"{base}/calls")
    contents = results.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("r"))
    patterns = F.create_map(*(F.lit(x) for pair in TYPE_PATTERN.items() for x in pair))
    parameter = F.struct(
        "name",
        F.coalesce(F.element_at(patterns, F.col("type")), F.lit(".*")).alias("pattern"),
        F.coalesce("required", F.lit(False)).alias("required"),
    )
    tools = parameters.dropna(subset=["tool", "name"]).groupBy("tool").agg(F.collect_list(parameter).alias("declared"))
    linked = (
        unique.join(contents, KEY, "left")
        .join(tools, "tool", "left")
        .join(_levels(unique, base), KEY, "left")
        .withColumn("arguments", F.try_parse_json("arguments"))
    )
    record = F.struct(
        "arguments", F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("r.content").alias("result")
    )
    return linked.select(
        *KEY,
        "level",
        _problem(F.col("arguments"), F.col("declared")).alias("problem"),
        F.col("r").isNotNull().alias("has_result"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("json"),
    )
