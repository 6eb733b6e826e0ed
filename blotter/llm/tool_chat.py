"""Links tool calls with their results and writes chat messages as JSON.

Messages come as rows: conv_id, turn, role, text, and for tools call_id
(identifier within the conversation), parent_id (the call whose result this
call uses), name and arguments (JSON). A row with a name is a call; a row with
role ``tool`` is a result; all others are plain messages.

Calls and results meet by identifier. ``place`` orders the messages of a
conversation so that a result follows its call and a call follows the result
that it uses; messages already in order keep it. It is an array, so it orders
a conversation of any size without gathering it in one task.

``status`` is ``ok``, ``invalid`` (see ``errors``), ``unanswered`` (call
without a result), ``orphan`` (result without a call), ``repeated`` (a later
call with a used identifier) or ``circular`` (calls that wait for each other).
Null texts and arguments count as empty. Every input row gives one output row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.saving import saved

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; whole numbers without a fraction."""

    def plain(x):
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def argument_errors(arguments: object, schema: Mapping | None) -> list[str]:
    """What is wrong with a call's arguments. ``schema`` has ``properties``
    (name to {"type", "enum"}) and ``required``, as in JSON Schema."""
    if schema is None:
        return ["unknown tool"]
    if not isinstance(arguments, dict):
        return ["arguments are not an object"]
    known = schema.get("properties", {})
    errors = [f"missing {k}" for k in schema.get("required", []) if k not in arguments]
    for key, value in sorted(arguments.items()):
        if key not in known:
            errors.append(f"unknown {key}")
        elif not isinstance(value, KINDS[known[key]["type"]]) or isinstance(value, bool) != (known[key]["type"] == "boolean"):
            errors.append(f"{key} is not of type {known[key]['type']}")
        elif "enum" in known[key] and value not in known[key]["enum"]:
            errors.append(f"{key} has no such choice")
    return errors


def _ancestors(calls: DataFrame) -> DataFrame:
    """Adds ``depth`` (calls before this one in its chain), ``after`` (latest
    turn of all of them and their results) and ``circular``. Each round doubles
    the stretch of the chain that a call has seen."""
    node = lambda c: F.struct("conv_id", F.col(c).alias("id"))
    rows = saved(calls.select(
        node("call_id").alias("node"), F.when(F.col("parent_id").isNotNull(), node("parent_id")).alias("up"),
        "done", F.lit(0).alias("depth"), F.lit(-1).cast("long").alias("after"),
    ))
    seen = rows.where("up is null").select("node", "depth", "after", F.lit(False).alias("circular"))
    # Only calls that use a result, and calls whose result is used, take part.
    chained = rows.where("up is not null")
    start = chained.join(
        rows.select(F.col("node").alias("up"), F.col("done").alias("before"), F.col("up").alias("next")), "up", "left"
    ).select(
        "node", F.when(F.col("before").isNotNull(), F.col("next")).alias("up"),
        F.col("before").isNotNull().cast("int").alias("depth"), F.coalesce("before", F.lit(-1)).alias("after"),
    )
    links, total = saved(start), chained.count()
    reach = 1
    while reach <= 2 * total and not links.where("up is not null").isEmpty():
        above = links.select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("after").alias("before")
        )
        # A call that isn't in ``links`` uses no result itself: the chain ends there.
        own = rows.select(F.col("node").alias("up"), F.col("done").alias("own"))
        links = saved(
            links.join(above, "up", "left").join(own, "up", "left")
            .select(
                "node", F.col("next").alias("up"),
                (F.col("depth") + F.coalesce("more", F.lit(0)) + F.col("own").isNotNull().cast("int")).alias("depth"),
                F.greatest("after", "before", "own").alias("after"),
            )
        )
        reach *= 2
    return seen.unionByName(links.select("node", "depth", "after", F.col("up").isNotNull().alias("circular")))


def link_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """conv_id, turn, place, status, errors and json of every message."""
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "parent_id", "name", "arguments")
    call, result = F.col("name").isNotNull(), F.col("name").isNull() & (F.col("role") == "tool")
    rows = rows.withColumn("kind", F.when(call, "call").when(result, "result").otherwise("message"))
    key = ["conv_id", "call_id"]
    answers = rows.where("kind = 'result'").groupBy(key).agg(F.max("turn").alias("answered"))
    calls = rows.where("kind = 'call' and call_id is not null").groupBy(key).agg(
        F.min(F.struct("turn", "parent_id")).alias("first")
    ).select(*key, "first.*").join(answers, key, "left").withColumn("done", F.greatest("turn", "answered"))
    calls = saved(calls)
    chain = _ancestors(calls).select("node.conv_id", F.col("node.id").alias("call_id"), "depth", "after", "circular")
    known = calls.select(*key, F.col("turn").alias("called"), "answered").join(chain, key)

    linked = rows.join(known, key, "left")
    owner = F.col("called") == F.col("turn")
    status = (
        F.when(F.col("kind") == "message", "ok")
        .when(F.col("kind") == "result", F.when(F.col("called").isNull(), "orphan").otherwise("ok"))
        .when(F.col("circular"), "circular")
        .when(~owner, "repeated")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("ok")
    )
    tool = (F.col("kind") != "message") & F.col("called").isNotNull()
    late = F.greatest("turn", F.when(tool, F.greatest("called", "after")))
    step = F.when(tool, 2 * F.col("depth") + (F.col("kind") == "result").cast("int")).otherwise(0)
    placed = linked.select(
        "conv_id", "turn", F.array(late.cast("long"), step.cast("long"), F.col("turn").cast("long")).alias("place"),
        status.alias("status"), "kind", "role", "text", "call_id", "name", "arguments",
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f = f.astype(object).where(f.notna(), None)
            status, errors, lines = [], [], []
            for m in f.itertuples():
                wrong: list[str] = []
                message = {"role": m.role, "content": m.text or ""}
                if m.kind == "call":
                    try:
                        arguments = json.loads(m.arguments or "{}")
                        wrong = argument_errors(arguments, schemas.get(m.name))
                    except ValueError:
                        arguments, wrong = m.arguments, ["arguments are not JSON"]
                    function = {"name": m.name, "arguments": canonical(arguments)}
                    message["tool_calls"] = [{"id": m.call_id, "type": "function", "function": function}]
                elif m.kind == "result":
                    message["tool_call_id"] = m.call_id
                status.append("invalid" if wrong and m.status in ("ok", "unanswered") else m.status)
                errors.append(wrong)
                lines.append(canonical(message))
            yield pd.DataFrame({
                "conv_id": f["conv_id"], "turn": f["turn"], "place": f["place"],
                "status": status, "errors": errors, "json": lines,
            })

    return placed.mapInPandas(
        write, "conv_id long, turn long, place array<long>, status string, errors array<string>, json string"
    )
