"""Chat transcripts with tool calls: linking, ordering, checking and canonical JSON.

Messages are rows of ``conv_id, turn, role, text``. An assistant message with calls is a
JSON object ``{"content": ..., "tool_calls": [{"id", "name", "arguments", "after"}]}``, where
``after`` lists calls whose results this one needs. A tool message is
``{"tool_call_id": ..., "content": ...}``. Anything else is a plain message.

Conversations are never gathered into one row: calls meet their results by a join
on conversation and identifier, and the order is a set of sortable columns, so a
conversation may hold any share of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize

#: What Spark calls the JSON types of a schema.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}

#: Tool name -> argument name -> (JSON type, required).
Schemas = dict[str, dict[str, tuple[str, bool]]]


def argument_problems(arguments: Column, name: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments (a variant), or an empty text."""
    found = F.lit("unknown tool")
    keys = F.json_object_keys(F.to_json(arguments))
    for tool, fields in schemas.items():
        checks = []
        for field, (kind, required) in fields.items():
            value = F.try_variant_get(arguments, f"$['{field}']", "variant")
            wrong = F.when(~F.schema_of_variant(value).rlike(f"^{JSON_TYPES[kind]}$"), F.lit(f"{field}: not {kind}"))
            checks.append(F.when(value.isNull(), F.lit(f"{field}: missing") if required else F.lit(None)).otherwise(wrong))
        extra = F.array_sort(F.array_except(keys, F.array(*map(F.lit, fields)) if fields else F.array().cast("array<string>")))
        checks.append(F.when(F.size(extra) > 0, F.concat(F.lit("not in schema: "), F.array_join(extra, ", "))))
        found = F.when(name == tool, F.when(keys.isNull(), F.lit("arguments: not an object")).otherwise(F.concat_ws("; ", *checks))).otherwise(found)
    return found


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of calls that wait for others: 1 + the highest level among those.

    Calls that need nothing, or only unknown identifiers, have level 0 and are not listed. Each round settles the calls
    whose needs are all settled, so there are as many rounds as the longest chain of
    calls; those left over depend on each other in a circle, and have level NULL.
    """
    known = calls.select("conv_id", F.col("call_id").alias("need")).distinct()
    needs = calls.select("conv_id", "call_id", F.explode("after").alias("need")).distinct().join(known, ["conv_id", "need"], "left_semi")
    open_needs = materialize(needs)
    waiting = open_needs.select("conv_id", "call_id").distinct()
    settled = materialize(known.join(waiting.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_anti").withColumn("level", F.lit(0)))
    levels, left = [], open_needs.count()
    while left:
        rated = open_needs.join(settled, ["conv_id", "need"], "left")
        done = rated.groupBy("conv_id", "call_id").agg(F.max("level").alias("level"), F.count_if(F.col("level").isNull()).alias("open")).filter("open = 0")
        new = materialize(done.select("conv_id", F.col("call_id").alias("need"), (F.col("level") + 1).alias("level")))
        levels.append(new)
        open_needs = materialize(open_needs.join(new.select("conv_id", F.col("need").alias("call_id")), ["conv_id", "call_id"], "left_anti"))
        settled = settled.unionByName(new)
        before, left = left, open_needs.count()
        if left == before:
            break
    out = open_needs.select("conv_id", "call_id").distinct().withColumn("level", F.lit(None).cast("int"))
    for new in levels:
        out = out.unionByName(new.select("conv_id", F.col("need").alias("call_id"), "level"))
    return materialize(out)


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per plain message, per call (with its result) and per result without a call.

    Returns ``conv_id, turn, level, position, kind, call_id, result_turn, problem, json``. Sorted by
    the first four, a conversation is in an order in which every call follows the
    calls that it needs within its turn. ``problem`` is NULL for what is in order. The first of several
    calls with one identifier, and the first of several results, are linked; later ones say so, also exact repeats.
    Rows without a ``conv_id`` form one conversation.
    JSON objects have sorted keys and no blanks. NULL texts are empty messages.
    """
    # Wrapped, so that rows without a conversation meet each other in the joins.
    rows = messages.select(F.struct("conv_id").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    structured = F.col("role").isin("assistant", "tool") & F.startswith(F.ltrim("text"), F.lit("{"))
    rows = rows.withColumn("v", F.when(structured, F.try_parse_json("text")))
    given = F.try_variant_get("v", "$.tool_calls", "array<variant>")
    answers = F.try_variant_get("v", "$.tool_call_id", "string")
    rows = rows.withColumn("part", F.when((F.col("role") == "assistant") & given.isNotNull(), "calls").when((F.col("role") == "tool") & answers.isNotNull(), "result").otherwise("message"))

    text = F.when((F.col("part") == "calls"), F.try_variant_get("v", "$.content", "string")).otherwise(F.col("text"))
    plain = rows.filter("part <> 'result'").withColumn("content", text).filter("part = 'message' OR content IS NOT NULL")
    plain = plain.select("conv_id", "turn", F.lit(0).alias("level"), F.lit(-1).alias("position"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"),
                         F.lit(None).cast("long").alias("result_turn"), F.lit(None).cast("string").alias("problem"), F.to_json(F.struct("content", "role")).alias("json"))

    calls = rows.filter("part = 'calls'").select("conv_id", "turn", F.posexplode(given).alias("position", "call")).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "position", F.coalesce(F.try_variant_get("call", "$.id", "string"), F.lit("")).alias("call_id"),
        F.coalesce(F.try_variant_get("call", "$.name", "string"), F.lit("")).alias("name"), F.to_json(F.try_variant_get("call", "$.arguments", "variant")).alias("arguments"),
        F.coalesce(F.try_variant_get("call", "$.after", "array<string>"), F.array().cast("array<string>")).alias("after"))
    results = rows.filter("part = 'result'").select("conv_id", answers.alias("call_id"), F.col("turn").cast("long").alias("result_turn"), F.to_json(F.try_variant_get("v", "$.content", "variant")).alias("result"))
    calls, results = materialize(calls), materialize(results)

    # A popular identifier is reduced to one row on either side before the join.
    first_call = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "position")).alias("first"))
    first_result = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("result_turn", "result")).alias("answer"), F.count(F.lit(1)).alias("answers"))
    same = ["conv_id", "call_id"]
    pairs = materialize(first_call.join(first_result, same, "full"))
    levels = _levels(calls)
    needs = calls.select("conv_id", F.col("call_id").alias("waiting"), F.explode("after").alias("call_id")).distinct()
    unknown = needs.join(first_call, same, "left_anti").select("conv_id", F.col("waiting").alias("call_id"), F.lit(True).alias("lacks")).distinct()
    linked = calls.join(pairs, same).join(levels.withColumn("waits", F.lit(True)), same, "left")
    linked = linked.join(unknown, same, "left")
    own = F.col("first") == F.struct("turn", "position")
    arguments = F.try_parse_json("arguments")
    problem = F.concat_ws("; ", F.when(~own, "identifier already used"), F.when(own & F.col("answer").isNull(), "no result"),
                          F.when(own & (F.col("answers") > 1), "several results"), F.when(F.col("answer.result_turn") < F.col("turn"), "result before call"),
                          F.when(F.col("waits") & F.col("level").isNull(), "circular needs"), F.when(F.col("lacks"), "needs an unknown call"), F.nullif(argument_problems(arguments, F.col("name"), schemas), F.lit("")))
    record = F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", F.when(own, F.try_parse_json("answer.result")).alias("result"))
    linked = linked.select("conv_id", "turn", F.when(F.col("waits"), F.col("level")).otherwise(0).alias("level"), "position", F.lit("call").alias("kind"), "call_id",
                           F.when(own, F.col("answer.result_turn")).alias("result_turn"), F.nullif(problem, F.lit("")).alias("problem"), F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))

    # Results that no call claimed: all of an unknown identifier, and the later ones of a known one.
    copies = results.groupBy(*results.columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    claimed = F.coalesce(F.col("first").isNotNull() & F.struct("result_turn", "result").eqNullSafe(F.col("answer")), F.lit(False))
    extra = copies.join(pairs, same).withColumn("left", F.col("copies") - claimed.cast("int")).filter("left > 0")
    extra = extra.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("left"))))
    orphans = extra.select("conv_id", F.col("result_turn").alias("turn"), F.lit(0).alias("level"), F.lit(0).alias("position"), F.lit("result").alias("kind"), "call_id", "result_turn",
                           F.when(F.col("first").isNull(), "no call").otherwise("call already has a result").alias("problem"),
                           F.to_json(F.struct(F.col("call_id").alias("id"), F.try_parse_json("result").alias("result")), {"ignoreNullFields": "false"}).alias("json"))
    return plain.unionByName(linked).unionByName(orphans).withColumn("conv_id", F.col("conv_id.conv_id"))
