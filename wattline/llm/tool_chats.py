"""Formatting chats that use tools: linking calls to results, ordering, checking and serialising them.

Calls and results meet in a hash join on conversation, call identifier and turn,
since many chats start again at the same identifier in every turn: what names an
identifier means the latest call of that name.  A call may use the result of
another by naming it as an argument value
(``"$<call_id>"``); calls are put in topological order, so that each follows
those it uses.  Arguments are checked against the tool's parameters, and every
call becomes one line of canonical JSON: keys sorted, no spaces.

All steps are DataFrame operations keyed by call, not by conversation, so one
very long conversation is spread over the cluster like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import materialize

NAME = ["chat", "call_id"]   # what an identifier is unique in, but for repetition
UNPLACED = 2**62             # turn of rows that have none: after all others


def canonical_json(text: Column) -> Column:
    """The same JSON value with sorted keys and without spaces; null if it is not JSON."""
    return F.to_json(F.try_parse_json(text))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a JSON object of arguments, in alphabetical order.

    ``parameters`` is an array of (name, type, required); types are string,
    integer, number, boolean, array and object.
    """
    given = F.from_json(arguments, "map<string,variant>")
    patterns = {"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$",
                "boolean": "^BOOLEAN$", "array": "^ARRAY.*", "object": "^OBJECT.*"}

    def fits(p: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(given, p["name"]))
        result = F.lit(True)
        for name, pattern in patterns.items():
            result = F.when(p["type"] == name, kind.rlike(pattern)).otherwise(result)
        return F.coalesce(result, F.lit(False))

    def present(p: Column) -> Column:
        return F.array_contains(F.map_keys(given), p["name"])

    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~present(p)), lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(F.filter(parameters, lambda p: present(p) & ~fits(p)), lambda p: F.concat(F.lit("wrong type "), p["name"]))
    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda k: F.concat(F.lit("unknown "), k))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(F.coalesce(~arguments.rlike(r"^\s*\{"), F.lit(True)) | F.try_parse_json(arguments).isNull(), F.array(F.lit("not an object")))
            .otherwise(F.array_sort(F.concat(missing, wrong, unknown))))


def latest_calls(lookups: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``called``: the turn of the latest call of that name up to the row's own turn ``at``; null if there is none."""
    turns = calls.select(*NAME, "at", F.col("at").alias("called")).distinct()
    events = turns.unionByName(lookups.withColumn("called", F.lit(None).cast("long")).withColumn("lookup", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*NAME).orderBy("at", F.col("lookup").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("called", F.last("called", ignorenulls=True).over(so_far)).where("lookup").drop("lookup")


def order_calls(calls: DataFrame) -> DataFrame:
    """``call`` and ``step``: 0 for calls that use no other, else one more than the latest they use.

    ``calls`` has chat, call_id, at (turn), call (a key) and arguments.  One
    pass per step; calls that use each other in a circle get no step.
    """
    names = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1))))
    named = latest_calls(calls.select("chat", names.alias("call_id"), "at", F.col("call").alias("user")), calls.where("call_id IS NOT NULL"))
    first = calls.where("call_id IS NOT NULL").groupBy(*NAME).agg(F.min("at").alias("first"))
    named = named.join(first, NAME).select("chat", "call_id", F.coalesce("called", "first").alias("at"), "user")
    edges = materialize(named.join(calls.select(*NAME, "at", F.col("call").alias("used")), [*NAME, "at"])
                        .select(F.col("user").alias("call"), "used"))
    done = materialize(calls.select("call").join(edges, "call", "left_anti").withColumn("step", F.lit(0)))
    step, waiting = 0, edges.select("call").distinct().count()
    while waiting:
        ready = (edges.join(done.select(F.col("call").alias("used"), "step"), "used", "left").join(done.select("call"), "call", "left_anti")
                 .groupBy("call").agg(F.count(F.lit(1)).alias("n"), F.count("step").alias("ready")).where("n = ready"))
        step += 1
        now = materialize(ready.select("call", F.lit(step).alias("step")))
        found = now.count()
        if not found:
            break
        done, waiting = done.union(now), waiting - found
    return done


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call or unclaimed result, with its place, faults and JSON line.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text).
    ``results``: conv_id, turn, call_id, content.  ``tools``: tool and
    parameters, an array of (name, type, required).  Returns conv_id, turn,
    step, call_id, tool, status, errors and line.  Status is ``ok``,
    ``invalid`` (see errors), ``no result``, ``no call`` or ``circular``.

    Sorting a conversation by turn, step and call_id gives an order in which
    every call follows those it uses.  Rows that are equal in every column
    count once.  A result answers the latest call of its id up to its own turn;
    if that turn has several of them, they are answered in order, and results
    left over join the last, whose smallest text stands.  A name in an argument
    means the latest call up to that turn, else the first later one.  Calls
    without an id can't be answered, results without one have no call; both are
    returned.  A null conversation is one of its own, a null turn comes last,
    null arguments are not an object, and empty tables give no rows.
    """
    chat = F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("chat")
    at = F.coalesce(F.col("turn").cast("long"), F.lit(UNPLACED)).alias("at")
    same = Window.partitionBy(*NAME, "at")
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments").distinct().select("*", chat, at)
    calls = calls.withColumn("place", F.row_number().over(same.orderBy("tool", "arguments"))).withColumn("of", F.count(F.lit(1)).over(same))
    calls = materialize(calls.withColumn("call", F.struct(*NAME, "at", "place")))
    results = materialize(latest_calls(results.select("conv_id", "turn", "call_id", F.coalesce("content", F.lit("")).alias("content")).distinct()
                                       .select("*", chat, at), calls.where("call_id IS NOT NULL")))
    answers = results.where("called IS NOT NULL").withColumn(
        "order", F.row_number().over(Window.partitionBy(*NAME, "called").orderBy("at", "content")))
    sizes = calls.select(*NAME, F.col("at").alias("called"), "of").distinct()
    answers = answers.join(sizes, [*NAME, "called"]).groupBy(
        F.struct(*NAME, F.col("called").alias("at"), F.least("order", "of").cast("int").alias("place")).alias("call")).agg(F.min("content").alias("content"))
    tools = tools.groupBy("tool").agg(F.min("parameters").alias("parameters"))
    answered = calls.join(tools, "tool", "left").join(order_calls(calls), "call", "left").join(answers, "call", "left").select(
        "conv_id", "turn", "step", "call_id", "tool", "arguments", "parameters", "content", F.lit(True).alias("called"))
    unclaimed = results.where("called IS NULL").select("conv_id", "turn", "call_id", "content")
    rows = answered.unionByName(unclaimed, allowMissingColumns=True)
    rows = rows.withColumn("errors", F.when(F.col("called"), argument_errors(F.col("arguments"), F.col("parameters")))
                           .otherwise(F.array().cast("array<string>")))
    status = (F.when(F.col("called").isNull(), "no call").when(F.col("step").isNull(), "circular")
              .when(F.size("errors") > 0, "invalid").when(F.col("content").isNull(), "no result").otherwise("ok"))
    arguments = F.coalesce(canonical_json(F.col("arguments")), F.lit("null"))
    line = F.concat(F.lit('{"arguments":'), arguments, F.lit(","), F.substring(canonical_json(F.to_json(F.struct(
        F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")))), 2, 2**31 - 1))
    return rows.select("conv_id", "turn", "step", "call_id", "tool", status.alias("status"), "errors", line.alias("line"))
