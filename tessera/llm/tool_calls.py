"""Link the tool calls of conversations with their results and write them as canonical JSON.

All steps are DataFrame expressions: calls and results meet in a hash join on
the call's identifier, calls that use the results of others are ordered by
rounds of joins that halve what is left of each chain, and arguments are parsed, checked and written as variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import staged

#: Types of JSON Schema and how the types of parsed values start.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DECIMAL|DOUBLE|FLOAT)", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def call_steps(calls: DataFrame) -> DataFrame:
    """`(call_id, step)`: each call comes a step after the last of the calls it `needs`; 0 if it needs none.

    Needs that name no call are ignored here.  Calls that wait for each other
    in a circle, or for such calls, have no row.  A call that waits for one
    other takes over what that one waits for, so a chain of a thousand calls
    is ordered in ten rounds.
    """
    need = lambda name, weight: F.struct(name.alias("need"), weight.cast("long").alias("weight"))
    state = staged(
        calls.where("call_id IS NOT NULL")
        .select("call_id", F.explode_outer("needs").alias("need"))
        .groupBy("call_id")
        .agg(F.collect_set("need").alias("needs"))
        .select(
            "call_id",
            F.lit(0).cast("long").alias("step"),
            F.transform("needs", lambda n: need(n, F.lit(1))).alias("open"),
            F.lit(True).alias("moved"),
        ),
        "tool_calls",
    )
    endless = state.count()  # no chain has as many links as there are calls
    while state.agg(F.bool_or("moved") & F.bool_or(F.size("open") > 0)).first()[0]:
        state = staged(shortened(state, endless), "tool_calls")
    return state.where((F.size("open") == 0) & (F.col("step") < endless)).select("call_id", F.col("step").cast("int"))


def shortened(state: DataFrame, endless: int) -> DataFrame:
    """One round: each open need gives way to the only need of the call it names, or closes if that has none.

    `step` is the largest known so far, and `weight` how many steps after its
    need a call comes.  Circles come to a `step` of `endless`.
    """
    ahead = state.select(F.col("call_id").alias("need"), F.col("step").alias("reached"), F.col("open").alias("beyond"))
    links = state.where(F.size("open") > 0).select("call_id", "step", F.inline("open")).join(ahead, "need", "left")
    circle = (F.col("need") == F.col("call_id")) | (F.col("weight") >= endless)
    waits = F.when(circle | F.col("beyond").isNull(), 0).otherwise(F.size("beyond"))
    only = F.get("beyond", F.lit(0))
    reached = F.when(circle, F.lit(endless)).when(
        F.col("beyond").isNotNull() & (waits <= 1), F.least(F.col("reached") + F.col("weight"), F.lit(endless))
    )
    following = F.when(waits == 1, F.struct(only["need"].alias("need"), (only["weight"] + F.col("weight")).alias("weight"))).when(
        waits > 1, F.struct("need", "weight")
    )
    longest = lambda needs: F.filter(  # of each need; they are sorted
        needs, lambda x, i: F.coalesce(F.get(needs, i + 1)["need"] != x["need"], F.lit(True))
    )
    found = (
        links.select("call_id", F.greatest("step", reached).alias("step"), following.alias("open"), (waits <= 1).alias("moved"))
        .groupBy("call_id")
        .agg(F.max("step").alias("step"), F.sort_array(F.collect_set("open")).alias("open"), F.bool_or("moved").alias("moved"))
    )
    done = state.where(F.size("open") == 0).withColumn("moved", F.lit(False))
    return done.unionByName(found.withColumn("open", longest(F.col("open"))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: its columns but `arguments` and `needs`, with `step`, `problems` and `record`.

    `calls` has `call_id, name, arguments` (JSON text) and `needs` (ids of
    calls whose results it uses), `results` has `call_id, output`, and
    `schemas` has one row `(name, parameter, type, required)` per parameter.

    `step` orders the calls so that each follows those it needs.  `record` is
    the call with its result as JSON without blanks and with sorted keys at
    every level.  `problems` lists, sorted, what is wrong: `arguments` (not a
    JSON object), `missing:p`, `type:p`, `unknown:p` for a parameter `p`,
    `needs` (a circle), `result` (none came), `tool` (no schema); such calls
    stay in the result.  Of several results for one call the smallest text
    counts.  Calls without an id link with nothing; repeated calls stay
    repeated.
    """
    first = results.where("call_id IS NOT NULL").groupBy("call_id").agg(F.min("output").alias("output"), F.lit(True).alias("answered"))
    parameter = F.struct("parameter", "type", "required")
    tools = schemas.groupBy("name").agg(F.sort_array(F.collect_list(parameter)).alias("parameters"))  # one tool's parameters
    joined = (
        calls.withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.expr("try_cast(parsed AS map<string, variant>)"))
        .join(first, "call_id", "left")
        .join(tools, "name", "left")
        .join(call_steps(calls), "call_id", "left")
    )
    kind = lambda v: F.schema_of_variant(v)
    allowed = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    given, parameters = F.col("given"), F.col("parameters")
    missing = F.transform(
        F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["parameter"])),
        lambda p: F.concat(F.lit("missing:"), p["parameter"]),
    )
    wrong = F.transform(
        F.filter(
            parameters,
            lambda p: F.map_contains_key(given, p["parameter"])
            & ~F.regexp_like(kind(F.element_at(given, p["parameter"])), F.concat(F.lit("^"), F.element_at(allowed, p["type"]))),
        ),
        lambda p: F.concat(F.lit("type:"), p["parameter"]),
    )
    names = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda k: F.concat(F.lit("unknown:"), k))
    none = F.array().cast("array<string>")
    flag = lambda bad, word: F.when(bad, F.array(F.lit(word))).otherwise(none)
    problems = F.concat(
        flag(given.isNull(), "arguments"),
        flag(F.col("step").isNull() & F.col("call_id").isNotNull(), "needs"),
        flag(F.col("answered").isNull(), "result"),
        flag(parameters.isNull(), "tool"),
        *[F.coalesce(x, none) for x in (missing, wrong, unknown)],
    )
    record = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("output").alias("result"))
    )
    kept = [c for c in calls.columns if c not in ("arguments", "needs", "step", "problems", "record")]
    return joined.select(*kept, "step", F.array_sort(problems).alias("problems"), record.alias("record"))
