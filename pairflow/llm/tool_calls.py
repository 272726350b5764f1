"""Tool calls in chats linked to their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairflow.llm.columns import bind
from pairflow.session import fresh_path

#: JSON Schema types and what Spark calls them in a variant's schema.
NUMBER = r"^(?:BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
TYPES = {"string": "^STRING$", "number": NUMBER, "boolean": "^BOOLEAN$", "array": "^ARRAY<", "object": "^OBJECT<", "null": "^VOID$"}
#: Rules of JSON Schema that are checked, and those that only describe.
RULES = {"type", "enum", "const", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength", "pattern",
         "minItems", "maxItems", "items", "properties", "required", "additionalProperties"}
REMARKS = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "format", "deprecated"}
#: Calls and links of a conversation that one expression orders; longer ones are ordered by joins.
CHAT = 2_000


def chains(waits: DataFrame) -> DataFrame:
    """``conv_id, call_id, earlier, steps``: where each chain of calls with one predecessor begins.

    ``waits`` has one row per call.  Every round doubles the steps that a call looks back, so
    a chain of n calls takes log2(n) rounds.  A call in or after a cycle ends at a call of
    ``waits``; every other one ends outside.
    """
    back = waits.withColumn("steps", F.lit(1).cast("long")).checkpoint()
    reach, calls = 1, back.count()
    while reach <= calls:
        further = back.select("conv_id", F.col("call_id").alias("earlier"), F.col("earlier").alias("next"), F.col("steps").alias("more"))
        moved = back.join(further, ["conv_id", "earlier"], "left").select(
            "conv_id", "call_id", F.coalesce("next", "earlier").alias("earlier"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("more").isNotNull().alias("moved")).checkpoint()
        back, reach = moved.drop("moved"), 2 * reach
        if not moved.where("moved").take(1):
            break
    return back


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 without earlier calls, else one more than the highest of them.

    Chains of calls are followed first.  What remains are calls that build on several others:
    each round places those whose predecessors are all placed.  All is done by joins on the
    identifiers, so a large conversation is spread like any other.  Calls in a cycle or after
    an unknown call get no level and are left out.
    """
    key = ["conv_id", "call_id"]
    spark = calls.sparkSession
    waits = calls.select(*key, F.explode("after").alias("earlier")).distinct().checkpoint()
    several = waits.groupBy(*key).count().where("count > 1").select(*key)
    chained = chains(waits.join(several, key, "left_anti"))
    begins = chained.select("conv_id", F.col("call_id").alias("earlier"), F.col("earlier").alias("begin"), "steps")
    open_ = waits.join(several, key, "left_semi").join(begins, ["conv_id", "earlier"], "left").select(
        *key, F.coalesce("begin", "earlier").alias("earlier"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps"), F.lit(None).cast("long").alias("level")).checkpoint()
    last = calls.select(*key).distinct().join(waits, key, "left_anti").withColumn("level", F.lit(0).cast("long")).checkpoint()
    path = fresh_path(spark, "call-levels")  # a table, so that plans don't grow with the rounds
    last.write.parquet(path)
    while open_.take(1) and last.take(1):
        done = last.select("conv_id", F.col("call_id").alias("earlier"), F.col("level").alias("below"))
        reached = open_.join(done, ["conv_id", "earlier"], "left").select(
            *key, "earlier", "steps", F.coalesce("level", F.col("below") + F.col("steps")).alias("level")).checkpoint()
        last = (reached.groupBy(*key).agg(F.max("level").alias("level"), F.count_if(F.col("level").isNull()).alias("missing"))
                .where("missing = 0").drop("missing").checkpoint())
        last.write.mode("append").parquet(path)
        open_ = reached.join(last, key, "left_anti").checkpoint()
    placed = spark.read.schema(last.schema).parquet(path)
    on = placed.select("conv_id", F.col("call_id").alias("earlier"), "level")
    return placed.union(chained.join(on, ["conv_id", "earlier"]).select(*key, F.col("level") + F.col("steps")))


def chat_levels(calls: DataFrame, most: int = CHAT) -> DataFrame:
    """The result of ``levels`` for calls that also have a ``turn``, in a fixed number of jobs for most.

    Where calls build on earlier turns only, the order of turns is an order to place them in,
    and one expression goes through a conversation's identifiers.  Conversations of more than
    ``most`` calls and links, or with a call that builds on a later one, are left to ``levels``.
    """
    links = F.coalesce(F.array_distinct("after"), F.array().cast("array<string>"))
    calls = calls.select("conv_id", "turn", "call_id", links.alias("after"))
    long = calls.groupBy("conv_id").agg(F.sum(1 + F.size("after")).alias("n")).where(F.col("n") > most).select("conv_id").checkpoint()
    chats = calls.join(long, "conv_id", "left_anti").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "call_id", "after"))).alias("calls"))
    places = F.transform("calls.after", lambda after: F.transform(after, lambda x: F.coalesce(F.array_position("ids", x), F.lit(0))))
    chats = chats.select("conv_id", "calls", F.col("calls.call_id").alias("ids")).select("conv_id", "ids", places.alias("places"))

    def add(done: Column, places: Column) -> Column:  # -1: no level
        below = F.transform(places, lambda at: F.when(at == 0, -1).otherwise(F.get(done, (at - 1).cast("int"))).cast("long"))
        level = bind(below, lambda b: F.when(F.array_min(b) < 0, -1).otherwise(F.coalesce(F.array_max(b) + 1, F.lit(0))).cast("long"))
        return F.concat(done, F.array(level))

    onward = F.exists(F.transform("places", lambda x, i: F.coalesce(F.array_max(x), F.lit(0)) > i), lambda x: x)
    placed = F.when(~onward, F.aggregate("places", F.array().cast("array<bigint>"), add))
    chats = chats.select("conv_id", "ids", placed.alias("levels")).checkpoint()
    found = chats.where("levels is not null").select("conv_id", F.explode(F.arrays_zip("ids", "levels")).alias("c"))
    found = found.select("conv_id", F.col("c.ids").alias("call_id"), F.col("c.levels").alias("level")).where("level >= 0")
    rest = calls.join(chats.where("levels is null").select("conv_id").union(long), "conv_id", "left_semi")
    return found.union(levels(rest)) if rest.take(1) else found


def number_text(text: Column) -> Column:
    """The one text of a number: plain up to 38 digits on either side of the point, else with an exponent."""
    part = lambda i: F.regexp_extract(text, r"^-?([0-9]+)(?:\.([0-9]+))?(?:E\+?(-?[0-9]+))?$", i)
    every = F.concat(part(1), part(2))
    point = F.length(part(1)) + F.coalesce(part(3).try_cast("int"), F.lit(0)) - F.length(every) + F.length(F.regexp_replace(every, "^0+", ""))

    def written(n: Column) -> Column:
        digits, point = n["digits"], n["point"]
        size = F.length(digits)
        rest = F.substring(digits, F.lit(2), size)
        return (F.when(digits == "", "0")
                .when((point > 38) | (size - point > 38), F.concat(F.left(digits, F.lit(1)), F.when(size > 1, F.concat(F.lit("."), rest)).otherwise(""), F.lit("e"), (point - 1).cast("string")))
                .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size)))
                .when(point > 0, F.concat(F.left(digits, point), F.lit("."), F.substring(digits, point + 1, size)))
                .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)))

    body = bind(F.struct(F.regexp_replace(every, "^0+|0+$", "").alias("digits"), point.alias("point")), written)
    return F.when(text.startswith("-") & (body != "0"), F.concat(F.lit("-"), body)).otherwise(body)


def canonical_json(value: Column) -> Column:
    """A variant as JSON with sorted keys and no spaces, in which equal numbers have equal texts.

    Numbers with an exponent or of more than 38 digits are double-precision values.
    """
    def with_numbers(text: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++|-'), F.lit(0))
        rewritten = F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^-?[0-9]"), number_text(p)).otherwise(p)), "")
        return F.when(text.rlike(r"[0-9](?:\.0|E)"), rewritten).otherwise(text)

    return bind(F.to_json(value), with_numbers)


def violations(value: Column, schema: Mapping, where: Column | None = None) -> Column:
    """What is wrong with a variant by a JSON Schema, as a list of texts that start with the place.

    Properties that an object's schema doesn't name are faults, unless it has
    ``additionalProperties``.  A schema with a rule that isn't in ``RULES`` is refused.
    """
    if unknown := set(schema) - RULES - REMARKS:
        raise ValueError(f"unsupported schema rule: {', '.join(sorted(unknown))}")
    none = F.array().cast("array<string>")
    here = F.lit("arguments") if where is None else where
    inside = lambda key: key if where is None else F.concat(where, F.lit("."), key)
    kind = F.schema_of_variant(value)
    number = F.when(kind.rlike(NUMBER), F.try_variant_get(value, "$", "double"))
    string = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    items = F.when(kind.rlike(TYPES["array"]), F.try_variant_get(value, "$", "array<variant>"))
    whole = kind.rlike("^BIGINT$") | F.when(kind.startswith("DECIMAL"), ~F.to_json(value).contains(".")).otherwise(F.coalesce(number % 1 == 0, F.lit(False)))
    found = []

    def rule(name: str, wrong, text: str) -> None:
        if name in schema:
            found.append(F.when(wrong(schema[name]), F.array(F.concat(here, F.lit(f" {text.format(schema[name])}")))).otherwise(none))

    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        fits = F.lit(False)
        for t in types:
            fits = fits | (whole if t == "integer" else kind.rlike(TYPES[t]))
        rule("type", lambda _: ~fits, f"is not {' or '.join(types)}")
    among = lambda values: ~canonical_json(value).isin([canonical_json(F.parse_json(F.lit(json.dumps(x)))) for x in values])
    rule("enum", among, "is not an allowed value")
    rule("const", lambda x: among([x]), "is not the allowed value")
    rule("minimum", lambda x: number < x, "is below {}")
    rule("maximum", lambda x: number > x, "is above {}")
    rule("exclusiveMinimum", lambda x: number <= x, "is not above {}")
    rule("exclusiveMaximum", lambda x: number >= x, "is not below {}")
    rule("minLength", lambda x: F.length(string) < x, "is shorter than {}")
    rule("maxLength", lambda x: F.length(string) > x, "is longer than {}")
    rule("pattern", lambda x: ~string.rlike(x), "doesn't match {}")
    rule("minItems", lambda x: F.size(items) < x, "has fewer items than {}")
    rule("maxItems", lambda x: F.size(items) > x, "has more items than {}")
    if "items" in schema:
        each = F.transform(items, lambda x, i: violations(x, schema["items"], F.concat(here, F.lit("["), i.cast("string"), F.lit("]"))))
        found.append(F.coalesce(F.flatten(each), none))
    named, required = schema.get("properties", {}), schema.get("required", ())
    if {"properties", "required", "additionalProperties"} & set(schema):
        def of_property(fields: Column, key: str) -> Column:
            place = inside(F.lit(key))
            missing = F.array(F.concat(F.lit("missing "), place)) if key in required else none
            return bind(F.try_element_at(fields, F.lit(key)), lambda x: F.when(x.isNull(), missing).otherwise(violations(x, named.get(key, {}), place)))

        def of_object(fields: Column) -> Column:
            faults = [of_property(fields, key) for key in dict.fromkeys([*named, *required])]
            more, known = schema.get("additionalProperties", False), F.array(*map(F.lit, named)).cast("array<string>")
            extra = F.array_sort(F.array_except(F.map_keys(fields), known))
            if isinstance(more, Mapping):
                faults.append(F.flatten(F.transform(extra, lambda k: violations(F.try_element_at(fields, k), more, inside(k)))))
            elif not more:
                faults.append(F.transform(extra, lambda k: F.concat(F.lit("unknown "), inside(k))))
            return F.concat(none, *faults)

        fields = F.when(kind.rlike(TYPES["object"]), F.try_variant_get(value, "$", "map<string,variant>"))
        found.append(F.when(fields.isNull(), none).otherwise(bind(fields, of_object)))
    return F.concat(none, *found)


def faults(name: Column, arguments: Column, tools: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's parsed arguments by its tool's JSON Schema, as a list of texts."""
    checked = lambda schema: violations(arguments, {"properties": {}} | dict(schema))
    by_tool = F.coalesce(*[F.when(name == tool, checked(schema)) for tool, schema in tools.items()], F.array(F.lit("unknown tool")))
    return F.when(arguments.isNull() | ~F.schema_of_variant(arguments).startswith("OBJECT"), F.array(F.lit("arguments are not an object"))).otherwise(by_tool)


def linked_calls(calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One row per call: its place in the order of calls, its faults and the pair as canonical JSON.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text) and ``after``, the
    ids of calls it builds on; ``results`` has ``conv_id, turn, call_id, content``.  ``tools``
    maps a tool's name to its JSON Schema.  Of repeated calls or results the first turn
    counts (of equal turns, the least text); rows without an id are skipped.  A call without
    a result has a null ``content`` in its JSON, one in a cycle a null ``level``.  Canonical JSON has sorted keys,
    no spaces and one text for equal numbers.
    """
    key = ["conv_id", "call_id"]
    first = lambda rows, *columns: rows.where("call_id is not null and conv_id is not null").groupBy(*key).agg(F.min(F.struct("turn", *columns)).alias("r"))
    made = first(calls, "name", "arguments", "after").select(*key, "r.*").checkpoint()
    answers = first(results, "content").select(*key, F.col("r.content").alias("content"))
    parsed = F.try_parse_json("arguments")
    joined = made.join(answers, key, "left").join(chat_levels(made), key, "left")
    body = F.concat(F.lit('{"arguments":'), F.coalesce(canonical_json(parsed), F.lit("null")), F.lit(","),
                    F.substring(F.to_json(F.struct("call_id", "content", "name"), {"ignoreNullFields": "false"}), 2, 1 << 30))
    return joined.select("conv_id", "level", "turn", "call_id", faults(F.col("name"), parsed, tools).alias("faults"), body.alias("message"))
