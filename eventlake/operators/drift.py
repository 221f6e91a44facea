"""Where raw events depart from the fixed schema they are read under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.shards import shard_date
from eventlake.schemas import RAW_EVENT
from eventlake.session import prepare

# Follows each line when it is parsed, so that a line must be one whole JSON value.
_END = "\\u0001"
NESTED = ("actor", "repo", "org")


def whole_object(line: Column | str) -> Column:
    """A line as a variant if it is exactly one JSON object, else null."""
    line = F.col(line) if isinstance(line, str) else line
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END}"]')))
    parts = F.try_variant_get(parsed, "$", "array<variant>")
    ended = (F.size(parts) == 2) & (F.try_variant_get(parsed, "$[1]", "string") == "\u0001")
    first = F.try_variant_get(parsed, "$[0]", "variant")
    return F.when(ended & F.schema_of_variant(first).startswith("OBJECT"), first)


def _json_type(value: Column) -> Column:
    """The JSON type of a variant by name; whole 64-bit numbers are told apart as ``whole``."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BIGINT", "whole")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _wanted(schema: T.StructType) -> Column:
    """A map from each known key to the JSON type it is read as."""
    names = {T.StringType: "string", T.LongType: "whole", T.BooleanType: "boolean"}
    return F.create_map(*[F.lit(x) for f in schema.fields for x in (f.name, names.get(type(f.dataType), "object"))])


def _departures(value: Column, parent: str | None, schema: T.StructType) -> Column:
    """The keys of an object that ``schema`` lacks or reads as null for their type."""
    wanted = _wanted(schema)
    keys = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    typed = F.transform(keys, lambda e: F.struct(e["key"].alias("key"), _json_type(e["value"]).alias("found")))
    wrong = F.filter(
        typed,
        lambda e: F.try_element_at(wanted, e["key"]).isNull()
        | ((e["found"] != "null") & (e["found"] != F.try_element_at(wanted, e["key"]))),
    )
    return F.coalesce(
        F.transform(
            wrong,
            lambda e: F.struct(
                F.lit(parent).cast("string").alias("parent"),
                e["key"].alias("key"),
                F.when(F.try_element_at(wanted, e["key"]).isNull(), "unknown").otherwise("wrong_type").alias("problem"),
                F.when(e["found"] == "whole", "number").otherwise(e["found"]).alias("found"),
            ),
        ),
        F.array(),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per load date, the keys of raw events that the fixed schema does not know, and known keys whose
    values it reads as null for their type, with the lines that show them.

    Only lines that are one JSON object count, with or without a valid event
    time.  ``parent`` is null for keys of the event itself.
    """
    prepare(lines.sparkSession)
    parsed = lines.select(shard_date("shard").alias("load_date"), whole_object("line").alias("v"))
    found = F.concat(
        _departures(F.col("v"), None, RAW_EVENT),
        *[_departures(F.try_variant_get("v", f"$.{name}", "variant"), name, RAW_EVENT[name].dataType) for name in NESTED],
    )
    return (
        parsed.select("load_date", F.explode(found).alias("d"))
        .groupBy("load_date", "d.parent", "d.key", "d.problem", "d.found")
        .agg(F.count("*").alias("lines"))
    )
