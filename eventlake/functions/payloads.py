"""Values inside the JSON texts of an event's payload, only where they have the type asked for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(text: Column | str) -> Column:
    """A JSON text as a variant; null for text that is not JSON."""
    return F.try_parse_json(text)


def _typed(value: Column, path: str, found: str, wanted: str) -> Column:
    inner = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(inner) == found, F.try_variant_get(inner, "$", wanted))


def text_at(value: Column, path: str) -> Column:
    """The string at ``path``; null for values of other types."""
    return _typed(value, path, "STRING", "string")


def whole_number_at(value: Column, path: str) -> Column:
    """The 64-bit whole number at ``path``; null for other values, quoted numbers included."""
    return _typed(value, path, "BIGINT", "long")


def is_true_at(value: Column, path: str) -> Column:
    """Whether the value at ``path`` is the JSON value true."""
    return F.coalesce(_typed(value, path, "BOOLEAN", "boolean"), F.lit(False))


def list_of(value: Column) -> Column:
    """The elements of a JSON list; null for other values."""
    return F.try_variant_get(value, "$", "array<variant>")
