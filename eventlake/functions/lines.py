"""Parsing raw archive lines under the fixed event schema.

One JSON parse per line decides everything: the line is wrapped as
``[line,SENTINEL]`` and read as an array of events, where the sentinel is an
object whose ``created_at`` is the control character U+0001.  The line is
exactly one JSON object when the array holds two elements, the first is an
object and the second is the sentinel.  Truncated text, a bare value, two
objects or trailing garbage make the wrapped text invalid, change the number
of elements (a stray ']' closes the array early, so the sentinel is never
reached), or leave a first element that is not an object.  So a single ``from_json`` both types the fields and tells malformed
lines apart.  Fields of the wrong JSON type read as null on their own,
without voiding the event.

A job may parse only the fields it uses: the JSON reader then skips the
others (above all the payload, most of a line's text) without building them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.calendar import parse_instant
from eventlake.schemas import PAYLOAD, RAW_EVENT

# Appended after each line; no event time can equal its U+0001 text.
_SENTINEL = ',{"created_at":"\\u0001"}]'
_SENTINEL_TIME = "\u0001"

# Only standard JSON counts: no text in single quotes, no NaN or Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REJECT_MALFORMED = "malformed"
REJECT_BAD_TIME = "bad_time"

EVENT_FIELD_NAMES = tuple(f.name for f in RAW_EVENT.fields)


def _loose(dtype: T.DataType) -> T.DataType:
    # Text fields are read as variants so that a value of another JSON type
    # (a number, a boolean, an object) can be told apart and read as null.
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in dtype.fields])
    return dtype


def _wrapped_type(fields) -> T.ArrayType:
    wanted = set(fields or EVENT_FIELD_NAMES) | {"created_at"}
    parsed = []
    for f in RAW_EVENT.fields:
        if f.name not in wanted:
            continue
        # created_at stays text: any non-text value fails the instant check;
        # the payload maps every value to its text on purpose.
        keep = f.name in ("created_at", "payload")
        parsed.append(f if keep else T.StructField(f.name, _loose(f.dataType)))
    return T.ArrayType(T.StructType(parsed))


def _text_only(v: Column) -> Column:
    """A variant's string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _strict(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return _text_only(value)
    if isinstance(dtype, T.StructType):
        inner = [_strict(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*inner))
    return value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    return _col(line).rlike(r"(?U)^\s*$")


def parse_wrapped(line: Column | str, fields=None) -> Column:
    """The single JSON parse of a line: an array whose first element is the
    event when the line is exactly one object (see ``reject_of``).  Only
    ``fields`` (default: all event fields) and ``created_at`` are read."""
    return F.from_json(F.concat(F.lit("["), _col(line), F.lit(_SENTINEL)), _wrapped_type(fields), _STRICT_JSON)


def reject_of(wrapped: Column | str, created_at: Column | str) -> Column:
    """'malformed', 'bad_time' or null, from a parsed line and its parsed time."""
    w = _col(wrapped)
    one_object = F.coalesce(
        w.isNotNull()
        & (F.size(w) == 2)
        & w.getItem(0).isNotNull()
        & (w.getItem(1).getField("created_at") == F.lit(_SENTINEL_TIME)),
        F.lit(False),
    )
    return F.when(~one_object, F.lit(REJECT_MALFORMED)).when(_col(created_at).isNull(), F.lit(REJECT_BAD_TIME))


# An escaped backslash, or a surrogate pair written as two \\u escapes.
_ESCAPES = r"\\\\|\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"


def restore_surrogates(text: Column | str) -> Column:
    """Write characters outside the Basic Multilingual Plane (emoji) as
    themselves in JSON text where Spark's JSON writer escaped them as
    surrogate pairs, so nested payload text keeps its characters.

    Escaped backslashes are matched as tokens too, so a literal backslash
    followed by 'uD83D' in the original text is left alone.  Only text that
    starts like a JSON object or array is touched: a plain string value was
    never written by the JSON writer.
    """
    t = _col(text)
    pieces = F.split(t, _ESCAPES, -1)
    tokens = F.regexp_extract_all(t, F.lit(_ESCAPES), 0)
    decoded = F.transform(
        tokens,
        lambda tok: F.when(tok.startswith("\\\\"), tok).otherwise(
            F.from_json(F.concat(F.lit('["'), tok, F.lit('"]')), "array<string>").getItem(0)
        ),
    )
    joined = F.array_join(F.zip_with(pieces, F.concat(decoded, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    nested = t.startswith("{") | t.startswith("[")
    return F.when(nested & t.contains("\\u") & t.rlike(_ESCAPES), joined).otherwise(t)


# The JSON reader writes numbers anew.  Only those with a fraction or an exponent, and a negative
# zero, can come out as another text than the one given.
_REWRITTEN_NUMBER = r"[:,\[]\s*(?:-?[0-9]+[.eE]|-0)"
# The next number outside strings, and all text since the last one.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![-+.0-9eE]))"
)
_NUMBER_MARK = "\uE000\uE001"


def _exact_numbers(parsed: Column, json: Column, parse: Callable[[Column], Column]) -> Column:
    """The text map ``parsed`` from ``json``, its numbers with the text they have there.

    Where a number could have changed, ``parse`` reads the text again with all
    numbers as marked strings, and the marks are removed afterwards.
    """
    marked = parse(F.regexp_replace(json, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"'))
    unmarked = F.transform_values(
        marked, lambda _k, v: F.regexp_replace(v, f'"{_NUMBER_MARK}([^"]*)"|^{_NUMBER_MARK}', "$1")
    )
    return F.when(json.rlike(_REWRITTEN_NUMBER) & ~json.contains(_NUMBER_MARK), unmarked).otherwise(parsed)


def payload_map(text: Column | str) -> Column:
    """A JSON object as a map of text: strings as they are, numbers and
    booleans as their JSON text, nested values as compact JSON, null as null."""

    def parse(json: Column) -> Column:
        return F.from_json(json, PAYLOAD, _STRICT_JSON)

    parsed = _exact_numbers(parse(_col(text)), _col(text), parse)
    return F.transform_values(parsed, lambda _k, v: restore_surrogates(v))


def event_of(wrapped: Column | str, created_at: Column | str, fields=None, line: Column | str = "line") -> Column:
    """The typed event struct of a parsed ``line``, ``created_at`` as a timestamp,
    holding ``fields`` (default: all event fields) in the schema's order."""

    def payload_again(json: Column) -> Column:
        return F.from_json(json, T.StructType([T.StructField("payload", PAYLOAD)]), _STRICT_JSON)["payload"]

    first = _col(wrapped).getItem(0)
    wanted = set(fields or EVENT_FIELD_NAMES) | {"created_at"}
    parts = []
    for f in RAW_EVENT.fields:
        if f.name not in wanted:
            continue
        if f.name == "created_at":
            parts.append(_col(created_at).alias(f.name))
        elif f.name == "payload":
            payload = _exact_numbers(first.getField(f.name), _col(line), payload_again)
            parts.append(F.transform_values(payload, lambda _k, v: restore_surrogates(v)).alias(f.name))
        else:
            parts.append(_strict(first.getField(f.name), f.dataType).alias(f.name))
    return F.struct(*parts)


def created_of(wrapped: Column | str) -> Column:
    """The parsed event time of a parsed line; null when missing or invalid."""
    return parse_instant(_col(wrapped).getItem(0).getField("created_at"))
