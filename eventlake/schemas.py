"""Schemas of the archive events and of the two output tables.

The event schema is fixed on read: schema inference over a month of events
produces a very deep, type-dependent ``payload`` struct, so the payload is read
as a string map instead.  Ids are 64-bit because user and repo ids have grown
past the 32-bit range, where a 32-bit field silently reads as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTOR = T.StructType(
    [
        T.StructField("avatar_url", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

REPO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

ORG = T.StructType(
    [
        T.StructField("avatar_url", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

PAYLOAD = T.MapType(T.StringType(), T.StringType())

# Typed event, in the column order used by every typed output.
EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("actor", ACTOR),
        T.StructField("repo", REPO),
        T.StructField("org", ORG),
        T.StructField("payload", PAYLOAD),
        T.StructField("public", T.BooleanType()),
    ]
)

# The same fields as they are pulled out of a JSON line: created_at stays text
# so that a bad time can be told apart from a missing one and quarantined.
RAW_EVENT = T.StructType(
    [f if f.name != "created_at" else T.StructField("created_at", T.StringType()) for f in EVENT.fields]
)

# One row per event, with calendar columns.
GENERAL_ACTIVITY = T.StructType(
    [
        T.StructField("created_at", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user", ACTOR),
        T.StructField("repo", REPO),
        T.StructField("day", T.StringType()),
        T.StructField("hour", T.LongType()),
        T.StructField("weekday", T.StringType()),
    ]
)

# Per-user daily counts.  ``count`` is the only required column.
ACTIVE_USERS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("count", T.LongType(), nullable=False),
    ]
)

# Grouping keys of the per-user daily counts.
COUNT_KEYS = ["day", "user_id", "username", "avatar_url", "event_type"]

# Columns of the stored counts table: the counts of each load kept apart.
STORED_COUNT_COLUMNS = ["load_date", *COUNT_KEYS, "count"]

# Quarantined raw lines.
REJECTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
