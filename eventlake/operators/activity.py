"""Fact rows and per-user daily counts: the two tables behind the activity dashboard.

Every function takes typed events (the event schema, optionally with
``shard`` or ``load_date``) and returns a lazily planned DataFrame.  Events
without a ``created_at`` have no day and are left out; repeated events count
each time, as the daily load appends whatever the archive holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.calendar import day_to_date, event_day, event_hour, event_weekday, register_sql_functions
from eventlake.functions.shards import shard_date
from eventlake.schemas import COUNT_KEYS
from eventlake.session import prepare

FACT_COLUMNS = ["created_at", "event_type", "user", "repo", "day", "hour", "weekday"]


def _require(df: DataFrame, *names: str) -> None:
    # A missing ``user`` column would otherwise resolve to current_user().
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")


def project_activity(events: DataFrame, *extra: str) -> DataFrame:
    """The four event fields the fact rows keep (time, type, actor, repo),
    plus ``extra`` columns; id, org, payload and public are dropped."""
    _require(events, "created_at", "type", "actor", "repo", *extra)
    return events.select("created_at", "type", "actor", "repo", *extra)


def rename_activity(df: DataFrame) -> DataFrame:
    """``type`` becomes ``event_type`` and ``actor`` becomes ``user``."""
    return df.withColumnsRenamed({"type": "event_type", "actor": "user"})


def general_activity(events: DataFrame, *extra: str) -> DataFrame:
    """One fact row per event with a time: time, type, user and repo records,
    plus 'YYYY-MM-DD' day, UTC hour and weekday name.  ``extra`` columns of
    the input (such as ``load_date``) are carried after them.  One select:
    the projection, renames and calendar columns collapse into one step.
    Pins the session time zone to UTC, which the calendar columns rely on."""
    prepare(events.sparkSession)
    renamed = rename_activity(project_activity(events, *extra))
    ts = F.col("created_at")
    return renamed.where(ts.isNotNull()).select(
        "created_at",
        "event_type",
        "user",
        "repo",
        event_day(ts).alias("day"),
        event_hour(ts).alias("hour"),
        event_weekday(ts).alias("weekday"),
        *extra,
    )


def with_load_date(events: DataFrame) -> DataFrame:
    """Add ``load_date``, the date named by each event's shard."""
    _require(events, "shard")
    return events.withColumn("load_date", shard_date("shard"))


def flatten_user(events: DataFrame) -> DataFrame:
    """Per event with a time: id, type, time and the user's id, login and avatar
    as plain columns (all null when the actor is null)."""
    _require(events, "id", "type", "created_at", "actor")
    return events.where(F.col("created_at").isNotNull()).select(
        "id",
        F.col("type").alias("event_type"),
        "created_at",
        F.col("actor.id").alias("user_id"),
        F.col("actor.login").alias("username"),
        F.col("actor.avatar_url").alias("avatar_url"),
    )


def user_count_rows(facts: DataFrame, *extra: str) -> DataFrame:
    """Fact rows reduced to the count keys (``extra`` first): DATE day, user
    fields lifted from the user record, event type."""
    _require(facts, "day", "user", "event_type", *extra)
    return facts.select(
        *extra,
        day_to_date("day").alias("day") if dict(facts.dtypes).get("day") == "string" else F.col("day"),
        F.col("user.id").alias("user_id"),
        F.col("user.login").alias("username"),
        F.col("user.avatar_url").alias("avatar_url"),
        "event_type",
    )


def count_users(rows: DataFrame, *extra: str) -> DataFrame:
    """Count rows per (extra..., day, user_id, username, avatar_url, event_type).

    Null keys form their own groups.  A partial count runs before the
    shuffle, so a very active account costs one row per task, not one per event.
    """
    keys = [*extra, *COUNT_KEYS]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def active_users(events: DataFrame) -> DataFrame:
    """Per-user daily counts: events per day, user id, login, avatar and type."""
    return count_users(user_count_rows(general_activity(events)))


def active_users_by_load_date(events: DataFrame) -> DataFrame:
    """Per-user daily counts kept apart by the load date of the shard that held
    each event, as repeated daily loads store them."""
    facts = general_activity(with_load_date(events), "load_date")
    return count_users(user_count_rows(facts, "load_date"), "load_date")


def rank_counts(counts: DataFrame, k: int) -> DataFrame:
    """Order per-user daily counts by count descending, then the five keys
    ascending with nulls last; number them from 1 and keep the first ``k``."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = [F.col("count").desc(), *[F.col(c).asc_nulls_last() for c in COUNT_KEYS]]
    # Sort + limit plans as a top-k per task and a final merge of k rows per
    # task, so only k rows ever meet in one place.
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long")).select("rank", *COUNT_KEYS, "count")


def rank_active_users(events: DataFrame, k: int) -> DataFrame:
    """The per-user daily counts ranked from most to least events (first ``k``)."""
    return rank_counts(active_users(events), k)


def filter_event_types(facts: DataFrame, types: Iterable[str]) -> DataFrame:
    """Fact rows whose event type equals one of ``types`` exactly."""
    chosen = list(dict.fromkeys(types))
    if not chosen:
        return facts.where(F.lit(False))
    return facts.where(F.col("event_type").isin(chosen))


def filter_period(facts: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Fact rows whose event date lies in [start, end], both inclusive.

    The bounds are applied to ``created_at`` as the half-open time range
    [start 00:00, end + 1 day 00:00), which reaches the Parquet scan as a
    pushed filter; on the stored event table the same bounds on
    ``event_date`` prune its folders.
    """
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    if s > e:
        return facts.where(F.lit(False))
    lower = F.lit(f"{s.isoformat()} 00:00:00").cast("timestamp")
    upper = F.lit(f"{(e + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp")
    kept = facts.where((F.col("created_at") >= lower) & (F.col("created_at") < upper))
    if "event_date" in facts.columns:
        # The stored event table: the same bounds on its partition column
        # prune the folders outside the period.
        kept = kept.where(F.col("event_date").between(F.lit(s), F.lit(e)))
    return kept


def activity_sql(facts: DataFrame, query: str, view: str = "activity_facts") -> DataFrame:
    """Expose the fact rows as the temporary view ``view`` and run ``query`` on it.

    The query may call ``event_day``, ``event_hour`` and ``event_weekday`` on any time.
    """
    register_sql_functions(facts.sparkSession)
    facts.createOrReplaceTempView(view)
    return facts.sparkSession.sql(query)
