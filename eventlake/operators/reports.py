"""Dashboard reports over fact rows: activity by day, weekday, hour and type,
the most active day and weekday (all ties returned), top users and repos.

Inputs are fact rows as built by ``activity.general_activity``.  Each report
aggregates first, so everything after the first shuffle works on one row per
day, weekday, hour or type.  Winners are found by joining the aggregated rows
to their maximum, which is one row per group of the question asked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.calendar import weekday_of_date
from eventlake.operators.activity import filter_event_types, filter_period

BOT_SUFFIX = "[bot]"


def _count(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))


def activity_by_day(facts: DataFrame) -> DataFrame:
    """Events per calendar day ('YYYY-MM-DD')."""
    return _count(facts, "day")


def activity_by_weekday(facts: DataFrame) -> DataFrame:
    """Events per weekday, totalled over all dates (not a mean)."""
    return _count(facts, "weekday")


def activity_by_day_and_type(facts: DataFrame) -> DataFrame:
    """Events per event type and day; a null type is its own group."""
    return _count(facts, "event_type", "day")


def activity_by_weekday_and_type(facts: DataFrame) -> DataFrame:
    """Events per event type and weekday."""
    return _count(facts, "event_type", "weekday")


def activity_by_hour(facts: DataFrame) -> DataFrame:
    """Events per UTC hour of day over all dates."""
    return _count(facts, "hour")


def hour_weekday_heatmap(facts: DataFrame) -> DataFrame:
    """Events per weekday and hour: the grid of a weekly heat map."""
    return _count(facts, "weekday", "hour")


def winners(counts: DataFrame, value: str = "events", by: Iterable[str] = ()) -> DataFrame:
    """Rows of ``counts`` whose ``value`` equals the maximum, within each ``by``
    group when given; ties all kept.  ``counts`` is already aggregated."""
    by = list(by)
    if by:
        top = F.max(value).over(Window.partitionBy(*by))
        return counts.withColumn("_top", top).where(F.col(value) == F.col("_top")).drop("_top")
    # One row holds the maximum: broadcasting it is bounded by construction.
    best = counts.agg(F.max(value).alias(value)).where(F.col(value).isNotNull())
    return counts.join(F.broadcast(best), on=value, how="left_semi")


def busiest_day(facts: DataFrame) -> DataFrame:
    """The day or days with most events."""
    return winners(activity_by_day(facts)).select("day", "events")


def busiest_weekday(facts: DataFrame) -> DataFrame:
    """The weekday or weekdays with most events in total."""
    return winners(activity_by_weekday(facts)).select("weekday", "events")


def busiest_day_by_type(facts: DataFrame) -> DataFrame:
    """For each event type, its day or days with most events."""
    return winners(activity_by_day_and_type(facts), by=["event_type"]).select("event_type", "day", "events")


def busiest_weekday_by_type(facts: DataFrame) -> DataFrame:
    """For each event type, its weekday or weekdays with most events."""
    return winners(activity_by_weekday_and_type(facts), by=["event_type"]).select("event_type", "weekday", "events")


def calendar(spark_df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date of [start, end], generated on the executors."""
    spark = spark_df.sparkSession
    n = (end - start).days + 1
    if n <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias("date"))
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def busiest_weekday_by_mean(facts: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Weekday with most events per occurrence in [start, end]; dates without
    events count as zero, so a weekday occurring five times has no advantage."""
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    days = calendar(facts, s, e).groupBy(weekday_of_date("date").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    events = activity_by_weekday(filter_period(facts, s, e))
    per = days.join(events, on="weekday", how="left").select(
        "weekday",
        "days",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )
    per = per.withColumn("mean_events", F.col("events") / F.col("days"))
    return winners(per, "mean_events").select("weekday", "days", "events", "mean_events")


def busiest_day_for_types_in_period(
    facts: DataFrame, types: Iterable[str], start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """The dashboard's filtered question: busiest day for the chosen types in a period."""
    return busiest_day(filter_period(filter_event_types(facts, types), start, end))


def daily_summary(facts: DataFrame) -> DataFrame:
    """Per day: events, distinct users (by id), distinct repos (by id), distinct types."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.col("user.id")).alias("users"),
        F.countDistinct(F.col("repo.id")).alias("repos"),
        F.countDistinct(F.col("event_type")).alias("event_types"),
    )


def event_type_share_by_day(facts: DataFrame) -> DataFrame:
    """Each event type's share of its day's events."""
    per = activity_by_day_and_type(facts)
    total = F.sum("events").over(Window.partitionBy("day"))
    return per.select("day", "event_type", "events", (F.col("events") / total).alias("share"))


def top_users_by_day(facts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most active user ids of each day, renames counted together;
    ties broken by the smaller user id."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    per = _count(facts.where(F.col("user.id").isNotNull()).select("day", F.col("user.id").alias("user_id")), "day", "user_id")
    # A rank filter on a window plans a per-task group limit before the shuffle.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return per.withColumn("rank", rank.cast("long")).where(F.col("rank") <= k).select("day", "rank", "user_id", "events")


def top_repos(facts: DataFrame, k: int) -> DataFrame:
    """The ``k`` repositories (by id) with most events; ties by smaller id."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    per = _count(facts.where(F.col("repo.id").isNotNull()).select(F.col("repo.id").alias("repo_id")), "repo_id")
    order = [F.col("events").desc(), F.col("repo_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "repo_id", "events")


def distinct_actors_by_day(facts: DataFrame) -> DataFrame:
    """Exact number of distinct user ids per day (0 when none has an id)."""
    return facts.groupBy("day").agg(F.countDistinct(F.col("user.id")).alias("users"))


def event_type_catalog(facts: DataFrame) -> DataFrame:
    """Event types present, with their volume and first and last event time."""
    return (
        facts.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    )


def is_bot(login: Column) -> Column:
    """True when a login ends with '[bot]' (case-sensitive); null for a null login."""
    return login.endswith(BOT_SUFFIX)


def bot_share_by_day(facts: DataFrame) -> DataFrame:
    """Per day: events, events of bot logins and their share."""
    bot = F.coalesce(is_bot(F.col("user.login")), F.lit(False))
    per = facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(bot, F.lit(1))).alias("bot_events"),
    )
    return per.withColumn("share", F.col("bot_events") / F.col("events"))


def busiest_day_without_bots(facts: DataFrame) -> DataFrame:
    """Busiest day counting human accounts only; events without a login are kept."""
    human = ~F.coalesce(is_bot(F.col("user.login")), F.lit(False))
    return busiest_day(facts.where(human))


def repo_activity_by_day(facts: DataFrame) -> DataFrame:
    """Per day and repository id: events and distinct acting user ids."""
    return (
        facts.where(F.col("repo.id").isNotNull())
        .groupBy("day", F.col("repo.id").alias("repo_id"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(F.col("user.id")).alias("actors"))
    )


def first_seen_users(facts: DataFrame) -> DataFrame:
    """Per day, the user ids whose first event of the input falls on it, and
    all user ids active that day, to tell new accounts from returning ones."""
    active = facts.where(F.col("user.id").isNotNull()).select("day", F.col("user.id").alias("user_id")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    return active.withColumn("first", first).groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first")).alias("new_users"), F.count("*").alias("active_users")
    )


def active_streaks(facts: DataFrame) -> DataFrame:
    """Per user id: the longest run of consecutive UTC days with an event
    (the earliest such run on ties), its first and last day, and the days
    active in all.

    Gaps and islands: a user's active days minus their rank are equal within
    a run of consecutive days.  The window is per user over distinct active
    days, so even the busiest account brings at most one row per calendar day.
    """
    days = (
        facts.where(F.col("user.id").isNotNull())
        .select(F.col("user.id").alias("user_id"), F.to_date("day").alias("d"))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("d"))
    runs = (
        days.withColumn("island", F.date_sub(F.col("d"), rank.cast("int")))
        .groupBy("user_id", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.min("d").alias("start"), F.max("d").alias("end"))
    )
    # Longest first, then earliest: max_by over (length, -start).
    best = F.max_by(F.struct("length", "start", "end"), F.struct(F.col("length"), -F.unix_date("start")))
    return runs.groupBy("user_id").agg(best.alias("b"), F.sum("length").alias("active_days")).select(
        "user_id",
        F.col("b.length").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
        F.col("active_days").cast("long").alias("active_days"),
    )


def weekday_hour_share_by_type(facts: DataFrame) -> DataFrame:
    """Each event type's share of its own events per weekday and hour, to
    compare the weekly rhythm of pushes, reviews and stars; a type's shares
    sum to 1."""
    per = _count(facts, "event_type", "weekday", "hour")
    total = F.sum("events").over(Window.partitionBy("event_type"))
    return per.select("event_type", "weekday", "hour", "events", (F.col("events") / total).alias("share"))
