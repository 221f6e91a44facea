"""Reports and repairs over the stored per-user daily counts.

The stored table keeps each load's counts apart (``load_date``), because a
load also counts late events of earlier days.  A load appended twice leaves
every one of its rows twice; such exact repeats are counted once here.
Readers must sum ``count`` over loads to get a day's total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.calendar import weekday_of_date
from eventlake.operators.reports import winners
from eventlake.schemas import COUNT_KEYS, STORED_COUNT_COLUMNS


def distinct_rows(counts: DataFrame) -> DataFrame:
    """The stored rows with each exact repeat (nulls equal) kept once."""
    return counts.select(*STORED_COUNT_COLUMNS).distinct()


def duplicated_loads(counts: DataFrame) -> DataFrame:
    """Load dates with some row stored more than once: rows, distinct rows, extra rows."""
    per_row = counts.groupBy(*STORED_COUNT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("load_date")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("extra_rows") >= 1)
        .select("load_date", F.col("rows").cast("long"), "distinct_rows", F.col("extra_rows").cast("long"))
    )


def compact_active_users(counts: DataFrame) -> DataFrame:
    """One total per (day, user_id, username, avatar_url, event_type) over all loads."""
    return distinct_rows(counts).groupBy(*COUNT_KEYS).agg(F.sum("count").cast("long").alias("count"))


def busiest_day_from_counts(counts: DataFrame) -> DataFrame:
    """The day or days with most stored events."""
    per = distinct_rows(counts).groupBy("day").agg(F.sum("count").cast("long").alias("events"))
    return winners(per).select("day", "events")


def busiest_weekday_from_counts(counts: DataFrame) -> DataFrame:
    """The weekday or weekdays with most stored events."""
    per = (
        distinct_rows(counts)
        .groupBy(weekday_of_date("day").alias("weekday"))
        .agg(F.sum("count").cast("long").alias("events"))
    )
    return winners(per).select("weekday", "events")


def user_daily_totals(counts: DataFrame) -> DataFrame:
    """Per day and user id: events, distinct logins and distinct event types."""
    return (
        distinct_rows(counts)
        .where(F.col("user_id").isNotNull())
        .groupBy("day", "user_id")
        .agg(
            F.sum("count").cast("long").alias("events"),
            F.countDistinct("username").alias("logins"),
            F.countDistinct("event_type").alias("event_types"),
        )
    )


def rank_stored_users(counts: DataFrame, k: int, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The ``k`` user ids with most stored events in [start, end]; ties by smaller id."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    per = (
        counts.where(F.col("user_id").isNotNull() & F.col("day").between(F.lit(s), F.lit(e)))
        .transform(distinct_rows)
        .groupBy("user_id")
        .agg(F.sum("count").cast("long").alias("events"))
    )
    order = [F.col("events").desc(), F.col("user_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "user_id", "events")
