"""Reports that follow one user, pull request or organisation through time.

They take typed events and leave out those without a time or without the id
that the report follows.  Windows run over rows that are already distinct or
counted per moment, so that one very active account stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.calendar import event_day
from eventlake.session import prepare

SESSION_GAP_MINUTES = 30


def _timed(events: DataFrame, *ids: str) -> DataFrame:
    prepare(events.sparkSession)
    for name in ("created_at", *ids):
        events = events.where(F.col(name).isNotNull())
    return events


def _is_merged(pull_request: Column) -> Column:
    """Whether the JSON text is an object whose ``merged`` is the JSON value true."""
    merged = F.try_variant_get(F.try_parse_json(pull_request), "$.merged", "variant")
    return F.coalesce(F.to_json(merged) == "true", F.lit(False))


def pull_request_turnaround(events: DataFrame) -> DataFrame:
    """Per pull request (repository id and number): when it was first opened
    and first closed after that, the hours between, and whether that closing
    merged it.  Pull requests not seen to open are left out."""
    steps = _timed(events.where(F.col("type") == "PullRequestEvent"), "repo.id").select(
        F.col("repo.id").alias("repo_id"),
        F.col("payload")["number"].alias("number"),
        F.col("payload")["action"].alias("action"),
        "created_at",
        F.col("payload")["pull_request"].alias("pull_request"),
    ).where("number is not null and action in ('opened', 'closed')")
    keys = ["repo_id", "number"]
    opened = steps.where("action = 'opened'").groupBy(*keys).agg(F.min("created_at").alias("opened_at"))
    closing = F.struct("created_at", (~_is_merged(F.col("pull_request"))).alias("unmerged"))
    # Of several closings at one moment, a merging one sorts first.
    closed = (
        steps.where("action = 'closed'")
        .join(opened, keys)
        .where("created_at >= opened_at")
        .groupBy(*keys)
        .agg(F.min(closing).alias("closing"))
    )
    seconds = (F.unix_micros("closing.created_at") - F.unix_micros("opened_at")) / 1_000_000
    return opened.join(closed, keys, "left").select(
        *keys, "opened_at", F.col("closing.created_at").alias("closed_at"), (seconds / 3600).alias("hours_open"),
        (~F.col("closing.unmerged")).alias("merged"),
    )


def work_sessions(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Per user id: spells of work, which end when no event follows within
    ``gap_minutes``, with their first and last event and their events."""
    moments = (
        _timed(events, "actor.id")
        .groupBy(F.col("actor.id").alias("user_id"), "created_at")
        .agg(F.count("*").alias("events"))
    )
    in_time = Window.partitionBy("user_id").orderBy("created_at")
    pause = F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(in_time))
    starts = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True))
    return (
        moments.withColumn("starts", starts.cast("int"))
        .withColumn("session", F.sum("starts").over(in_time))
        .groupBy("user_id", "session")
        .agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.sum("events").alias("events"))
        .drop("session")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week (named by its Monday), how many are
    active again each number of weeks later, and their share."""
    weeks = _timed(events, "actor.id").select(
        F.col("actor.id").alias("user_id"), F.to_date(F.date_trunc("week", "created_at")).alias("week")
    ).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    users = (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", F.expr("bigint(datediff(week, cohort_week) / 7)").alias("weeks_later"))
        .agg(F.count("*").alias("users"))
    )
    # Every user is active in the cohort's own week, so its count is the largest.
    return users.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("cohort_week")))


def rename_timeline(events: DataFrame) -> DataFrame:
    """Per user id with several logins: when each login was first and last seen, and its events."""
    logins = (
        _timed(events, "actor.id", "actor.login")
        .groupBy(F.col("actor.id").alias("user_id"), F.col("actor.login").alias("login"))
        .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"), F.count("*").alias("events"))
    )
    number = F.count("*").over(Window.partitionBy("user_id"))
    return logins.withColumn("logins", number).where("logins > 1").drop("logins")


def org_activity_by_day(events: DataFrame) -> DataFrame:
    """Events and distinct acting user ids per organisation id and day."""
    return (
        _timed(events, "org.id")
        .groupBy(F.col("org.id").alias("org_id"), event_day("created_at").alias("day"))
        .agg(F.count("*").alias("events"), F.countDistinct("actor.id").alias("users"))
    )
