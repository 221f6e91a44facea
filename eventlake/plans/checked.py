"""Loads that look at the state of things first: what is missing, what is clean
enough, and what the dashboard should answer afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.calendar import weekday_of_date
from eventlake.functions.shards import shard_date
from eventlake.operators.parse import TIME_ONLY, classify_lines, rejects_of
from eventlake.operators.reports import calendar, winners
from eventlake.operators.runs import FAILED, SUCCESS, pending_days
from eventlake.operators.shards import unexpected_gaps
from eventlake.plans.load import Targets, backfill, load_dates
from eventlake.sinks.tables import read_active_users, write_rejects
from eventlake.sources.lines import lines_of_period


def audit_dates(lines: DataFrame, outages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per date of [start, end]: hours without a shard, those that no known
    outage explains, events and rejected lines."""
    gaps = unexpected_gaps(lines, outages, start, end).groupBy("load_date").agg(
        F.count("*").alias("missing_hours"), F.count_if(F.col("outage_id").isNull()).alias("unexplained_hours")
    )
    parsed = classify_lines(lines_of_period(lines, start, end), TIME_ONLY)
    read = parsed.groupBy(shard_date("shard").alias("load_date")).agg(
        F.count_if(~F.col("blank") & F.col("reject").isNull()).alias("events"),
        F.count_if(F.col("reject").isNotNull()).alias("rejected"),
    )
    counted = ["missing_hours", "unexplained_hours", "events", "rejected"]
    return (
        calendar(lines, start, end).withColumnRenamed("date", "load_date")
        .join(gaps, "load_date", "left").join(read, "load_date", "left")
        .select("load_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted])
    )


def audited_load(
    lines: DataFrame, outages: DataFrame, targets: Targets, start: dt.date, end: dt.date,
    most_missing: int = 0, most_rejected: int = 10,
) -> DataFrame:
    """Load the dates of [start, end] whose input is complete and clean enough.

    A date is published if it has events, at most ``most_missing`` hours are
    missing without a known outage, and at most ``most_rejected`` of 1,000
    lines are rejected.  Other dates leave both tables as they were; their
    rejects are kept as well.  Returns the audit with ``published``.
    """
    audit = audit_dates(lines, outages, start, end).withColumn(
        "published",
        (F.col("events") > 0)
        & (F.col("unexplained_hours") <= most_missing)
        & (1000 * F.col("rejected") <= most_rejected * (F.col("events") + F.col("rejected"))),
    )
    # One row per date: the decisions are fixed here, before anything is written.
    rows = audit.collect()
    published = [r.load_date for r in rows if r.published]
    held = [r.load_date for r in rows if not r.published]
    if published:
        load_dates(lines, targets, published)
    if held:
        of_held = lines_of_period(lines, min(held), max(held)).where(shard_date("shard").isin(held))
        timed = classify_lines(of_held, TIME_ONLY).withColumn("load_date", shard_date("shard"))
        rejects = rejects_of(timed, "load_date")
        write_rejects(rejects, targets.rejects, held, fmt=targets.fmt)
    return lines.sparkSession.createDataFrame(rows, audit.schema)


def catch_up_loads(lines: DataFrame, run_log: str, targets: Targets, start: dt.date, end: dt.date) -> DataFrame:
    """Load every date of [start, end] that no attempt in the log stored at
    ``run_log`` loaded, and return the whole counts table.

    Each such date gets an attempt in the log.  One without any shard line is
    logged as failed, so that it is tried again once its shards arrive, and so
    are all of them if the load itself fails.
    """
    spark = lines.sparkSession
    runs = spark.read.parquet(run_log)
    pending = {r.logical_date: r.attempts for r in pending_days(runs, start, end).collect()}
    if pending:
        last_run = runs.agg(F.max("run_id")).first()[0] or 0
        present = lines_of_period(lines, start, end).select(shard_date("shard").alias("d")).distinct()
        found = {r.d for r in present.collect()}
        began = dt.datetime.now(dt.timezone.utc)
        loaded = set()
        try:
            load_dates(lines, targets, pending)
            loaded = found
        finally:
            ended = dt.datetime.now(dt.timezone.utc)
            attempts = [
                (last_run + k, day, pending[day] + 1, SUCCESS if day in loaded else FAILED, began, ended)
                for k, day in enumerate(sorted(pending), 1)
            ]
            ddl = "run_id long, logical_date date, try_number long, state string, started_at timestamp, ended_at timestamp"
            spark.createDataFrame(attempts, ddl).write.mode("append").parquet(run_log)
    return read_active_users(spark, targets.active_users, targets.fmt)


def dashboard_answers(counts: DataFrame) -> DataFrame:
    """Most active day and weekday, over all events and per event type, ties
    included, from stored per-user daily counts."""
    per_day = counts.groupBy("event_type", "day").agg(F.sum("count").alias("events"))
    units = F.array(
        F.struct(F.lit("day").alias("unit"), F.col("day").cast("string").alias("value")),
        F.struct(F.lit("weekday").alias("unit"), weekday_of_date("day").alias("value")),
    )
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("event_type")),
        F.struct(F.lit("type").alias("scope"), F.col("event_type")),
    )
    totals = (
        per_day.select("events", F.explode(units).alias("u"), scopes.alias("scopes"))
        .select("events", "u.*", F.explode("scopes").alias("s"))
        .groupBy("s.scope", "s.event_type", "unit", "value")
        .agg(F.sum("events").alias("events"))
    )
    return winners(totals, by=["scope", "event_type", "unit"])


def dashboard_from_archive(lines: DataFrame, targets: Targets, start: dt.date, end: dt.date) -> DataFrame:
    """Load the shards of [start, end] into both tables and answer the dashboard's questions from them."""
    return dashboard_answers(backfill(lines, targets, start, end))
