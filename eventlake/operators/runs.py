"""The load job's attempt log: what still needs loading, how attempts went,
and which days were loaded twice.

A run's final state is that of its latest attempt (by start time, ties by
the larger run id); a day is done only once an attempt succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.shards import shard_date
from eventlake.operators.reports import calendar

SUCCESS = "success"
FAILED = "failed"


def _latest_state() -> F.Column:
    return F.max_by("state", F.struct("started_at", "run_id"))


def run_attempts(runs: DataFrame) -> DataFrame:
    """Per logical date: attempts, successes, failures, final state, first
    start, last end and the seconds spent by attempts that ended."""
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return runs.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("state") == SUCCESS, F.lit(1))).alias("successes"),
        F.count(F.when(F.col("state") == FAILED, F.lit(1))).alias("failures"),
        _latest_state().alias("final_state"),
        F.min("started_at").alias("first_started_at"),
        F.max("ended_at").alias("last_ended_at"),
        F.coalesce(F.sum(F.when(F.col("ended_at").isNotNull(), seconds)), F.lit(0.0)).alias("runtime_seconds"),
    )


def pending_days(runs: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Dates of the daily schedule [start, end] without a successful attempt,
    with their attempts and the state of the latest one."""
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    per = runs.where(F.col("logical_date").between(F.lit(s), F.lit(e))).groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("state") == SUCCESS).cast("int")).alias("_done"),
        _latest_state().alias("last_state"),
    )
    schedule = calendar(runs, s, e).select(F.col("date").alias("logical_date"))
    return (
        schedule.join(per, on="logical_date", how="left")
        .where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
        .select("logical_date", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"), "last_state")
    )


def double_loaded_days(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Dates loaded successfully more than once, or whose stored counts hold a
    repeated row: successes, stored rows and the rows stored in excess."""
    successes = (
        runs.where(F.col("state") == SUCCESS)
        .groupBy("logical_date")
        .agg(F.count(F.lit(1)).alias("successes"))
    )
    per_row = counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("n"))
    stored = per_row.groupBy(F.col("load_date").alias("logical_date")).agg(
        F.sum("n").alias("stored_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    both = successes.join(stored, on="logical_date", how="full")
    successes_n = F.coalesce(F.col("successes"), F.lit(0)).cast("long")
    stored_n = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    extra = (stored_n - F.coalesce(F.col("_distinct"), F.lit(0))).cast("long")
    return both.select(
        "logical_date", successes_n.alias("successes"), stored_n.alias("stored_rows"), extra.alias("extra_rows")
    ).where((F.col("successes") >= 2) | (F.col("extra_rows") > 0))


def load_latency(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per load date: when its last shard landed, when its first successful
    attempt ended, and the hours between, to watch the daily schedule."""
    landed = lines.groupBy(shard_date("shard").alias("load_date")).agg(F.max("landed_at").alias("last_landed_at"))
    done = (
        runs.where(F.col("state") == SUCCESS)
        .groupBy(F.col("logical_date").alias("load_date"))
        .agg(F.min("ended_at").alias("first_success_at"))
    )
    hours = (F.unix_micros("first_success_at") - F.unix_micros("last_landed_at")) / F.lit(3_600_000_000.0)
    return (
        landed.join(done, on="load_date", how="full")
        .where(F.col("load_date").isNotNull())
        .select("load_date", "last_landed_at", "first_success_at", hours.alias("latency_hours"))
    )
