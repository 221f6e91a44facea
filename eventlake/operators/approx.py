"""Sketch-based reports: cheap distinct counts, quantiles and heavy hitters.

These trade a bounded error for far less shuffle than their exact versions:
HyperLogLog++ registers instead of distinct ids, and quantile summaries
instead of sorted multisets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; three deviations
# stay within 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: relative rank error 1/accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_actors_by_day(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct user ids per day (HyperLogLog++), 0 when none has an id."""
    return facts.groupBy("day").agg(F.approx_count_distinct(F.col("user.id"), rsd).cast("long").alias("users"))


def approx_user_count_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per event type: the (date, user) pairs active with it, and approximate
    50th, 90th and 99th percentiles of events per user per day."""
    per_user_day = (
        facts.where(F.col("user.id").isNotNull())
        .groupBy("event_type", "day", F.col("user.id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user_day.groupBy("event_type").agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        "event_type",
        "users",
        F.col("q")[0].cast("long").alias("q50"),
        F.col("q")[1].cast("long").alias("q90"),
        F.col("q")[2].cast("long").alias("q99"),
    )


def heavy_actors(facts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Accounts making at least ``share`` of all events, with their events and share.

    Counts are exact: the per-account partial counts before the shuffle are
    what absorb such accounts' skew.  The total is summed from the same
    per-account counts (events without an account form one group) and joined
    as one row, so both sides share one scan and shuffle of the events.
    """
    per = facts.groupBy(F.col("user.id").alias("user_id")).agg(F.count(F.lit(1)).alias("events"))
    total = per.agg(F.sum("events").alias("total"))
    heavy = per.join(F.broadcast(total), F.col("events") >= F.lit(share) * F.col("total"))
    return heavy.where(F.col("user_id").isNotNull()).select(
        "user_id", "events", (F.col("events") / F.col("total")).alias("share")
    )
