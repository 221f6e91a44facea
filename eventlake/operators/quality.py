"""Checks of the typed events: renames, late and repeated events, wide ids,
missing fields per shard, and payload contents.

These explain numbers on the dashboard: a rename splits one user into several
per-user rows, a late event adds a row to an earlier day, a repeated event is
counted twice, and a 32-bit schema silently nulls ids past 2^31 - 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.shards import shard_date, shard_start
from eventlake.session import prepare

INT32_MAX = 2147483647


def _distinct_names(events: DataFrame, key: str, name: str, key_alias: str, list_alias: str, count_alias: str) -> DataFrame:
    pairs = (
        events.where(F.col(key).isNotNull() & F.col(name).isNotNull())
        .select(F.col(key).alias(key_alias), F.col(name).alias("_name"))
        .distinct()
    )
    return (
        pairs.groupBy(key_alias)
        .agg(F.count(F.lit(1)).alias(count_alias), F.array_sort(F.collect_list("_name")).alias(list_alias))
        .where(F.col(count_alias) >= 2)
        .select(key_alias, list_alias, count_alias)
    )


def renamed_users(events: DataFrame) -> DataFrame:
    """User ids seen with two or more logins (case-sensitive), logins sorted.

    Distinct (id, login) pairs are formed first, so an account with many
    events contributes one row per login to the final grouping.
    """
    return _distinct_names(events, "actor.id", "actor.login", "user_id", "logins", "login_count")


def renamed_repos(events: DataFrame) -> DataFrame:
    """Repository ids seen with two or more names, names sorted."""
    return _distinct_names(events, "repo.id", "repo.name", "repo_id", "names", "name_count")


def late_events(events: DataFrame) -> DataFrame:
    """Events sitting in a shard later than their own hour: how many hours
    late, and whether they fall on an earlier day than the shard's."""
    prepare(events.sparkSession)
    start = shard_start("shard")
    own_hour = F.date_trunc("hour", F.col("created_at"))
    lag = ((F.unix_seconds(start) - F.unix_seconds(own_hour)) / 3600).cast("long")
    return events.where(F.col("created_at").isNotNull() & (F.col("created_at") < start)).select(
        "id",
        "shard",
        "created_at",
        lag.alias("lag_hours"),
        (F.to_date("created_at") < shard_date("shard")).alias("day_behind"),
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids occurring in two or more rows, with copies and their shards."""
    per_shard = events.where(F.col("id").isNotNull()).groupBy("id", "shard").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_shard.groupBy("id")
        .agg(F.sum("n").alias("copies"), F.array_sort(F.collect_list("shard")).alias("shards"))
        .where(F.col("copies") >= 2)
        .select("id", F.col("copies").cast("long"), "shards")
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event id, from the copy in the earliest shard (by the hour
    the shard names, so '-9' precedes '-10').  ``min_by`` aggregates partially
    before the shuffle, so a heavily repeated id costs one row per task."""
    kept = F.struct(
        F.col("type").alias("event_type"),
        "created_at",
        F.col("actor.id").alias("user_id"),
        F.col("repo.id").alias("repo_id"),
        "shard",
    )
    return (
        events.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(kept, F.struct(shard_start("shard"), F.col("shard"))).alias("k"))
        .select("id", "k.event_type", "k.created_at", "k.user_id", "k.repo_id", "k.shard")
    )


def wide_id_events(events: DataFrame) -> DataFrame:
    """Events whose user, repo or org id exceeds the 32-bit range."""
    ids = [F.col("actor.id"), F.col("repo.id"), F.col("org.id")]
    wide = F.lit(False)
    for c in ids:
        wide = wide | F.coalesce(c > INT32_MAX, F.lit(False))
    return events.where(wide).select(
        "id", "shard", ids[0].alias("user_id"), ids[1].alias("repo_id"), ids[2].alias("org_id")
    )


def event_quality_by_shard(events: DataFrame) -> DataFrame:
    """Per shard: rows, rows missing time, actor, repo or type, rows with all
    of id, type, actor, repo and time missing, and repeated event ids."""

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    empty = (
        F.col("id").isNull()
        & F.col("type").isNull()
        & F.col("actor").isNull()
        & F.col("repo").isNull()
        & F.col("created_at").isNull()
    )
    return events.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("created_at").isNull()).alias("missing_time"),
        n(F.col("actor").isNull()).alias("missing_actor"),
        n(F.col("repo").isNull()).alias("missing_repo"),
        n(F.col("type").isNull()).alias("missing_type"),
        n(empty).alias("empty_rows"),
        (F.count("id") - F.countDistinct("id")).alias("repeated_ids"),
    )


def payload_entries(events: DataFrame) -> DataFrame:
    """One row per payload entry: event id, type, shard, key and value text."""
    return events.where(F.col("payload").isNotNull()).select(
        "id", F.col("type").alias("event_type"), "shard", F.explode("payload").alias("key", "value")
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Per event type and payload key: events carrying it, non-null values and
    the longest value in Unicode code points."""
    entries = events.where(F.col("type").isNotNull() & F.col("payload").isNotNull()).select(
        F.col("type").alias("event_type"), F.explode("payload").alias("key", "value")
    )
    return entries.groupBy("event_type", "key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("value").alias("non_null"),
        F.max(F.char_length("value")).cast("long").alias("max_chars"),
    )


def late_lag_histogram(events: DataFrame) -> DataFrame:
    """Per load date (the shard's date): events by whole hours between their
    own hour and their shard's hour (0 on time), to size how long a day stays
    open to late events."""
    prepare(events.sparkSession)
    own_hour = F.date_trunc("hour", F.col("created_at"))
    lag = ((F.unix_seconds(shard_start("shard")) - F.unix_seconds(own_hour)) / 3600).cast("long")
    return (
        events.where(F.col("created_at").isNotNull() & shard_date("shard").isNotNull())
        .groupBy(shard_date("shard").alias("load_date"), lag.alias("lag_hours"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
