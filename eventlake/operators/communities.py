"""What repositories and developers have in common: trends, recommendations and teams."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.session import prepare, settle

# Stars on either side of a comparison of repositories, and shared fans counted at a time.
TILE_STARS = 32768
SHARED_AT_ONCE = 1 << 21


def _stars(events: DataFrame) -> DataFrame:
    prepare(events.sparkSession)
    return events.where("type = 'WatchEvent' and repo.id is not null and actor.id is not null").select(
        F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("user_id"), "created_at"
    )


def trending_repos(events: DataFrame, start: dt.date, end: dt.date, days: int = 7, k: int = 10) -> DataFrame:
    """Per day of [start, end] the ``k`` repositories whose distinct new fans of the last ``days`` days
    grew most against the ``days`` days before.

    A user's star counts from its day on until it is ``days`` old or the user
    stars again, so no user counts twice on a day and no distinct count is needed.
    """
    dates = _stars(events.where("created_at is not null")).select("repo_id", "user_id", F.to_date("created_at").alias("date")).distinct()
    again = F.lead("date").over(Window.partitionBy("repo_id", "user_id").orderBy("date"))
    last = F.least(F.date_add("date", days - 1), F.date_sub(again, 1))
    counted = F.array(*[F.struct(F.date_add("at", later * days).alias("day"), F.lit(1 - later).alias("new"), F.lit(later).alias("old")) for later in (0, 1)])
    totals = (
        dates.withColumn("last", last)
        .select("repo_id", F.explode(F.sequence("date", "last")).alias("at"))
        .select("repo_id", F.explode(counted).alias("c"))
        .where(F.col("c.day").between(F.lit(start), F.lit(end)))
        .groupBy(F.col("c.day").alias("day"), "repo_id")
        .agg(F.sum("c.new").alias("stars"), F.sum("c.old").alias("previous"))
        .withColumn("gain", F.col("stars") - F.col("previous"))
        .where("gain >= 1")
    )
    order = Window.partitionBy("day").orderBy(F.desc("gain"), F.desc("stars"), "repo_id")
    return totals.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k).select(
        "day", "rank", "repo_id", "stars", "previous", "gain"
    )


def _most_alike(k: int):
    """For each repository of one group of stars the ``k`` of another group that share most of their fans with it."""

    def run(stars: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        stars, others = stars.sort_values("repo_id"), others.sort_values("user_id")
        repos, starts, own = np.unique(stars["repo_id"], return_index=True, return_inverse=True)
        other_repos, one, other = np.unique(others["repo_id"], return_index=True, return_inverse=True)
        fans, other_fans = stars["fans"].to_numpy()[starts], others["fans"].to_numpy()[one]
        first = np.searchsorted(others["user_id"], stars["user_id"])
        size = np.searchsorted(others["user_id"], stars["user_id"], side="right") - first
        # Whole repositories at a time, so that one user's many stars never meet all at once.
        turn = np.cumsum(np.add.reduceat(size, starts) if len(starts) else size) // SHARED_AT_ONCE
        edges = np.append(starts[np.unique(turn, return_index=True)[1]], len(stars))
        found = [np.zeros((3, 0), dtype=np.int64)], [np.zeros(0)]
        for low, high in zip(edges[:-1], edges[1:]):
            n = size[low:high]
            met = np.arange(n.sum()) + np.repeat(first[low:high] - np.cumsum(n) + n, n)
            pairs, shared = np.unique(np.repeat(own[low:high], n) * len(other_repos) + other[met], return_counts=True)
            a, b = np.divmod(pairs, max(1, len(other_repos)))
            differ = repos[a] != other_repos[b]
            a, b, shared = a[differ], b[differ], shared[differ]
            similarity = shared / (fans[a] + other_fans[b] - shared)
            order = np.lexsort((b, -shared, -similarity, a))
            best = order[np.arange(len(a)) - np.searchsorted(a, a[order]) < k]
            found[0].append(np.stack([repos[a[best]], other_repos[b[best]], shared[best]]))
            found[1].append(similarity[best])
        ids = np.concatenate(found[0], axis=1)
        return pd.DataFrame({
            "repo_id": ids[0], "similar_repo_id": ids[1], "shared_users": ids[2], "similarity": np.concatenate(found[1])
        })

    return run


def similar_repos(events: DataFrame, k: int = 10) -> DataFrame:
    """For every repository the ``k`` others whose fans are most alike, by shared fans over all fans of both.

    The stars are dealt into groups by repository, and each two groups meet in
    one task that keeps only the best.  The pairs of repositories that a busy
    user has starred are thus spread over many tasks and never stored.
    """
    fans = settle(_stars(events).select("repo_id", "user_id").distinct())
    sizes = fans.groupBy("repo_id").agg(F.count("*").alias("fans"))
    # Users of a single repository connect nothing; leaving them out keeps the groups small.
    several = fans.groupBy("user_id").count().where("count > 1").select("user_id")
    connecting = settle(fans.join(several, "user_id").join(sizes, "repo_id").select("repo_id", "user_id", "fans"))
    groups = max(1, -(-connecting.count() // TILE_STARS))
    own = F.pmod(F.xxhash64("repo_id"), F.lit(groups)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    left = connecting.select("*", own.alias("a"), every.alias("b"))
    right = connecting.select("*", every.alias("a"), own.alias("b"))
    both = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        _most_alike(k), "repo_id long, similar_repo_id long, shared_users long, similarity double"
    )
    order = Window.partitionBy("repo_id").orderBy(F.desc("similarity"), F.desc("shared_users"), "similar_repo_id")
    return both.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k).select(
        "repo_id", "rank", "similar_repo_id", "shared_users", "similarity"
    )


def developer_teams(events: DataFrame, percent: int = 50) -> DataFrame:
    """Group developers whose pushed-to repositories agree by at least ``percent`` of those either has.

    Developers with equal sets form one class and meet once.  A set's
    repositories are ordered by how few classes have them.  Two sets can only
    agree enough if they share one of their first few, so a repository that
    everybody pushes to brings hardly anyone together.
    """
    prepare(events.sparkSession)
    person = ~F.coalesce(F.col("actor.login").endswith("[bot]"), F.lit(False))
    pushes = events.where("type = 'PushEvent' and repo.id is not null and actor.id is not null").where(person)
    owned = pushes.select(F.col("actor.id").alias("user_id"), F.col("repo.id").alias("repo_id")).distinct()
    users = settle(owned.groupBy("user_id").agg(F.sort_array(F.collect_set("repo_id")).alias("repos")))
    classes = users.groupBy("repos").agg(F.min("user_id").alias("head"), F.count("*").alias("users"))
    spread = classes.select("head", F.explode("repos").alias("repo_id"))
    rarity = spread.groupBy("repo_id").agg(F.count("*").alias("held"))
    ranked = settle(
        spread.join(rarity, "repo_id").groupBy("head").agg(F.sort_array(F.collect_list(F.struct("held", "repo_id")))["repo_id"].alias("repos"))
    )
    first = F.expr(f"slice(repos, 1, size(repos) - int(ceil({percent} * size(repos) / 100)) + 1)")
    keyed = ranked.select("head", F.size("repos").alias("n"), F.explode(first).alias("key"))
    pairs = (
        keyed.alias("a").join(keyed.alias("b"), "key")
        .where(f"a.head < b.head and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)")
        .select(F.col("a.head").alias("a"), F.col("b.head").alias("b")).distinct()
    )
    shared = F.size(F.array_intersect("repos_a", "repos_b"))
    partners = (
        pairs.join(ranked.toDF("a", "repos_a"), "a").join(ranked.toDF("b", "repos_b"), "b")
        .where(100 * shared >= percent * (F.size("repos_a") + F.size("repos_b") - shared))
        .select("a", "b")
    )
    groups = connected_components(settle(partners)).toDF("head", "team_id")
    teams = classes.join(groups, "head", "left").where("users > 1 or team_id is not null")
    members = users.join(teams.select("repos", F.coalesce("team_id", "head").alias("team_id")), "repos")
    sizes = members.groupBy("team_id").agg(F.count("*").alias("members"))
    return members.join(sizes, "team_id").select("user_id", "team_id", "members")
