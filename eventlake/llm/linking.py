"""Find the groups that similar rows form, comparing most rows of a bucket with a few of its members only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import settle
from eventlake.operators.components import connected_components

# So many nodes at most become centres of one group in a round, each in a part of its buckets.
CENTRES = 4
# Rounds spare large groups the comparison of all pairs.  Most links come in the first one.
ROUNDS = 2


def linked_groups(
    members: DataFrame,
    may_match: str,
    confirm: Callable[[DataFrame], DataFrame],
    rounds: int = ROUNDS,
    details: DataFrame | None = None,
    details_match: str = "true",
) -> DataFrame:
    """(node, component) of the nodes that confirmed links connect; nodes without links may be absent.

    ``members`` has rows (``bucket``, ``node``, ``facts``), a node at most once
    per bucket: nodes that may be similar share a bucket.  ``may_match`` is a cheap condition on ``facts``
    and ``centre`` (the facts of the node compared with), and ``confirm`` keeps
    the similar ones of candidate pairs (a, b).

    A round compares the members of a bucket with one of them, its centre, so
    its candidates stay in proportion to the rows however large a bucket is.
    The first centre is the node that meets most others, the likeliest to be
    close to its whole group.  Then buckets that still hold several components
    take members of their smallest ones as centres, which are those that the
    large groups have not reached.  After ``rounds``, or one that finds no link,
    all pairs of a bucket that are neither connected nor compared yet are
    candidates, so the result does not depend on the rounds.  Each such pair is
    one row, however many buckets it shares, and only if ``may_match`` holds.
    Here ``details``, a row (``node``, ``detail``) for every node, can tell more
    pairs apart than the facts, of which each bucket has a copy:
    ``details_match`` is a condition on ``detail`` and ``others_detail`` as well.
    """
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    all_buckets = settle(members.join(shared, "bucket"))
    members = all_buckets.withColumn("component", F.col("node"))
    key, order, tie = ["node"], -F.sum("size"), F.col("node")
    links = groups = None
    for _ in range(rounds):
        ranked = members.join(members.groupBy(*key).agg(order.alias("order")), key)
        first = F.min(F.struct("order", tie.alias("tie"), "node", "facts", "component"))
        centres = settle(
            ranked.groupBy("bucket")
            .agg(first.alias("f"))
            .select("bucket", F.col("f.node").alias("a"), F.col("f.facts").alias("centre"), F.col("f.component").alias("group"))
        )
        pairs = members.join(centres, "bucket").where(f"component != group and {may_match}")
        found = settle(confirm(settle(pairs.select("a", F.col("node").alias("b")).distinct())))
        none_found = found.isEmpty()
        links = found if links is None else links.unionByName(found)
        if groups is None or not none_found:
            groups = connected_components(links)
        # A centre has met its whole bucket, so links not seen yet are among the others.
        met = centres.select("bucket", F.col("a").alias("node"))
        members = (
            members.join(met, ["bucket", "node"], "left_anti")
            .join(groups.toDF("node", "joined"), "node", "left")
            .select("bucket", "node", "facts", F.coalesce("joined", "component").alias("component"))
        )
        split = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = settle(members.join(split.where("low != high").select("bucket"), "bucket"))
        if none_found:
            break
        key, order, tie = ["bucket", "component"], F.count("*"), F.xxhash64("node", F.pmod("bucket", F.lit(CENTRES)))
    if members.isEmpty():
        return groups
    # A pair that shares several buckets is compared in the smallest one.  If that is no longer here
    # for both, they have been compared or connected before.
    held = all_buckets.join(members.select("node").distinct(), "node").groupBy("node").agg(F.collect_list("bucket").alias("held"))
    held = held.withColumn("detail", F.lit(None)) if details is None else held.join(details, "node")
    left = settle(members.join(held, "node")).select("bucket", "node", "facts", "component", "held", "detail")
    others = left.toDF("bucket", "a", "centre", "group", "others_held", "others_detail")
    pairs = left.join(others, "bucket").where(
        f"""group < component and {may_match} and {details_match}
            and bucket = array_min(array_intersect(held, others_held))"""
    )
    found = settle(confirm(settle(pairs.select("a", F.col("node").alias("b")))))
    return groups if found.isEmpty() else connected_components(links.unionByName(found))
