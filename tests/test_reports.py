"""Reports without a SQL statement: sketches within their error bounds,
the watermark's drop rule, tie handling, a brute-force check of parsing, and
the shape of the physical plans.

Rows built inside the tests (events, days, accounts) are made up for them.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from eventlake import jobs
from eventlake.operators import approx, communities, reports
from eventlake.operators.activity import general_activity
from eventlake.operators.parse import parse_events
from eventlake.streaming import start_watermarked_hourly
from tests.conftest import data_dir


def exact_users(facts):
    return {r.day: r.users for r in reports.distinct_actors_by_day(facts).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    facts = jobs._facts(spark, data_dir(scale))
    exact = exact_users(facts)
    est = {r.day: r.users for r in approx.approx_distinct_actors_by_day(facts).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, scale):
    facts = jobs._facts(spark, data_dir(scale))
    per = (
        facts.where(F.col("user.id").isNotNull())
        .groupBy("event_type", "day", F.col("user.id").alias("u"))
        .count()
        .groupBy("event_type")
        .agg(F.sort_array(F.collect_list("count")).alias("values"))
        .collect()
    )
    got = {r.event_type: r for r in approx.approx_user_count_quantiles(facts).collect()}
    for r in per:
        values, n = r["values"], len(r["values"])
        q = got[r.event_type]
        assert q.users == n
        for p, v in ((0.5, q.q50), (0.9, q.q90), (0.99, q.q99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i + 1 - p * n) for i in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_actors_include_the_bot(spark, scale):
    facts = jobs._facts(spark, data_dir(scale))
    n = facts.count()
    heavy = {r.user_id: r for r in approx.heavy_actors(facts).collect()}
    per = {r.uid: r["count"] for r in facts.groupBy(F.col("user.id").alias("uid")).count().collect() if r.uid is not None}
    assert {u for u, c in per.items() if c >= 0.01 * n} <= set(heavy)
    assert all(per[u] >= 0.009 * n for u in heavy)
    assert 2100000007 in heavy


def test_busiest_day_returns_all_ties(spark):
    rows = [(dt.datetime(2022, 4, d, 12), "PushEvent") for d in (1, 1, 2, 2, 3)]
    events = spark.createDataFrame(
        [(ts, t, None, None) for ts, t in rows], "created_at timestamp, type string, actor struct<id:bigint>, repo struct<id:bigint>"
    )
    facts = general_activity(events)
    assert sorted((r.day, r.events) for r in reports.busiest_day(facts).collect()) == [("2022-04-01", 2), ("2022-04-02", 2)]
    assert reports.busiest_day(facts.where(F.lit(False))).count() == 0


def _python_event(line: str):
    """Brute-force reading of one line, written independently of Spark."""
    if not line.strip():
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ts = obj.get("created_at")
    if not isinstance(ts, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)", ts):
        return None
    try:
        when = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return None

    def text(v):
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return json.dumps(v)
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    actor = obj.get("actor") if isinstance(obj.get("actor"), dict) else None
    uid = actor.get("id") if actor else None
    payload = obj.get("payload")
    def string(v):
        return v if isinstance(v, str) else None

    return (
        string(obj.get("id")),
        string(obj.get("type")),
        when.astimezone(dt.timezone.utc).replace(tzinfo=None),
        uid if isinstance(uid, int) and not isinstance(uid, bool) else None,
        string(actor.get("login")) if actor else None,
        tuple(sorted((k, text(v)) for k, v in payload.items())) if isinstance(payload, dict) else None,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_events_matches_brute_force(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/shard_lines.parquet")
    want = {}
    for r in lines.collect():
        e = _python_event(r.line)
        if e is not None:
            want[r.line_id] = e
    got = {}
    for r in parse_events(lines, "line_id").collect():
        got[r.line_id] = (
            r.id, r.type, r.created_at, r.actor.id if r.actor else None, r.actor.login if r.actor else None,
            tuple(sorted(r.payload.items())) if r.payload is not None else None,
        )
    assert got == want


def test_active_streaks_on_made_up_days(spark):
    days = {1: [1, 2, 3, 5, 6, 7, 7], 2: [10], 3: [2, 4, 5, 6, 20]}
    rows = [(dt.datetime(2022, 4, d, 9), "PushEvent", {"id": u}, None) for u, ds in days.items() for d in ds]
    rows.append((dt.datetime(2022, 4, 1, 9), "PushEvent", None, None))  # no actor: ignored
    events = spark.createDataFrame(rows, "created_at timestamp, type string, actor struct<id:bigint>, repo struct<id:bigint>")
    got = {r.user_id: (r.longest_streak, r.streak_start.day, r.streak_end.day, r.active_days)
           for r in reports.active_streaks(general_activity(events)).collect()}
    assert got == {1: (3, 1, 3, 6), 2: (1, 10, 10, 1), 3: (3, 4, 6, 5)}


def test_fact_columns_are_checked_before_use(spark):
    from eventlake.operators.activity import user_count_rows

    # Without a ``user`` column Spark would read ``user`` as the session user.
    bare = spark.createDataFrame([("2022-04-01", "PushEvent")], "day string, event_type string")
    with pytest.raises(ValueError, match="user"):
        user_count_rows(bare)


def test_similar_repos_of_busy_users_meet_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(communities, "TILE_STARS", 40)
    monkeypatch.setattr(communities, "SHARED_AT_ONCE", 30)
    # User 0 starred every repository; the others starred one of every user + 2.
    fans = {repo: {user for user in range(12) if user == 0 or repo % (user + 2) == 0} for repo in range(60)}
    stars = [("WatchEvent", (user,), (repo,), None) for repo in fans for user in fans[repo]] * 2 + [("WatchEvent", (99,), (77,), None)]
    events = spark.createDataFrame(stars, "type string, actor struct<id:bigint>, repo struct<id:bigint>, created_at timestamp")
    got = {(r.repo_id, r["rank"]): (r.similar_repo_id, r.shared_users, r.similarity) for r in communities.similar_repos(events, 4).collect()}
    want = {}
    for repo in fans:
        others = sorted((-len(fans[repo] & f) / len(fans[repo] | f), -len(fans[repo] & f), o) for o, f in fans.items() if o != repo)
        want |= {(repo, n): (o, -shared, -alike) for n, (alike, shared, o) in enumerate(others[:4], 1)}
    assert got == want
