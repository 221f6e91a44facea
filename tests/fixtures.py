"""Small shard-line tables built by the tests.

All accounts, repositories and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

LINES_DDL = "line_id bigint, shard string, landed_at timestamp, line string"


def actor(uid: int, login: str) -> dict:
    return {
        "id": uid,
        "login": login,
        "display_login": login.removesuffix("[bot]"),
        "gravatar_id": "",
        "url": f"https://example.test/users/{uid}",
        "avatar_url": f"https://example.test/avatars/{uid}",
    }


def event(eid, created_at, etype, who, repo_id=10, **extra) -> str:
    body = {"id": str(eid), "type": etype, "created_at": created_at, "public": True}
    if who is not None:
        body["actor"] = who
    body["repo"] = {"id": repo_id, "name": f"demo/r{repo_id}", "url": f"https://example.test/repos/{repo_id}"}
    body["payload"] = {"size": 1, "commits": [{"sha": "abc"}]}
    body.update(extra)
    return json.dumps(body, separators=(",", ":"))


def landed(shard: str) -> dt.datetime:
    day = dt.date.fromisoformat(shard[:10])
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(8, 30))


# Edge cases: start and end of day, a count above one, an unpadded hour, a
# rename, a late event, a null actor, an id above 2^31, a repeated line, a
# bad time, a truncated line and a blank line.
EDGE_LINES = [
    (1, "2022-04-01-0.json.gz", event(1, "2022-04-01T00:00:00Z", "PushEvent", actor(1, "ada"))),
    (2, "2022-04-01-0.json.gz", event(2, "2022-04-01T00:30:00Z", "PushEvent", actor(1, "ada"))),
    (3, "2022-04-01-9.json.gz", event(3, "2022-04-01T09:00:00Z", "WatchEvent", actor(2, "bo"))),
    (4, "2022-04-01-23.json.gz", event(4, "2022-04-01T23:59:59Z", "PushEvent", actor(1, "ada2"))),
    (5, "2022-04-02-0.json.gz", event(5, "2022-04-01T23:59:58Z", "PushEvent", actor(1, "ada"))),
    (6, "2022-04-02-0.json.gz", event(6, "2022-04-02T00:00:00Z", "WatchEvent", None)),
    (7, "2022-04-02-10.json.gz", event(7, "2022-04-02T10:00:00Z", "PushEvent", actor(3000000000, "big"))),
    (8, "2022-04-02-10.json.gz", event(7, "2022-04-02T10:00:00Z", "PushEvent", actor(3000000000, "big"))),
    (9, "2022-04-02-10.json.gz", event(8, "not-a-time", "PushEvent", actor(2, "bo"))),
    (10, "2022-04-02-10.json.gz", event(9, "2022-04-02T10:05:00Z", "PushEvent", actor(2, "bo"))[:40]),
    (11, "2022-04-02-10.json.gz", ""),
]

# (load_date, day, user_id, username, event_type, count) expected of the loads.
EDGE_COUNTS = {
    ("2022-04-01", "2022-04-01", 1, "ada", "PushEvent", 2),
    ("2022-04-01", "2022-04-01", 1, "ada2", "PushEvent", 1),
    ("2022-04-01", "2022-04-01", 2, "bo", "WatchEvent", 1),
    ("2022-04-02", "2022-04-01", 1, "ada", "PushEvent", 1),
    ("2022-04-02", "2022-04-02", None, None, "WatchEvent", 1),
    ("2022-04-02", "2022-04-02", 3000000000, "big", "PushEvent", 2),
}


def lines_df(spark: SparkSession, rows=EDGE_LINES) -> DataFrame:
    return spark.createDataFrame([(i, s, landed(s), line) for i, s, line in rows], LINES_DDL)


def count_set(df: DataFrame) -> set:
    return {
        (str(r["load_date"]), str(r["day"]), r["user_id"], r["username"], r["event_type"], r["count"])
        for r in df.collect()
    }
