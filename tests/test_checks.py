"""Shard, run and event checks on small tables made up for the tests
(shards, outages, load attempts and events alike)."""

from __future__ import annotations

import datetime as dt


from eventlake.operators import quality, runs, shards
from tests.fixtures import EDGE_LINES, lines_df

D1, D2 = dt.date(2022, 4, 1), dt.date(2022, 4, 2)


def test_missing_hours_and_outages(spark):
    lines = lines_df(spark)
    missing = shards.missing_hours(lines, D1, D2)
    present = {(s[:10], int(s[11:].split(".")[0])) for _, s, _ in EDGE_LINES}
    assert missing.count() + len(present) == 48
    assert not {(str(r.load_date), r.shard_hour) for r in missing.collect()} & present
    outages = spark.createDataFrame(
        [
            (2, dt.datetime(2022, 4, 1, 1), dt.datetime(2022, 4, 1, 5), "made-up gap"),
            (1, dt.datetime(2022, 4, 1, 3), dt.datetime(2022, 4, 1, 4), "made-up overlap"),
        ],
        "outage_id bigint, starts_at timestamp, ends_at timestamp, note string",
    )
    gaps = {(str(r.load_date), r.shard_hour): r.outage_id for r in shards.unexpected_gaps(lines, outages, D1, D1).collect()}
    assert gaps[("2022-04-01", 1)] == 2
    assert gaps[("2022-04-01", 3)] == 1  # two outages cover it: the smaller id
    assert gaps[("2022-04-01", 5)] is None  # end is exclusive
    assert ("2022-04-01", 0) not in gaps


def test_reconcile_keeps_dates_without_events(spark):
    rows = EDGE_LINES + [(30, "2022-04-03-1.json.gz", "   "), (31, "2022-04-03-2.json.gz", "{broken")]
    counts = spark.createDataFrame(
        [(D1, D1, 1, "ada", "https://example.test/avatars/1", "PushEvent", 4)],
        "load_date date, day date, user_id bigint, username string, avatar_url string, event_type string, count bigint",
    )
    got = {str(r.load_date): (r.parsed_events, r.stored_events, r.matches) for r in shards.reconcile_loads(lines_df(spark, rows), counts).collect()}
    assert got == {"2022-04-01": (4, 4, True), "2022-04-02": (4, 0, False), "2022-04-03": (0, 0, True)}


def test_profile_counts_kinds_repeats_and_late_lines(spark):
    prof = {r.shard: r for r in shards.shard_profile(lines_df(spark)).collect()}
    p = prof["2022-04-02-10.json.gz"]
    assert (p.lines, p.blank_lines, p.rejected_lines, p.events, p.repeated_lines) == (5, 1, 2, 2, 1)
    assert prof["2022-04-02-0.json.gz"].late_events == 1
    for r in prof.values():
        assert r.lines == r.blank_lines + r.rejected_lines + r.events


def test_run_attempts_and_pending_days(spark):
    t = dt.datetime
    runs_df = spark.createDataFrame(
        [
            (1, D1, 1, "failed", t(2022, 4, 2, 8), t(2022, 4, 2, 8, 30)),
            (2, D1, 2, "success", t(2022, 4, 2, 9), t(2022, 4, 2, 9, 0, 1, 500000)),
            (3, D2, 1, "failed", t(2022, 4, 3, 8), t(2022, 4, 3, 8, 10)),
            (4, D2, 1, "running", t(2022, 4, 3, 8), None),
        ],
        "run_id bigint, logical_date date, try_number bigint, state string, started_at timestamp, ended_at timestamp",
    )
    att = {r.logical_date: r for r in runs.run_attempts(runs_df).collect()}
    assert (att[D1].attempts, att[D1].successes, att[D1].failures, att[D1].final_state) == (2, 1, 1, "success")
    assert att[D1].runtime_seconds == 1800 + 1.5
    assert att[D2].final_state == "running"  # same start: the larger run id
    pend = {r.logical_date: (r.attempts, r.last_state) for r in runs.pending_days(runs_df, D1, dt.date(2022, 4, 3)).collect()}
    assert pend == {D2: (2, "running"), dt.date(2022, 4, 3): (0, None)}


def test_dedup_orders_shards_by_hour_and_late_lag(spark):
    schema = "id string, type string, created_at timestamp, actor struct<id:bigint>, repo struct<id:bigint>, org struct<id:bigint>, shard string"
    ev = spark.createDataFrame(
        [
            ("1", "PushEvent", dt.datetime(2022, 4, 1, 8, 59), {"id": 1}, {"id": 10}, None, "2022-04-01-10.json.gz"),
            ("1", "PushEvent", dt.datetime(2022, 4, 1, 8, 59), {"id": 1}, {"id": 10}, None, "2022-04-01-9.json.gz"),
            ("2", "PushEvent", dt.datetime(2022, 3, 31, 23, 10), {"id": 2}, {"id": 10}, None, "2022-04-01-1.json.gz"),
        ],
        schema,
    )
    kept = {r.id: r.shard for r in quality.dedup_events(ev).collect()}
    assert kept == {"1": "2022-04-01-9.json.gz", "2": "2022-04-01-1.json.gz"}
    late = {(r.id, r.shard): (r.lag_hours, r.day_behind) for r in quality.late_events(ev).collect()}
    assert late == {
        ("1", "2022-04-01-10.json.gz"): (2, False),
        ("1", "2022-04-01-9.json.gz"): (1, False),
        ("2", "2022-04-01-1.json.gz"): (2, True),
    }
    dup = quality.duplicate_events(ev).collect()
    assert [(r.id, r.copies, r.shards) for r in dup] == [("1", 2, ["2022-04-01-10.json.gz", "2022-04-01-9.json.gz"])]


def test_empty_selections(spark):
    from eventlake.operators.activity import filter_event_types, filter_period, general_activity
    from eventlake.operators.parse import parse_events
    from eventlake.sources.lines import read_shards

    lines = lines_df(spark)
    assert read_shards(lines, D2, D1).count() == 0
    assert read_shards(lines, D2, D2).count() == 7
    facts = general_activity(parse_events(lines))
    assert filter_period(facts, D2, D1).count() == 0
    assert filter_period(facts, D1, D1).count() == 5  # the late event of load D2 counts on its own day
    assert filter_event_types(facts, []).count() == 0
    assert filter_event_types(facts, ["pushevent", " PushEvent"]).count() == 0
    assert filter_event_types(facts, ["WatchEvent"]).count() == 2
