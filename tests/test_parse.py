"""Parsing raw lines: reasons for rejects, typed fields and payload text.

Every line below is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

from collections import Counter

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlake.operators.parse import classify_lines, infer_event_schema, parse_events, quarantine_rejects
from eventlake.functions.shards import shard_date, shard_hour, shard_name, shard_start

GOOD = '{"id":"1","type":"PushEvent","created_at":"2022-04-01T00:00:00Z","actor":{"id":7,"login":"Ada"}}'
MALFORMED = [
    GOOD[:30],  # truncated
    "[" + GOOD + "]",  # an array, not an object
    '"text"',
    "42",
    "null",
    GOOD + GOOD,  # two objects
    GOOD + "," + GOOD,
    GOOD + " trailing",
    GOOD + "]",  # a stray bracket
    GOOD + "}",
    GOOD + ",{}] tail",  # an early ']' after a second object
]
BAD_TIME = [
    '{"id":"2"}',
    '{"id":"3","created_at":null}',
    '{"id":"4","created_at":1648771200}',
    '{"id":"5","created_at":""}',
    '{"id":"6","created_at":"not-a-time"}',
    '{"id":"7","created_at":"2022-04-31T10:00:00Z"}',
    '{"id":"8","created_at":"2022-04-05 25:61:00"}',
    '{"id":"9","created_at":"2022-04-01"}',
    '{"id":"10","created_at":{"t":"2022-04-01T00:00:00Z"}}',
]
BLANK = ["", "   ", "\t \t"]


def frame(spark, lines):
    return spark.createDataFrame(
        [(i, "2022-04-01-0.json.gz", line) for i, line in enumerate(lines)], "line_id bigint, shard string, line string"
    )


def test_reject_reasons(spark):
    lines = [GOOD, *MALFORMED, *BAD_TIME, *BLANK]
    got = {r.line_id: r.reason for r in quarantine_rejects(frame(spark, lines)).collect()}
    want = {i: "malformed" for i in range(1, 1 + len(MALFORMED))}
    want.update({i: "bad_time" for i in range(1 + len(MALFORMED), 1 + len(MALFORMED) + len(BAD_TIME))})
    assert got == want
    kinds = classify_lines(frame(spark, lines)).where("blank").count()
    assert kinds == len(BLANK)
    assert [r.line_id for r in parse_events(frame(spark, lines), "line_id").collect()] == [0]


def test_typed_fields_and_payload_text(spark):
    line = json.dumps(
        {
            "id": "11",
            "type": "PushEvent",
            "created_at": "2022-04-01T02:30:00+02:00",
            "actor": {"id": "12", "login": "Bob[bot]", "avatar_url": "https://example.test/a/12"},
            "repo": {"id": 2**40, "name": "demo/r", "url": "https://example.test/r"},
            "public": "yes",
            "payload": {"n": 1, "f": 2.5, "b": True, "z": None, "o": {"x": "é\n"}, "a": [1, "two"], "s": " Spaced "},
            "unknown": {"ignored": True},
        },
        ensure_ascii=True,
    )
    (row,) = parse_events(frame(spark, [line]), "line_id").collect()
    assert row.created_at == dt.datetime(2022, 4, 1, 0, 30)
    assert row.actor.id is None and row.actor.login == "Bob[bot]"
    assert row.repo.id == 2**40
    assert row.public is None and row.org is None
    assert row.payload == {"n": "1", "f": "2.5", "b": "true", "z": None, "o": '{"x":"é\\n"}', "a": '[1,"two"]', "s": " Spaced "}


def test_infer_event_schema_merges_payload_shapes(spark):
    lines = [
        '{"type":"PushEvent","created_at":"2022-04-01T00:00:00Z","payload":{"size":1}}',
        '{"type":"WatchEvent","created_at":"2022-04-01T00:00:00Z","payload":{"action":"started"}}',
        "not json",
        "",
    ]
    out = infer_event_schema(frame(spark, lines)).collect()
    merged = [r for r in out if r.all_types]
    assert len(merged) == 1 and merged[0].lines == 2
    assert "size" in merged[0].schema and "action" in merged[0].schema
    rows = {r.event_type: (r.lines, r.schema) for r in out if not r.all_types}
    assert set(rows) == {"PushEvent", "WatchEvent"}
    assert "action" not in rows["PushEvent"][1]


def test_shard_name_functions(spark):
    names = ["2022-04-01-0.json.gz", "2022-04-01-9.json.gz", "2022-04-01-10.json.gz", "2022-04-30-23.json.gz"]
    df = spark.createDataFrame([(n,) for n in names], "shard string")
    out = df.select(
        "shard",
        shard_date("shard").alias("d"),
        shard_hour("shard").alias("h"),
        shard_start("shard").alias("s"),
    ).collect()
    for r in out:
        assert r.s == dt.datetime.combine(r.d, dt.time(r.h))
    back = df.select(shard_name(shard_date("shard"), shard_hour("shard")).alias("n")).collect()
    assert [r.n for r in back] == names
    ordered = [r.shard for r in df.orderBy(shard_start("shard")).collect()]
    assert ordered == names


def test_payload_map_keeps_text_and_characters(spark):
    from eventlake.functions.lines import payload_map

    text = json.dumps({"a": {"t": "🚀 x"}, "b": "🐛", "c": None, "d": [1.5, True]}, ensure_ascii=True)
    (row,) = spark.createDataFrame([(text,)], "p string").select(payload_map("p").alias("m")).collect()
    assert row.m == {"a": '{"t":"🚀 x"}', "b": "🐛", "c": None, "d": "[1.5,true]"}


def test_strict_quarantine_fails_on_a_reject(spark):
    import pytest

    with pytest.raises(Exception, match="rejected archive line"):
        quarantine_rejects(frame(spark, [GOOD, MALFORMED[0]]), strict=True).collect()
    assert quarantine_rejects(frame(spark, [GOOD, ""]), strict=True).count() == 0


def test_text_fields_of_another_json_type_read_as_null(spark):
    line = json.dumps(
        {"id": 5, "type": {"k": 1}, "created_at": "2022-04-01T00:00:00Z",
         "actor": {"id": 7, "login": True, "url": "https://example.test/u/7"}, "repo": {"id": 1, "name": ["x"]}}
    )
    (row,) = parse_events(frame(spark, [line]), "line_id").collect()
    assert row.id is None and row.type is None
    assert row.actor.id == 7 and row.actor.login is None and row.actor.url == "https://example.test/u/7"
    assert row.repo.id == 1 and row.repo.name is None


def test_plain_payload_text_keeps_escape_like_characters(spark):
    # A made-up message that literally contains backslash-u text.
    text = json.dumps({"msg": "see \\uD83D\\uDE80 here", "nested": {"t": "🚀"}}, ensure_ascii=True)
    line = json.dumps({"id": "1", "created_at": "2022-04-01T00:00:00Z"})[:-1] + ',"payload":' + text + "}"
    (row,) = parse_events(frame(spark, [line]), "line_id").collect()
    assert row.payload == {"msg": "see \\uD83D\\uDE80 here", "nested": '{"t":"🚀"}'}


def test_only_standard_json_is_an_event(spark):
    # Made-up lines: single quotes, a bare NaN, and a plain one.
    lines = [
        "{'id':'1','created_at':'2022-04-01T10:00:00Z'}",
        '{"id":"2","created_at":"2022-04-01T10:00:00Z","payload":{"size":NaN}}',
        '{"id":"3","created_at":"2022-04-01T10:00:00Z","payload":{"size":1}}',
    ]
    df = spark.createDataFrame([(k, "2022-04-01-10.json.gz", x) for k, x in enumerate(lines)], "line_id long, shard string, line string")
    assert [(r.line_id, r.reason) for r in quarantine_rejects(df).orderBy("line_id").collect()] == [(0, "malformed"), (1, "malformed")]
    assert [r.id for r in parse_events(df).collect()] == ["3"]


def test_instants_with_short_offsets_or_without_seconds(spark):
    from eventlake.functions.calendar import parse_instant

    texts = {
        "2022-04-01T10:00Z": 10, "2022-04-01T10:00:00+02": 8, "2022-04-01T10:00+02:30": 7, "2022-04-01T10:00:00.5Z": 10,
        "2022-04-01T10:00:00": None, "2022-04-01": None, "2022-04-31T10:00:00Z": None, "2022-04-01T25:00Z": None, "": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.hour(parse_instant("t")))
    assert dict(df.collect()) == texts


def test_payload_numbers_keep_their_text(spark):
    from eventlake.functions.lines import payload_map

    payload = (
        '{"a": 1.10, "b":1e5, "c" : 0.1234567890123456789, "d":[-0, 1.50,{"x": 2E-3}], "e": "say \\"n\\": 1.10, ok",'
        ' "f": {"1.10": "1.10", "n": 12345678901234567890}, "g": -0.0, "h": 7}'
    )
    want = {
        "a": "1.10", "b": "1e5", "c": "0.1234567890123456789", "d": '[-0,1.50,{"x":2E-3}]', "e": 'say "n": 1.10, ok',
        "f": '{"1.10":"1.10","n":12345678901234567890}', "g": "-0.0", "h": "7",
    }
    line = '{"created_at":"2022-04-01T00:00:00Z","type":"PushEvent","actor":{"id":5},"payload":%s}' % payload
    rows = [(1, "s", line), (2, "s", line.replace("1.10,", "01.10,", 1))]
    events = parse_events(spark.createDataFrame(rows, "line_id long, shard string, line string"), "line_id").collect()
    assert [(e.line_id, e.actor.id, e.payload) for e in events] == [(1, 5, want)]  # 01.10 is not JSON
    assert spark.createDataFrame([(payload,)], "p string").select(payload_map("p")).first()[0] == want


def test_schema_drift_against_a_plain_search(spark):
    import json

    from eventlake.operators.drift import schema_drift

    # Made-up lines with unknown keys, values of wrong types, repeated keys and text that is not one object.
    lines = [
        '{"id":"1","type":5,"created_at":null,"new":null,"actor":{"id":"7","login":"a","Login":"b"},"repo":[1],"org":null}',
        '{"id":"1","id":2,"public":"yes","payload":"x","actor":{"id":5.0,"url":true},"repo":{"id":9223372036854775808,"name":{}}}',
        '{"id":"1","actor":{"id":1e3},"org":{"id":3,"display_login":"x"},"extra":{"a":[1]}}',
        '{"id":1} {"id":2}', "[1]", "", "   ", '{"id":1', '{"id":"1","repo":{"id":-5,"id":"6"}}', '{"id":3}', '{"id":4},"x"',
    ] * 2
    rows = [(f"2022-04-0{1 + n % 2}-{n % 24}.json.gz", line) for n, line in enumerate(lines + lines[:1])]
    known = {"id": str, "type": str, "created_at": str, "public": bool, "payload": dict, "actor": dict, "repo": dict, "org": dict}
    person = {"avatar_url": str, "gravatar_id": str, "login": str, "url": str, "id": int}
    nested = {"actor": person | {"display_login": str}, "org": person, "repo": {"name": str, "url": str, "id": int}}
    names = {str: "string", bool: "boolean", dict: "object", list: "array", int: "number", float: "number", type(None): "null"}
    want = Counter()
    for shard, line in rows:
        try:
            event = json.loads(line)
        except ValueError:
            continue
        if not isinstance(event, dict):
            continue
        for parent, value, keys in [(None, event, known), *((p, event.get(p), k) for p, k in nested.items())]:
            for key, x in value.items() if isinstance(value, dict) else ():
                right = type(x) is keys.get(key) and not (type(x) is int and abs(x) > 2**63 - 1)
                if key not in keys or (x is not None and not right):
                    want[shard[:10], parent, key, "wrong_type" if key in keys else "unknown", names[type(x)]] += 1
    found = schema_drift(spark.createDataFrame(rows, "shard string, line string")).collect()
    assert Counter({(str(r[0]), *r[1:5]): r.lines for r in found}) == want
    assert len(found) == len(want)


def test_analysts_call_calendar_functions_in_sql(spark):
    from eventlake.operators.activity import activity_sql, general_activity

    lines = [(n, "s", '{"type":"PushEvent","created_at":"2022-04-0%dT2%d:30:00Z"}' % (1 + n % 2, n % 3)) for n in range(6)]
    facts = general_activity(parse_events(spark.createDataFrame(lines, "line_id long, shard string, line string")))
    query = """SELECT event_day(created_at) AS d, event_weekday(created_at) AS w, max(event_hour(created_at)) AS h, count(*) AS n
               FROM activity_facts GROUP BY ALL ORDER BY d"""
    assert [tuple(r) for r in activity_sql(facts, query).collect()] == [
        ("2022-04-01", "Friday", 22, 3), ("2022-04-02", "Saturday", 22, 3)
    ]
