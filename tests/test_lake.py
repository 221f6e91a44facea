"""Raw lake landing, the typed copy and repair of twice-appended loads."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from eventlake.operators.parse import parse_events
from eventlake.session import scratch_path
from eventlake.sinks.lake import land_raw, read_lake, read_typed, rewrite_typed
from tests.conftest import data_dir
from tests.fixtures import EDGE_LINES, lines_df

D2 = dt.date(2022, 4, 2)


def test_land_raw_keeps_lines_and_relanding_replaces_a_date(spark):
    lake = scratch_path(spark, "lake")
    odd = [(20, "2022-04-02-3.json.gz", "  {\"a\": 1}\r"), (21, "2022-04-02-3.json.gz", "   ")]
    lines = lines_df(spark, EDGE_LINES + odd)
    land_raw(lines, lake)
    got = Counter((str(r.load_date), r.shard_hour, r.line) for r in read_lake(spark, lake).collect())
    want = Counter((s[:10], int(s[11:].split(".")[0]), line) for _, s, line in EDGE_LINES + odd)
    assert got == want
    assert {r.year for r in read_lake(spark, lake).collect()} == {"2022"}
    # Land 2022-04-02 again with fewer shards: its rows are replaced, 2022-04-01 kept.
    again = lines_df(spark, [row for row in EDGE_LINES if row[1] == "2022-04-02-0.json.gz"])
    land_raw(again, lake, [D2])
    stored = read_lake(spark, lake)
    assert stored.where(F.col("load_date") == F.lit(D2)).count() == 2
    assert stored.where(F.col("load_date") != F.lit(D2)).count() == 4
    files = [f for _, _, fs in os.walk(lake.removeprefix("file:")) for f in fs if f.endswith(".gz")]
    assert files and all(f.endswith(".txt.gz") for f in files)


def test_rewrite_typed_writes_n_files_and_same_rows(spark):
    target = scratch_path(spark, "typed")
    lines = lines_df(spark)
    rewrite_typed(lines, target, files=3)
    parts = [f for f in os.listdir(target.removeprefix("file:")) if f.endswith(".parquet")]
    assert len(parts) == 3
    assert read_typed(spark, target).count() == parse_events(lines).count() == 8


def test_rewrite_typed_round_trips_every_row(spark):
    from tests.conftest import spark_rows

    lines = spark.read.parquet(f"{data_dir('sf0.01')}/shard_lines.parquet")
    target = scratch_path(spark, "typed_full")
    rewrite_typed(lines, target)
    files = [f for f in os.listdir(target.removeprefix("file:")) if f.endswith(".parquet")]
    assert len(files) == 24
    cols, got = spark_rows(read_typed(spark, target))
    want_cols, want = spark_rows(parse_events(lines))
    assert cols == want_cols and got == want
