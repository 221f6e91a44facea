"""Streams over made-up lines landing in several files: any batching and a
restart give the batch result, and nothing is counted twice."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventlake.operators.activity import active_users
from eventlake.operators.parse import parse_events, quarantine_rejects
from eventlake.session import scratch_path
from eventlake.streaming import (
    read_counts,
    start_active_users,
    start_day_totals,
    start_hourly_activity,
    start_quarantine,
)
from tests.conftest import norm
from tests.fixtures import EDGE_LINES

# Landing order: the lines of each shard land together, shard by shard.
SHARDS = sorted({s for _, s, _ in EDGE_LINES}, key=lambda s: (s[:10], int(s[11:].split(".")[0])))


def land(df, folder, shards):
    for shard in shards:
        df.where(F.col("shard") == shard).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_replaying_a_cut_off_batch_counts_its_rows_once(spark):
    from eventlake.streaming.partial import merge_counts, store_counts

    path, merged = scratch_path(spark, "partial"), scratch_path(spark, "merged")
    store = store_counts(path, ["k"], "n")
    first, second = (spark.createDataFrame([(k,) for k in keys], "k string") for keys in ("aab", "bc"))
    store(first, 0)
    store(second.limit(1), 1)  # what a batch may leave behind that died while writing
    store(second, 1)
    want = {"a": 2, "b": 2, "c": 1}
    assert dict(read_counts(spark, path, ["k"], "n").collect()) == want
    merge_counts(spark, path, merged, ["k"], "n")
    store_counts(merged, ["k"], "n")(first, 0)
    assert dict(read_counts(spark, merged, ["k"], "n").collect()) == {"a": 4, "b": 3, "c": 1}


def test_long_streams_keep_few_folders_and_survive_a_cut_off_merge(spark, monkeypatch):
    import glob

    from eventlake.streaming import partial

    path = scratch_path(spark, "levels")
    store, want = partial.store_counts(path, ["k"], "n", fan=3), Counter()
    write_mark, cuts = partial._write_mark, iter([True, False, False, True, False, True] + [False] * 99)

    def cut_off(*args):
        if next(cuts):
            raise RuntimeError("lost")
        write_mark(*args)

    monkeypatch.setattr(partial, "_write_mark", cut_off)
    for number in range(30):
        keys = ["a"] * (number % 3) + [str(number % 4)]
        batch = spark.createDataFrame([(k,) for k in keys], "k string").coalesce(1)
        while True:
            try:
                store(batch, number)
                break
            except RuntimeError:  # readers still see all earlier batches once, then the batch is repeated
                assert Counter(dict(read_counts(spark, path, ["k"], "n").collect())) == want
        want.update(keys)
        if number % 5 == 4:
            assert Counter(dict(read_counts(spark, path, ["k"], "n").collect())) == want
    store(batch, 29)  # a repeated batch
    assert Counter(dict(read_counts(spark, path, ["k"], "n").collect())) == want
    folders = glob.glob(f"{path.removeprefix('file:')}/counts/*/*")
    assert len(folders) <= 3 * 4
