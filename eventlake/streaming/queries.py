"""Streaming queries over typed events and raw lines.

Every query keeps its progress in a checkpoint folder: a restart resumes
after the last committed micro-batch, and a batch that was cut off is
replayed with the same rows.  Outputs are counts stored per batch (a replay
overwrites that batch's), an upserted table of one row per folder, or file
sinks (whose commit log makes each batch's files visible exactly once).

State is split into as many partitions as the cluster has cores (or
``state_partitions``), fixed when a checkpoint is first created, rather than
into the batch shuffle setting.  Counts that take late events however late are
stored per batch and need no state; the totals per day keep one row per day.
The watermarked hourly count instead bounds its state and drops what comes
later than the allowance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.calendar import event_date
from eventlake.functions.shards import shard_date
from eventlake.operators.activity import general_activity, user_count_rows
from eventlake.operators.parse import TIME_ONLY, classify_lines, events_of, rejects_of
from eventlake.schemas import COUNT_KEYS
from eventlake.session import prepare
from eventlake.streaming.partial import store_counts
from eventlake.streaming.upsert import upsert_partitions

HOURLY_KEYS = ["window_start", "event_type"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start(writer, spark, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes how many partitions its state
    is split into (kept in the checkpoint, so it only applies to a new one).
    The default is the cluster's parallelism, not the batch shuffle setting."""
    n = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def start_active_users(
    events: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Add the per-user daily counts of a stream of typed events to those
    under ``output``, late events included; ``read_counts`` sums them."""
    prepare(events.sparkSession)
    rows = user_count_rows(general_activity(events))
    writer = rows.writeStream.foreachBatch(store_counts(output, COUNT_KEYS, "count"))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def start_hourly_activity(
    events: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Add event counts per UTC hour and event type to those under ``output``,
    however late an event comes; ``read_counts`` sums them."""
    prepare(events.sparkSession)
    rows = events.where(F.col("created_at").isNotNull()).select(
        F.date_trunc("hour", "created_at").alias("window_start"), F.col("type").alias("event_type")
    )
    writer = rows.writeStream.foreachBatch(store_counts(output, HOURLY_KEYS, "events"))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def start_watermarked_hourly(
    events: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "2 hours",
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Hourly counts per event type, each window written once when the
    watermark (latest event time minus ``lateness``) passes its end; events
    later than that are dropped and the window's state is freed."""
    spark = prepare(events.sparkSession)
    counts = (
        events.where(F.col("created_at").isNotNull())
        .withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", "1 hour").alias("w"), F.col("type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events")
    )
    writer = (
        counts.writeStream.outputMode("append").format("parquet").option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(_trigger(writer, available_now, interval), spark, state_partitions)


def start_quarantine(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Route rejected raw lines (``line_id``, ``shard``, ``line``) to a
    Parquet quarantine as they land."""
    spark = prepare(lines.sparkSession)
    rejects = rejects_of(classify_lines(lines.select("line_id", "shard", "line"), TIME_ONLY))
    writer = (
        rejects.writeStream.outputMode("append").format("parquet").option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _start(_trigger(writer, available_now, interval), spark, state_partitions)


def start_day_totals(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert per-day event totals and the latest landing time of the day's
    lines into the table at ``output`` as lines land."""
    spark = prepare(lines.sparkSession)
    events = events_of(classify_lines(lines.select("line_id", "shard", "landed_at", "line"), TIME_ONLY), "landed_at")
    totals = events.groupBy(event_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.max("landed_at").alias("last_landed_at")
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(batch, output, ["day"], "day")

    writer = totals.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(_trigger(writer, available_now, interval), spark, state_partitions)
