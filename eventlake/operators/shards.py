"""Shard-level checks run before and after a load: which archive hours are
missing, which of them are known outages, what each shard holds, and whether
the stored counts agree with the raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.lines import is_blank
from eventlake.functions.shards import lake_month, lake_path, lake_year, shard_date, shard_hour, shard_start
from eventlake.operators.parse import TIME_ONLY, classify_lines
from eventlake.sources.files import stored_files
from eventlake.sources.lines import lines_of_period


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def hour_grid(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every (load_date, shard_hour) of [start, end]: 24 rows per date, generated on the executors."""
    n = max((end - start).days + 1, 0)
    return spark.range(n * 24).select(
        F.date_add(F.lit(start), (F.col("id") / 24).cast("int")).alias("load_date"),
        (F.col("id") % 24).alias("shard_hour"),
    )


def present_hours(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct (load_date, shard_hour) with at least one line in [start, end]."""
    return (
        lines_of_period(lines, start, end)
        .select(shard_date("shard").alias("load_date"), shard_hour("shard").alias("shard_hour"))
        .distinct()
    )


def missing_hours(lines: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Hours of [start, end] for which no shard has any line."""
    s, e = _as_date(start), _as_date(end)
    grid = hour_grid(lines.sparkSession, s, e)
    return grid.join(present_hours(lines, s, e), on=["load_date", "shard_hour"], how="left_anti")


def outage_hours(outages: DataFrame) -> DataFrame:
    """Each hour start lying in an outage's [starts_at, ends_at), with the
    smallest outage id covering it.  Turning intervals into hours makes the
    lookup an equi-join instead of a range join."""
    first = F.date_trunc("hour", F.col("starts_at"))
    first = F.when(first < F.col("starts_at"), first + F.expr("INTERVAL 1 HOUR")).otherwise(first)
    last = F.col("ends_at") - F.expr("INTERVAL 1 MICROSECOND")
    hours = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))
    return (
        outages.select("outage_id", F.explode(hours).alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.min("outage_id").alias("outage_id"))
    )


def unexpected_gaps(lines: DataFrame, outages: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Missing hours of [start, end], each with the known outage explaining it,
    or a null outage id for a gap that needs a new download."""
    missing = missing_hours(lines, start, end).withColumn(
        "hour_start", F.timestamp_seconds(F.unix_date("load_date").cast("long") * 86400 + F.col("shard_hour") * 3600)
    )
    return missing.join(outage_hours(outages), on="hour_start", how="left").select(
        "load_date", "shard_hour", "outage_id"
    )


def shard_keys(lines: DataFrame) -> DataFrame:
    """Per distinct shard name: load date, hour and raw-lake path parts."""
    shards = lines.select("shard").distinct()
    d = shard_date("shard")
    return shards.select(
        "shard",
        d.alias("load_date"),
        shard_hour("shard").alias("shard_hour"),
        lake_year(d).alias("year"),
        lake_month(d).alias("month"),
        lake_path(d).alias("path"),
    )


def shard_profile(lines: DataFrame) -> DataFrame:
    """Per shard: lines by kind (blank, rejected, events), repeated lines,
    late events and the range of event times.

    Repeats are found by grouping each shard's lines on a SHA-256 digest of
    the text, so the shuffle carries 32 bytes per line instead of the line.
    """
    classified = classify_lines(lines.select("shard", "line"), TIME_ONLY)
    event = ~F.col("blank") & F.col("reject").isNull()
    created = F.when(event, F.col("event.created_at"))
    late = event & (F.col("event.created_at") < shard_start("shard"))
    per_line = classified.select(
        "shard",
        F.sha2(F.col("line"), 256).alias("digest"),
        F.col("blank").cast("long").alias("blank"),
        F.col("reject").isNotNull().cast("long").alias("rejected"),
        event.cast("long").alias("event"),
        late.cast("long").alias("late"),
        created.alias("created"),
    )
    per_text = per_line.groupBy("shard", "digest").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("blank").alias("blank"),
        F.sum("rejected").alias("rejected"),
        F.sum("event").alias("events"),
        F.sum("late").alias("late"),
        F.min("created").alias("min_created_at"),
        F.max("created").alias("max_created_at"),
    )
    return per_text.groupBy("shard").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum("blank").cast("long").alias("blank_lines"),
        F.sum("rejected").cast("long").alias("rejected_lines"),
        F.sum("events").cast("long").alias("events"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
        F.sum("late").cast("long").alias("late_events"),
        F.min("min_created_at").alias("min_created_at"),
        F.max("max_created_at").alias("max_created_at"),
    )


def parsed_events_per_load(lines: DataFrame) -> DataFrame:
    """Events parsed from the raw lines, per load date named by the shard;
    a date whose lines are all blank or rejected has 0."""
    classified = classify_lines(lines.select("shard", "line"), TIME_ONLY)
    event = ~F.col("blank") & F.col("reject").isNull()
    return (
        classified.groupBy(shard_date("shard").alias("load_date"))
        .agg(F.count(F.when(event, F.lit(1))).alias("parsed_events"))
        .where(F.col("load_date").isNotNull())
    )


def reconcile_loads(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Per load date: events parsed from raw lines against the stored total of
    count (every stored row, repeats included); ``matches`` when equal."""
    stored = counts.groupBy("load_date").agg(F.sum("count").alias("stored_events"))
    both = parsed_events_per_load(lines).join(stored, on="load_date", how="full")
    parsed = F.coalesce(F.col("parsed_events"), F.lit(0)).cast("long")
    kept = F.coalesce(F.col("stored_events"), F.lit(0)).cast("long")
    return both.select(
        "load_date", parsed.alias("parsed_events"), kept.alias("stored_events"), (parsed == kept).alias("matches")
    )


def short_shards(lines: DataFrame, percent: int = 50) -> DataFrame:
    """Shards with fewer lines than ``percent`` of the median of all shards at the same hour and day of the week.

    Blank lines don't count; a shard that holds nothing else has 0 lines.
    """
    per_shard = (
        lines.groupBy("shard").agg(F.count_if(~is_blank("line")).alias("lines"))
        .withColumns({"load_date": shard_date("shard"), "shard_hour": shard_hour("shard")})
        .withColumn("day_of_week", F.dayofweek("load_date"))
    )
    slot = ["day_of_week", "shard_hour"]
    usual = per_shard.groupBy(*slot).agg(F.median("lines").alias("usual_lines"))
    return (
        per_shard.join(usual, slot)
        .where(100 * F.col("lines") < percent * F.col("usual_lines"))
        .select("shard", "load_date", "shard_hour", "lines", "usual_lines")
    )


# Compressed files below this size may hold no line at all; they alone are opened.
SMALL_FILE = 4096


def missing_stored_hours(spark: SparkSession, folder: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Hours of [start, end] without a line in a folder of hourly shard files or in the raw lake.

    Names and sizes of the files tell nearly everything, so a gap is found
    without reading the archive.  An hour whose files hold no line is missing too.
    """
    s, e = _as_date(start), _as_date(end)
    grid = hour_grid(spark, s, e)
    if not stored_files(spark, folder):
        return grid
    hour_of = r"(\d{4}-\d\d-\d\d)(?:/shard_hour=|-)(\d{1,2})(?:/[^/]*|\.json\.gz)$"

    def hours(path: str) -> list:
        return [
            F.regexp_extract(path, hour_of, 1).try_cast("date").alias("load_date"),
            F.regexp_extract(path, hour_of, 2).try_cast("long").alias("shard_hour"),
        ]

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    large = files.where(F.col("length") >= SMALL_FILE).select(*hours("path"))
    small = (
        spark.read.option("recursiveFileLookup", "true").text(folder)
        .where(F.col("_metadata.file_size") < SMALL_FILE)
        .select(*hours("_metadata.file_path"))
    )
    return grid.join(large.unionByName(small).distinct(), ["load_date", "shard_hour"], "left_anti")
