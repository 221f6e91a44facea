"""Raw archive lines: hourly shard files or a stored table of their lines.

Selecting days works on the shard name, whose text starts with the date, so
a period becomes a string range on ``shard`` that reaches the Parquet scan as
a pushed filter instead of a computed-column predicate evaluated per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.shards import shard_date, shard_hour


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def lines_of_period(lines: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Lines of shards whose named date lies in [start, end], inclusive."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        return lines.where(F.lit(False))
    upper = (e + dt.timedelta(days=1)).isoformat()
    in_range = (F.col("shard") >= F.lit(s.isoformat())) & (F.col("shard") < F.lit(upper))
    return lines.where(in_range & shard_date("shard").between(F.lit(s), F.lit(e)))


def read_shards(lines: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One line set for the shards of [start, end], each line tagged with the
    load date and hour its shard name gives; blank and repeated lines kept."""
    return lines_of_period(lines, start, end).select(
        "line_id",
        shard_date("shard").alias("load_date"),
        shard_hour("shard").alias("shard_hour"),
        "line",
    )


def read_shard_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read hourly shard files ('YYYY-MM-DD-H.json.gz') as lines with their shard name.

    Gzip is not splittable, so each file is one task: keep the archive's
    hourly files separate rather than concatenating a day into one file.
    """
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("shard"),
        F.col("value").alias("line"),
    )


def spread(lines: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread lines over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when the input yields fewer.

    Parsing JSON is the costly step of every load.  Gzip shards and files of
    one row group are read by one task each, so a day's input can arrive in
    fewer partitions than there are cores; one round-robin shuffle of the raw
    lines then lets every core parse.  Input that is already split finely
    enough is returned unchanged, with no shuffle.
    """
    try:
        want = min_partitions or lines.sparkSession.sparkContext.defaultParallelism
        have = lines.rdd.getNumPartitions()
    except PySparkAttributeError:
        # A session without direct access to partitions (a Spark Connect
        # client): leave the plan as it is.
        return lines
    return lines if have >= want else lines.repartition(want)
