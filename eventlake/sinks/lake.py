"""The raw lake and the typed columnar copy.

The raw lake keeps archive lines byte for byte as gzip text in the folders
``YYYY/YYYY-MM/YYYY-MM-DD/shard_hour=H``.  Gzip files are one task each, so a
busy hour is split into several files, and a day is read by many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.shards import shard_date, shard_hour, shard_name
from eventlake.operators.parse import EVENT_FIELDS, parse_events
from eventlake.session import run_together
from eventlake.sources.files import stored_files
from eventlake.sources.lines import lines_of_period

_LAKE_DDL = "year string, month string, load_date date, shard_hour bigint, line string"


def lake_folder(lake: str, day: dt.date) -> str:
    """The folder of one load date's lines."""
    return f"{lake.rstrip('/')}/{day:%Y}/{day:%Y-%m}/{day:%Y-%m-%d}"


def land_raw(lines: DataFrame, lake: str, load_dates: Iterable[dt.date] | None = None) -> None:
    """Store shard lines (``shard``, ``line``) in the raw lake.

    Each of ``load_dates`` (default: the dates in ``lines``) is written by
    itself, several at a time, and replaces what its folder held; other dates
    are left alone.
    """
    if load_dates is None:
        load_dates = [r[0] for r in lines.select(shard_date("shard")).distinct().collect()]

    def land(day: dt.date) -> None:
        hours = lines_of_period(lines, day, day).select("line", shard_hour("shard").alias("shard_hour"))
        # Lines are split on LF only, so a CR inside a line survives the round trip.
        hours.hint("rebalance", "shard_hour").write.partitionBy("shard_hour").mode("overwrite").option(
            "lineSep", "\n"
        ).text(lake_folder(lake, day), compression="gzip")

    run_together(lines.sparkSession, [partial(land, day) for day in sorted(set(load_dates))])


def _read_folders(spark: SparkSession, folders: str) -> DataFrame:
    """Lines of the lake folders that match a glob, with what their paths say."""
    if not stored_files(spark, folders):
        return spark.createDataFrame([], _LAKE_DDL)
    path = F.col("_metadata.file_path")
    day = F.regexp_extract(path, r"/(\d{4}-\d\d-\d\d)/shard_hour=\d+/[^/]*$", 1)
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folders).select(
        F.substring(day, 1, 4).alias("year"),
        F.substring(day, 1, 7).alias("month"),
        day.cast("date").alias("load_date"),
        F.regexp_extract(path, r"/shard_hour=(\d+)/[^/]*$", 1).cast("long").alias("shard_hour"),
        F.col("value").alias("line"),
    )


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Lines of the raw lake with their year, month, load date and shard hour."""
    return _read_folders(spark, f"{lake.rstrip('/')}/*/*/*")


def read_raw_period(spark: SparkSession, lake: str, start: dt.date, end: dt.date) -> DataFrame:
    """Lines of the raw lake landed for load dates [start, end]; only the
    folders of those days are listed and read."""
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    if not days:
        return spark.createDataFrame([], _LAKE_DDL)
    return _read_folders(spark, f"{lake.rstrip('/')}/*/*/{{{','.join(map(str, days))}}}")


def lake_lines(spark: SparkSession, lake: str, start, end) -> DataFrame:
    """Lines of the raw lake for load dates [start, end] in the shape the loads
    take (``line_id`` null, ``shard`` rebuilt from date and hour, ``line``)."""
    return read_raw_period(spark, lake, start, end).select(
        F.lit(None).cast("long").alias("line_id"),
        shard_name("load_date", "shard_hour").alias("shard"),
        "line",
    )


def rewrite_typed(lines: DataFrame, target: str, files: int = 24) -> None:
    """Write the events of the lines as a typed Parquet copy in ``files`` files."""
    if files < 1:
        raise ValueError("files must be positive")
    parse_events(lines).repartition(files).write.mode("overwrite").parquet(target)


def read_typed(spark: SparkSession, target: str) -> DataFrame:
    """The typed copy in the event schema's column order."""
    return spark.read.parquet(target).select(*EVENT_FIELDS)
