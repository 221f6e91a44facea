"""Counts that a stream adds up: every micro-batch stores its own, readers sum them.

Folders are reused, so their number stays small however long a stream runs.  A
batch writes to one of ``fan`` places of level 0.  Once these are used up,
their sums go to one place of level 1 before the first is written again, and so
on, level by level.

A mark per level tells up to which batch its places are complete.  Readers take
a level's rows up to its mark and after that of the level above, so a batch or
merge that is cut off is either seen whole or not at all, and repeating it gives
the same sums.  Two marks take turns, so one is always there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.files import stored_files

# Places of a level.
FAN = 10
_LAST = "last_batch"


def _marks(spark: SparkSession, path: str) -> dict[int, int]:
    """Last batch that each level above 0 covers."""
    if not stored_files(spark, f"{path}/marks"):
        return {}
    return dict(spark.read.parquet(f"{path}/marks").groupBy("level").agg(F.max(_LAST)).collect())


def _write_mark(spark: SparkSession, path: str, level: int, turn: int, last: int) -> None:
    spark.range(1).select(F.lit(last).cast("long").alias(_LAST)).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/marks/level={level}/turn={turn % 2}"
    )


def _valid(marks: dict[int, int], levels: Sequence[int]):
    """Rows of ``levels`` that no higher level covers and no merge has left half written."""
    parts = []
    for level in levels:
        rows = F.col("level") == level
        if level:
            rows &= F.col(_LAST) <= marks.get(level, -2)
        if level + 1 in marks:
            rows &= F.col(_LAST) > marks[level + 1]
        parts.append(rows)
    return reduce(lambda a, b: a | b, parts)


def _merge(spark: SparkSession, path: str, keys: Sequence[str], value: str, level: int, done: int, fan: int) -> None:
    """Add up the ``done`` batches so far that ``level`` holds in one place of the level above."""
    marks = _marks(spark, path)
    if marks.get(level + 1, -2) >= done - 1:
        return  # a repeated batch whose merge had ended
    turn = done // fan ** (level + 1) - 1
    rows = spark.read.parquet(f"{path}/counts").where(_valid(marks, [level]))
    sums = rows.groupBy(*keys).agg(F.sum(value).alias(value)).withColumn(_LAST, F.lit(done - 1).cast("long"))
    sums.write.mode("overwrite").parquet(f"{path}/counts/level={level + 1}/place={turn % fan}")
    _write_mark(spark, path, level + 1, turn, done - 1)


def store_counts(path: str, keys: Sequence[str], value: str, fan: int = FAN) -> Callable[[DataFrame, int], None]:
    """A batch writer that counts the rows of each distinct ``keys`` under ``path``.

    Batches are numbered from 0 without gaps, as a stream does.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        level = 0
        while batch_id and batch_id % fan ** (level + 1) == 0:
            _merge(batch.sparkSession, path, keys, value, level, batch_id, fan)
            level += 1
        counts = batch.groupBy(*keys).agg(F.count("*").alias(value)).withColumn(_LAST, F.lit(batch_id).cast("long"))
        counts.write.mode("overwrite").parquet(f"{path}/counts/level=0/place={batch_id % fan}")

    return store


def read_counts(spark: SparkSession, path: str, keys: Sequence[str], value: str) -> DataFrame | None:
    """The sums over all batches stored so far; None before the first one."""
    if not stored_files(spark, f"{path}/counts"):
        return None
    marks = _marks(spark, path)
    rows = spark.read.parquet(f"{path}/counts").where(_valid(marks, [0, *sorted(marks)]))
    return rows.groupBy(*keys).agg(F.sum(value).alias(value))


def merge_counts(spark: SparkSession, path: str, target: str, keys: Sequence[str], value: str) -> None:
    """Write the sums of a stopped stream to ``target`` as what was there before its first batch.

    A new stream that starts after the rows seen so far can go on there.
    """
    counts = read_counts(spark, path, keys, value)
    if counts is not None:
        counts.withColumn(_LAST, F.lit(-1).cast("long")).write.mode("overwrite").parquet(f"{target}/counts/level=0/place=before")
