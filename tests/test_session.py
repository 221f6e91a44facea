"""Stored steps: their rows stay, their shuffle files do not."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from eventlake.session import FREE_SHUFFLES, settle


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(k).getName() for k in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_stored_step_frees_its_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    rows = settle(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    for _ in range(50):  # files are removed in the background
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert sorted(tuple(row) for row in rows.collect()) == [(k, 143 if k < 6 else 142) for k in range(7)]
