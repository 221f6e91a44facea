"""Upserting a micro-batch of keyed rows into a partitioned Parquet table.

The batch holds the current values of the keys it changed (as a streaming
aggregation in update mode emits them).  Only the partitions it touches are
rewritten: their stored rows minus the batch's keys, plus the batch.  Values
are absolute, so replaying a batch after a failure writes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import shared_dir
from eventlake.sinks.tables import write_partitioned
from eventlake.sources.files import stored_files


def upsert_partitions(batch: DataFrame, path: str, keys: Sequence[str], partition_by: str) -> None:
    """Merge ``batch`` into the table at ``path`` on ``keys`` (nulls equal),
    rewriting only the ``partition_by`` values present in the batch."""
    spark = batch.sparkSession
    shared_dir(spark)  # checkpoint() below needs the shared folder
    # The micro-batch is read three times (its partitions, the anti-join and
    # the union): keep it instead of running the stateful step again.
    batch = batch.persist()
    try:
        touched = [r[0] for r in batch.select(partition_by).distinct().collect()]
        if not touched:
            return
        merged = batch
        if stored_files(spark, path):
            stored = spark.read.parquet(path).where(F.col(partition_by).isin(touched)).select(*batch.columns)
            same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(batch[k]) for k in keys])
            merged = stored.join(batch, same, "left_anti").unionByName(batch)
        # Materialise in the shared checkpoint folder: the rows no longer
        # depend on the partitions about to be overwritten.
        merged = merged.checkpoint(eager=True)
        write_partitioned(merged, path, [partition_by], keys, replace_key=partition_by, replace_values=touched)
    finally:
        batch.unpersist()


def read_upserted(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The upserted table in ``columns`` order."""
    return spark.read.parquet(path).select(*columns)
