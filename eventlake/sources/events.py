"""Typed events read straight from hourly JSON shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.parse import parse_events
from eventlake.sources.lines import read_shard_files


def read_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed events of gzip JSON shard files under the fixed event schema,
    each with the shard it came from.  Blank and rejected lines give no row;
    use ``operators.parse.quarantine_rejects`` on the same lines to keep them."""
    lines = read_shard_files(spark, paths).withColumn("line_id", F.lit(None).cast("long"))
    return parse_events(lines, "shard")
