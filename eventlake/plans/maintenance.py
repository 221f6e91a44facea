"""Maintenance of the stored counts table: importing it, and removing the
rows of loads that were appended twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.stored import distinct_rows, duplicated_loads
from eventlake.session import prepare, shared_dir
from eventlake.sinks.tables import read_active_users, write_active_users


def import_counts(counts: DataFrame, path: str) -> None:
    """Append stored count rows (``load_date`` plus the declared columns) to
    the counts table at ``path``, keeping their layout and any repeats."""
    write_active_users(counts, path, mode="append")


def repair_counts_table(spark: SparkSession, path: str) -> list:
    """Rewrite only the load dates of the counts table at ``path`` that hold a
    repeated row, each with every row kept once.  Returns those dates.

    The repaired rows are checkpointed to the shared folder before the write,
    so the table is never overwritten while it is being read.
    """
    prepare(spark)
    shared_dir(spark)  # checkpoint() below needs the shared folder
    table = read_active_users(spark, path)
    affected = [r["load_date"] for r in duplicated_loads(table).select("load_date").collect()]
    if affected:
        fixed = distinct_rows(table.where(F.col("load_date").isin(affected))).checkpoint(eager=True)
        write_active_users(fixed, path, affected)
    return affected
