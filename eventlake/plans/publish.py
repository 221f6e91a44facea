"""Publish loads to tables that readers know by name, both tables at once."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.plans.load import Targets, load_dates
from eventlake.sinks.tables import (
    ACTIVE_USERS_PARTITIONS,
    ACTIVE_USERS_TABLE,
    GENERAL_ACTIVITY_PARTITIONS,
    GENERAL_ACTIVITY_TABLE,
    create_table,
)
from eventlake.sources.files import partition_files


def _repoint(
    spark: SparkSession, name: str, home: str, loaded: str, schema: T.StructType, keys: Sequence[str], dates: set[str]
) -> None:
    """Let the partitions of ``dates`` of the named table be those stored under ``loaded``, and no others."""
    create_table(spark, name, home, schema, keys)

    def spec(values: Sequence[str]) -> str:
        return "PARTITION (" + ", ".join(f"{key} = DATE'{value}'" for key, value in zip(keys, values)) + ")"

    known = {tuple(part.split("=")[1] for part in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    old = {values for values in known if values[keys.index("load_date")] in dates}
    new = set(partition_files(spark, loaded, keys, "load_date", dates))

    def folder(values: Sequence[str]) -> str:
        return "/".join([loaded, *(f"{key}={value}" for key, value in zip(keys, values))])

    if added := sorted(new - old):
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"{spec(v)} LOCATION '{folder(v)}'" for v in added))
    for values in sorted(new & old):
        spark.sql(f"ALTER TABLE {name} {spec(values)} SET LOCATION '{folder(values)}'")
    if stale := sorted(old - new):
        spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(map(spec, stale)))
    spark.catalog.refreshTable(name)


def publish_loads(lines: DataFrame, base: str, dates: Iterable[dt.date | str], facts_name: str, counts_name: str) -> DataFrame:
    """Load ``dates`` into new folders under ``base`` and then let both named tables show them.

    Readers see the earlier rows of these dates until everything is written: a
    load that fails on the way changes neither table.  Folders of earlier loads
    stay, so that running queries can finish.  Returns the counts table.
    """
    spark = lines.sparkSession
    days = {str(day) for day in dates}
    run = f"{base.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    targets = Targets(f"{run}/general_activity", f"{run}/active_users", f"{run}/rejects")
    load_dates(lines, targets, days)
    tables = [
        (facts_name, targets.general_activity, GENERAL_ACTIVITY_TABLE, GENERAL_ACTIVITY_PARTITIONS),
        (counts_name, targets.active_users, ACTIVE_USERS_TABLE, ACTIVE_USERS_PARTITIONS),
    ]
    for name, loaded, schema, keys in tables:
        _repoint(spark, name, f"{base.rstrip('/')}/{name}", loaded, schema, keys, days)
    return spark.table(counts_name).select(ACTIVE_USERS_TABLE.fieldNames())
