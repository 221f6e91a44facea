"""Names of hourly archive shards and the raw-lake folders they land in.

A shard is named 'YYYY-MM-DD-H.json.gz' with the hour not zero-padded, so
'-9' must sort before '-10': order shards by ``shard_start``, never by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARD_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shard_date(shard: Column | str) -> Column:
    """Load date named by a shard file; null for a name of another form."""
    return F.try_to_date(F.nullif(F.regexp_extract(_col(shard), SHARD_NAME_PATTERN, 1), F.lit("")), "yyyy-MM-dd")


def shard_hour(shard: Column | str) -> Column:
    """Hour 0 to 23 named by a shard file."""
    return F.nullif(F.regexp_extract(_col(shard), SHARD_NAME_PATTERN, 2), F.lit("")).cast("long")


def shard_start(shard: Column | str) -> Column:
    """Start of the UTC hour a shard covers, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(shard_date(shard)).cast("long") * 86400 + shard_hour(shard) * 3600)


def shard_name(load_date: Column | str, hour: Column | str) -> Column:
    """Shard file name of a date and hour; the hour is not padded."""
    return F.concat(F.date_format(_col(load_date), "yyyy-MM-dd"), F.lit("-"), _col(hour).cast("string"), F.lit(".json.gz"))


def lake_year(load_date: Column | str) -> Column:
    return F.date_format(_col(load_date), "yyyy")


def lake_month(load_date: Column | str) -> Column:
    return F.date_format(_col(load_date), "yyyy-MM")


def lake_path(load_date: Column | str) -> Column:
    """Raw-lake folder of a load date: 'YYYY/YYYY-MM/YYYY-MM-DD'."""
    d = _col(load_date)
    return F.concat_ws("/", lake_year(d), lake_month(d), F.date_format(d, "yyyy-MM-dd"))
