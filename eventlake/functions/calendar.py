"""Calendar columns of an event time.

All of them assume the session time zone is UTC (see ``eventlake.session``):
an archive hour and an archive day are UTC periods, so a report in another
zone would shift events across days and hours.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time with optional seconds and fraction, then 'Z' or an offset
# in hours and minutes, or in hours alone.
ISO_INSTANT_PATTERNS = ("yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX", "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]X")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_day(ts: Column | str) -> Column:
    """Calendar day of an event as 'YYYY-MM-DD' text."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def event_date(ts: Column | str) -> Column:
    """Calendar day of an event as a DATE."""
    return F.to_date(_col(ts))


def event_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, as a 64-bit integer."""
    return F.hour(_col(ts)).cast("long")


def event_weekday(ts: Column | str) -> Column:
    """Full English weekday name, such as 'Friday'."""
    return F.date_format(_col(ts), "EEEE")


def weekday_of_date(d: Column | str) -> Column:
    """Full English weekday name of a DATE column."""
    return F.date_format(_col(d), "EEEE")


def day_to_date(day: Column | str) -> Column:
    """The 'YYYY-MM-DD' day text as a DATE (the counts table stores days as dates)."""
    return F.to_date(_col(day), "yyyy-MM-dd")


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 instant; anything else (day 31 of April, hour 25,
    a date alone, free text) gives null instead of failing the job."""
    return F.coalesce(*[F.try_to_timestamp(_col(text), F.lit(pattern)) for pattern in ISO_INSTANT_PATTERNS])


# The event-time columns as functions of SQL: name, result type and body over ``ts``.
SQL_FUNCTIONS = (
    ("event_day", "STRING", "date_format(ts, 'yyyy-MM-dd')"),
    ("event_hour", "BIGINT", "CAST(hour(ts) AS BIGINT)"),
    ("event_weekday", "STRING", "date_format(ts, 'EEEE')"),
)


def register_sql_functions(spark: SparkSession) -> None:
    """Let the session's SQL call ``event_day``, ``event_hour`` and ``event_weekday`` on event times."""
    for name, kind, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts TIMESTAMP) RETURNS {kind} RETURN {body}")
