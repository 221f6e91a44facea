"""Column expressions shared by the jobs: calendar columns, shard names, JSON lines."""

from eventlake.functions.calendar import (
    ISO_INSTANT_PATTERNS,
    day_to_date,
    event_date,
    event_day,
    event_hour,
    event_weekday,
    parse_instant,
    weekday_of_date,
)
from eventlake.functions.lines import (
    REJECT_BAD_TIME,
    REJECT_MALFORMED,
    created_of,
    event_of,
    is_blank,
    parse_wrapped,
    payload_map,
    reject_of,
    restore_surrogates,
)
from eventlake.functions.shards import (
    lake_path,
    lake_month,
    lake_year,
    shard_date,
    shard_hour,
    shard_name,
    shard_start,
)

__all__ = [
    "ISO_INSTANT_PATTERNS",
    "day_to_date",
    "payload_map",
    "restore_surrogates",
    "REJECT_BAD_TIME",
    "REJECT_MALFORMED",
    "event_date",
    "event_day",
    "event_hour",
    "event_weekday",
    "is_blank",
    "lake_month",
    "lake_path",
    "lake_year",
    "parse_wrapped",
    "reject_of",
    "event_of",
    "created_of",
    "parse_instant",
    "shard_date",
    "shard_hour",
    "shard_name",
    "shard_start",
    "weekday_of_date",
]
