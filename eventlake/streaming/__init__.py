"""Structured Streaming jobs: counts kept current as shards land, quarantine
of rejects, and incremental loads that resume from their checkpoint."""
from eventlake.streaming.partial import merge_counts, read_counts
from eventlake.streaming.upsert import read_upserted, upsert_partitions
from eventlake.streaming.queries import (
    start_active_users,
    start_day_totals,
    start_hourly_activity,
    start_quarantine,
    start_watermarked_hourly,
)

__all__ = [
    "merge_counts",
    "read_counts",
    "read_upserted",
    "start_active_users",
    "start_day_totals",
    "start_hourly_activity",
    "start_quarantine",
    "start_watermarked_hourly",
    "upsert_partitions",
]
