"""Readers: stored tables, raw shard lines and the typed events parsed from them."""

from eventlake.sources.tables import read_table
from eventlake.sources.lines import lines_of_period, read_shard_files, read_shards, spread

__all__ = ["lines_of_period", "read_shard_files", "read_shards", "read_table", "spread"]
