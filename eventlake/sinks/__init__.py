"""Writers and readers of the stored tables: the two output tables, the
quarantine, the raw lake and the typed copy."""
from eventlake.sinks.lake import lake_lines, land_raw, read_lake, read_raw_period, read_typed, rewrite_typed

__all__ = [
    "lake_lines",
    "land_raw",
    "read_lake",
    "read_raw_period",
    "read_typed",
    "rewrite_typed",
]
