"""Jobs that write tables: the daily load, backfill, reload and maintenance."""
from eventlake.plans.maintenance import import_counts, repair_counts_table

__all__ = [
    "import_counts",
    "repair_counts_table",
]
