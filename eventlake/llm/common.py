"""What the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import settle

# A word: a run of characters other than space and the controls from tab to carriage return.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

# Up to so many rows of ids or short lists go to every task instead of moving the texts to them.
BROADCAST_ROWS = 200_000


def sent_if_few(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` computed once, and marked for broadcast if there are at most ``most``."""
    rows = settle(rows)
    return F.broadcast(rows) if rows.count() <= most else rows
