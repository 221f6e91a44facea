"""Activity analytics for public developer-event archives, on Spark.

Hourly archive shards are parsed under a fixed nested event schema into a
fact table (one row per event, with day, hour and weekday) and a per-user
daily count table; reports answer which day and weekday are most active,
overall and per event type, and checks watch the input for gaps, repeats,
late events and rejects.
"""

__version__ = "0.1.0"
