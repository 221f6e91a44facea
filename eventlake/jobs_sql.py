"""Independent SQL statements of what the jobs in ``eventlake.jobs`` return.

Each constant is a DuckDB query over the same stored tables, registered as
views under their table names, written with the jobs' default parameters.
The tests run both and compare the rows; a job whose result is approximate by
design, or not fixed, has no statement here.
"""

from __future__ import annotations

from eventlake.jobs import CHOSEN_TYPES, FORGOTTEN_USERS, LOAD_DATE, NAMED_LOADS, PERIOD_END, PERIOD_START, RELOAD_DATE
from eventlake.jobs import SHORT_PERCENT, TEAM_PERCENT, TOP_K, TREND_DAYS

_TYPES = ", ".join(f"'{t}'" for t in CHOSEN_TYPES)
_S, _E = PERIOD_START.isoformat(), PERIOD_END.isoformat()

# Event time as a UTC wall-clock timestamp, and its calendar parts.
_UTC = "timezone('UTC', created_at)"
_DAY = f"strftime({_UTC}, '%Y-%m-%d')"
_DATE = f"CAST({_UTC} AS DATE)"
_SHARD_RE = r"'^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$'"
_SHARD_DATE = f"CAST(regexp_extract(shard, {_SHARD_RE}, 1) AS DATE)"
_SHARD_HOUR = f"CAST(regexp_extract(shard, {_SHARD_RE}, 2) AS BIGINT)"
_SHARD_START = f"(CAST({_SHARD_DATE} AS TIMESTAMP) + to_hours({_SHARD_HOUR}))"

FACTS = f"""
SELECT created_at, type AS event_type, actor AS "user", repo,
       {_DAY} AS day, CAST(hour({_UTC}) AS BIGINT) AS hour, dayname({_UTC}) AS weekday
FROM archive_events WHERE created_at IS NOT NULL
"""

GENERAL_ACTIVITY_SQL = FACTS

FLATTEN_USER_SQL = """
SELECT id, type AS event_type, created_at, actor.id AS user_id, actor.login AS username,
       actor.avatar_url AS avatar_url
FROM archive_events WHERE created_at IS NOT NULL
"""

ACTIVE_USERS_SQL = f"""
SELECT {_DATE} AS day, actor.id AS user_id, actor.login AS username, actor.avatar_url AS avatar_url,
       type AS event_type, count(*) AS count
FROM archive_events WHERE created_at IS NOT NULL
GROUP BY ALL
"""

ACTIVE_USERS_BY_LOAD_DATE_SQL = f"""
SELECT {_SHARD_DATE} AS load_date, {_DATE} AS day, actor.id AS user_id, actor.login AS username,
       actor.avatar_url AS avatar_url, type AS event_type, count(*) AS count
FROM archive_events WHERE created_at IS NOT NULL
GROUP BY ALL
"""

RANK_ACTIVE_USERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, day ASC NULLS LAST, user_id ASC NULLS LAST,
         username ASC NULLS LAST, avatar_url ASC NULLS LAST, event_type ASC NULLS LAST) AS BIGINT) AS rank,
         day, user_id, username, avatar_url, event_type, count
  FROM ({ACTIVE_USERS_SQL})
) WHERE rank <= {TOP_K}
"""

FILTER_EVENT_TYPES_SQL = f"SELECT * FROM ({FACTS}) WHERE event_type IN ({_TYPES})"

FILTER_PERIOD_SQL = f"SELECT * FROM ({FACTS}) WHERE day BETWEEN '{_S}' AND '{_E}'"

ACTIVITY_SQL_SQL = f"""
SELECT event_type, count(*) FILTER (isodow(created) > 5) AS weekend_events,
       avg(CAST(isodow(created) > 5 AS INT)) AS weekend_share,
       count(DISTINCT repo.id) FILTER (isodow(created) > 5) AS weekend_repos
FROM (SELECT type AS event_type, repo, {_UTC} AS created FROM archive_events WHERE created_at IS NOT NULL)
GROUP BY event_type
"""

WRITE_GENERAL_ACTIVITY_SQL = f"""
SELECT created_at, type AS event_type, actor AS "user", repo,
       {_DAY} AS day, CAST(hour({_UTC}) AS BIGINT) AS hour, dayname({_UTC}) AS weekday,
       {_DATE} AS event_date, {_SHARD_DATE} AS load_date
FROM archive_events
WHERE created_at IS NOT NULL AND {_SHARD_DATE} BETWEEN DATE '{_S}' AND DATE '{_E}'
"""

WRITE_ACTIVE_USERS_SQL = f"""
SELECT * FROM ({ACTIVE_USERS_BY_LOAD_DATE_SQL}) WHERE load_date BETWEEN DATE '{_S}' AND DATE '{_E}'
"""

# Dashboard reports ---------------------------------------------------------------

ACTIVITY_BY_DAY_SQL = f"SELECT day, count(*) AS events FROM ({FACTS}) GROUP BY day"
ACTIVITY_BY_WEEKDAY_SQL = f"SELECT weekday, count(*) AS events FROM ({FACTS}) GROUP BY weekday"
ACTIVITY_BY_DAY_AND_TYPE_SQL = f"SELECT event_type, day, count(*) AS events FROM ({FACTS}) GROUP BY ALL"
ACTIVITY_BY_WEEKDAY_AND_TYPE_SQL = f"SELECT event_type, weekday, count(*) AS events FROM ({FACTS}) GROUP BY ALL"
ACTIVITY_BY_HOUR_SQL = f"SELECT hour, count(*) AS events FROM ({FACTS}) GROUP BY hour"
HOUR_WEEKDAY_HEATMAP_SQL = f"SELECT weekday, hour, count(*) AS events FROM ({FACTS}) GROUP BY ALL"

BUSIEST_DAY_SQL = f"""
WITH d AS ({ACTIVITY_BY_DAY_SQL}) SELECT * FROM d WHERE events = (SELECT max(events) FROM d)
"""
BUSIEST_WEEKDAY_SQL = f"""
WITH d AS ({ACTIVITY_BY_WEEKDAY_SQL}) SELECT * FROM d WHERE events = (SELECT max(events) FROM d)
"""
BUSIEST_DAY_BY_TYPE_SQL = f"""
WITH d AS ({ACTIVITY_BY_DAY_AND_TYPE_SQL})
SELECT event_type, day, events FROM d
QUALIFY events = max(events) OVER (PARTITION BY event_type)
"""
BUSIEST_WEEKDAY_BY_TYPE_SQL = f"""
WITH d AS ({ACTIVITY_BY_WEEKDAY_AND_TYPE_SQL})
SELECT event_type, weekday, events FROM d
QUALIFY events = max(events) OVER (PARTITION BY event_type)
"""
BUSIEST_WEEKDAY_BY_MEAN_SQL = f"""
WITH cal AS (
  SELECT dayname(d) AS weekday, count(*) AS days
  FROM generate_series(TIMESTAMP '{_S}', TIMESTAMP '{_E}', INTERVAL 1 DAY) t(d) GROUP BY 1
), ev AS (
  SELECT weekday, count(*) AS events FROM ({FACTS}) WHERE day BETWEEN '{_S}' AND '{_E}' GROUP BY 1
), m AS (
  SELECT cal.weekday, cal.days, CAST(coalesce(ev.events, 0) AS BIGINT) AS events,
         coalesce(ev.events, 0) / cal.days AS mean_events
  FROM cal LEFT JOIN ev USING (weekday)
)
SELECT * FROM m WHERE mean_events = (SELECT max(mean_events) FROM m)
"""
BUSIEST_DAY_FOR_TYPES_IN_PERIOD_SQL = f"""
WITH d AS (
  SELECT day, count(*) AS events FROM ({FACTS})
  WHERE event_type IN ({_TYPES}) AND day BETWEEN '{_S}' AND '{_E}' GROUP BY day
) SELECT * FROM d WHERE events = (SELECT max(events) FROM d)
"""
DAILY_SUMMARY_SQL = f"""
SELECT day, count(*) AS events, count(DISTINCT "user".id) AS users, count(DISTINCT repo.id) AS repos,
       count(DISTINCT event_type) AS event_types
FROM ({FACTS}) GROUP BY day
"""
EVENT_TYPE_SHARE_BY_DAY_SQL = f"""
SELECT day, event_type, events, events / sum(events) OVER (PARTITION BY day) AS share
FROM ({ACTIVITY_BY_DAY_AND_TYPE_SQL})
"""
TOP_USERS_BY_DAY_SQL = f"""
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, "user".id) AS BIGINT) AS rank,
         "user".id AS user_id, count(*) AS events
  FROM ({FACTS}) WHERE "user".id IS NOT NULL GROUP BY day, "user".id
) WHERE rank <= {TOP_K}
"""
TOP_REPOS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, repo.id) AS BIGINT) AS rank, repo.id AS repo_id,
         count(*) AS events
  FROM ({FACTS}) WHERE repo.id IS NOT NULL GROUP BY repo.id
) WHERE rank <= {TOP_K}
"""
DISTINCT_ACTORS_BY_DAY_SQL = f'SELECT day, count(DISTINCT "user".id) AS users FROM ({FACTS}) GROUP BY day'
EVENT_TYPE_CATALOG_SQL = f"""
SELECT event_type, count(*) AS events, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM ({FACTS}) WHERE event_type IS NOT NULL GROUP BY event_type
"""
HEAVY_ACTORS_SQL = f"""
WITH f AS ({FACTS}), n AS (SELECT count(*) AS n FROM f)
SELECT "user".id AS user_id, count(*) AS events, count(*) / any_value(n.n) AS share
FROM f, n WHERE "user".id IS NOT NULL GROUP BY "user".id
HAVING count(*) >= 0.01 * any_value(n.n)
"""
BOT_SHARE_BY_DAY_SQL = f"""
SELECT day, count(*) AS events, count(*) FILTER (WHERE ends_with("user".login, '[bot]')) AS bot_events,
       count(*) FILTER (WHERE ends_with("user".login, '[bot]')) / count(*) AS share
FROM ({FACTS}) GROUP BY day
"""
BUSIEST_DAY_WITHOUT_BOTS_SQL = f"""
WITH d AS (
  SELECT day, count(*) AS events FROM ({FACTS})
  WHERE NOT coalesce(ends_with("user".login, '[bot]'), false) GROUP BY day
) SELECT * FROM d WHERE events = (SELECT max(events) FROM d)
"""

REPO_ACTIVITY_BY_DAY_SQL = f"""
SELECT day, repo.id AS repo_id, count(*) AS events, count(DISTINCT "user".id) AS actors
FROM ({FACTS}) WHERE repo.id IS NOT NULL GROUP BY day, repo.id
"""
FIRST_SEEN_USERS_SQL = f"""
WITH u AS (SELECT day, "user".id AS user_id FROM ({FACTS}) WHERE "user".id IS NOT NULL),
     f AS (SELECT day, count(*) AS new_users FROM (SELECT user_id, min(day) AS day FROM u GROUP BY user_id) GROUP BY day),
     a AS (SELECT day, count(DISTINCT user_id) AS active_users FROM u GROUP BY day)
SELECT a.day, coalesce(f.new_users, 0) AS new_users, a.active_users FROM a LEFT JOIN f USING (day)
"""

WEEKDAY_HOUR_SHARE_BY_TYPE_SQL = f"""
SELECT event_type, weekday, hour, events, events / sum(events) OVER (PARTITION BY event_type) AS share
FROM (SELECT event_type, weekday, hour, count(*) AS events FROM ({FACTS}) GROUP BY ALL)
"""

ACTIVE_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT "user".id AS user_id, CAST(day AS DATE) AS d FROM ({FACTS}) WHERE "user".id IS NOT NULL),
     i AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS island FROM d),
     r AS (SELECT user_id, count(*) AS length, min(d) AS start, max(d) AS "end" FROM i GROUP BY user_id, island)
SELECT user_id, arg_max(length, (length, -epoch(start))) AS longest_streak,
       arg_max(start, (length, -epoch(start))) AS streak_start, arg_max("end", (length, -epoch(start))) AS streak_end,
       CAST(sum(length) AS BIGINT) AS active_days
FROM r GROUP BY user_id
"""

# Checks of the typed events -----------------------------------------------------

RENAMED_USERS_SQL = """
SELECT actor.id AS user_id, list_sort(list(DISTINCT actor.login)) AS logins,
       count(DISTINCT actor.login) AS login_count
FROM archive_events WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL
GROUP BY actor.id HAVING count(DISTINCT actor.login) >= 2
"""
RENAMED_REPOS_SQL = """
SELECT repo.id AS repo_id, list_sort(list(DISTINCT repo.name)) AS names, count(DISTINCT repo.name) AS name_count
FROM archive_events WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL
GROUP BY repo.id HAVING count(DISTINCT repo.name) >= 2
"""
LATE_EVENTS_SQL = f"""
SELECT id, shard, created_at,
       CAST(date_diff('hour', date_trunc('hour', {_UTC}), {_SHARD_START}) AS BIGINT) AS lag_hours,
       {_DATE} < {_SHARD_DATE} AS day_behind
FROM archive_events WHERE created_at IS NOT NULL AND {_UTC} < {_SHARD_START}
"""
LATE_LAG_HISTOGRAM_SQL = f"""
SELECT {_SHARD_DATE} AS load_date,
       CAST(date_diff('hour', date_trunc('hour', {_UTC}), {_SHARD_START}) AS BIGINT) AS lag_hours, count(*) AS events
FROM archive_events WHERE created_at IS NOT NULL AND {_SHARD_DATE} IS NOT NULL GROUP BY ALL
"""
DUPLICATE_EVENTS_SQL = """
SELECT id, count(*) AS copies, list_sort(list(DISTINCT shard)) AS shards
FROM archive_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""
DEDUP_EVENTS_SQL = f"""
SELECT id, arg_min(type, k) AS event_type, arg_min(created_at, k) AS created_at, arg_min(actor.id, k) AS user_id,
       arg_min(repo.id, k) AS repo_id, arg_min(shard, k) AS shard
FROM (SELECT *, {_SHARD_START} AS k FROM archive_events WHERE id IS NOT NULL) GROUP BY id
"""
WIDE_ID_EVENTS_SQL = """
SELECT id, shard, actor.id AS user_id, repo.id AS repo_id, org.id AS org_id FROM archive_events
WHERE actor.id > 2147483647 OR repo.id > 2147483647 OR org.id > 2147483647
"""
EVENT_QUALITY_BY_SHARD_SQL = """
SELECT shard, count(*) AS rows,
       count(*) FILTER (WHERE created_at IS NULL) AS missing_time,
       count(*) FILTER (WHERE actor IS NULL) AS missing_actor,
       count(*) FILTER (WHERE repo IS NULL) AS missing_repo,
       count(*) FILTER (WHERE type IS NULL) AS missing_type,
       count(*) FILTER (WHERE id IS NULL AND type IS NULL AND actor IS NULL AND repo IS NULL
                        AND created_at IS NULL) AS empty_rows,
       count(id) - count(DISTINCT id) AS repeated_ids
FROM archive_events GROUP BY shard
"""
PAYLOAD_ENTRIES_SQL = """
SELECT id, type AS event_type, shard, e.key AS key, e.value AS value
FROM (SELECT *, unnest(map_entries(payload)) AS e FROM archive_events WHERE payload IS NOT NULL)
"""
PAYLOAD_KEY_PROFILE_SQL = """
SELECT type AS event_type, e.key AS key, count(*) AS events, count(e.value) AS non_null,
       CAST(max(length(e.value)) AS BIGINT) AS max_chars
FROM (SELECT type, unnest(map_entries(payload)) AS e FROM archive_events
      WHERE type IS NOT NULL AND payload IS NOT NULL)
GROUP BY ALL
"""

# Raw lines ----------------------------------------------------------------------

# Each line classified: blank, malformed, bad_time or event, with its time.
_CREATED_TEXT = "CASE WHEN json_type(line, '$.created_at') = 'VARCHAR' THEN json_extract_string(line, '$.created_at') END"
_ISO_RE = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})'"
CLASSIFIED_LINES = f"""
SELECT *,
  CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
       WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
       WHEN ct IS NULL OR NOT regexp_full_match(ct, {_ISO_RE}) OR try_cast(ct AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
       ELSE 'event' END AS kind,
  try_cast(ct AS TIMESTAMPTZ) AS ts
FROM (SELECT *, CASE WHEN json_valid(line) THEN {_CREATED_TEXT} END AS ct FROM shard_lines)
"""


def _text_field(path: str) -> str:
    return f"CASE WHEN json_type(line, '{path}') = 'VARCHAR' THEN json_extract_string(line, '{path}') END"


def _long_field(path: str) -> str:
    return f"CASE WHEN json_type(line, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '{path}') AS BIGINT) END"


# Count rows of loads computed from raw lines, per shard date.
LOAD_COUNTS = f"""
SELECT {_SHARD_DATE} AS load_date, CAST(timezone('UTC', ts) AS DATE) AS day,
       {_long_field('$.actor.id')} AS user_id, {_text_field('$.actor.login')} AS username,
       {_text_field('$.actor.avatar_url')} AS avatar_url, {_text_field('$.type')} AS event_type, count(*) AS count
FROM ({CLASSIFIED_LINES}) WHERE kind = 'event'
GROUP BY ALL
"""

QUARANTINE_REJECTS_SQL = f"""
SELECT line_id, shard, kind AS reason, line FROM ({CLASSIFIED_LINES}) WHERE kind IN ('malformed', 'bad_time')
"""
READ_SHARDS_SQL = f"""
SELECT line_id, {_SHARD_DATE} AS load_date, {_SHARD_HOUR} AS shard_hour, line FROM shard_lines
WHERE {_SHARD_DATE} BETWEEN DATE '{_S}' AND DATE '{_E}'
"""
LAND_RAW_SQL = f"""
SELECT strftime({_SHARD_DATE}, '%Y') AS year, strftime({_SHARD_DATE}, '%Y-%m') AS month,
       {_SHARD_DATE} AS load_date, {_SHARD_HOUR} AS shard_hour, line FROM shard_lines
WHERE {_SHARD_DATE} BETWEEN DATE '{_S}' AND DATE '{_E}'
"""
SHARD_KEYS_SQL = f"""
SELECT shard, {_SHARD_DATE} AS load_date, {_SHARD_HOUR} AS shard_hour, strftime({_SHARD_DATE}, '%Y') AS year,
       strftime({_SHARD_DATE}, '%Y-%m') AS month, strftime({_SHARD_DATE}, '%Y/%Y-%m/%Y-%m-%d') AS path
FROM (SELECT DISTINCT shard FROM shard_lines)
"""
SHARD_PROFILE_SQL = f"""
SELECT shard, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind IN ('malformed', 'bad_time')) AS rejected_lines,
       count(*) FILTER (WHERE kind = 'event') AS events,
       count(*) - count(DISTINCT line) AS repeated_lines,
       count(*) FILTER (WHERE kind = 'event' AND timezone('UTC', ts) < {_SHARD_START}) AS late_events,
       min(ts) FILTER (WHERE kind = 'event') AS min_created_at,
       max(ts) FILTER (WHERE kind = 'event') AS max_created_at
FROM ({CLASSIFIED_LINES}) GROUP BY shard
"""
_GRID = f"""
SELECT CAST(d AS DATE) AS load_date, CAST(h AS BIGINT) AS shard_hour
FROM generate_series(TIMESTAMP '{_S}', TIMESTAMP '{_E}', INTERVAL 1 DAY) t(d), range(24) r(h)
"""
MISSING_HOURS_SQL = f"""
SELECT g.* FROM ({_GRID}) g
WHERE NOT EXISTS (SELECT 1 FROM shard_lines WHERE {_SHARD_DATE} = g.load_date AND {_SHARD_HOUR} = g.shard_hour)
"""
UNEXPECTED_GAPS_SQL = f"""
SELECT m.load_date, m.shard_hour,
       (SELECT min(outage_id) FROM archive_outages o
        WHERE timezone('UTC', o.starts_at) <= CAST(m.load_date AS TIMESTAMP) + to_hours(m.shard_hour)
          AND CAST(m.load_date AS TIMESTAMP) + to_hours(m.shard_hour) < timezone('UTC', o.ends_at)) AS outage_id
FROM ({MISSING_HOURS_SQL}) m
"""
RECONCILE_LOADS_SQL = f"""
WITH p AS (SELECT {_SHARD_DATE} AS load_date, count(*) FILTER (WHERE kind = 'event') AS parsed_events
           FROM ({CLASSIFIED_LINES}) GROUP BY 1 HAVING {_SHARD_DATE} IS NOT NULL),
     s AS (SELECT load_date, CAST(sum(count) AS BIGINT) AS stored_events FROM activity_counts GROUP BY 1)
SELECT coalesce(p.load_date, s.load_date) AS load_date, coalesce(parsed_events, 0) AS parsed_events,
       coalesce(stored_events, 0) AS stored_events, coalesce(parsed_events, 0) = coalesce(stored_events, 0) AS matches
FROM p FULL JOIN s ON p.load_date = s.load_date
"""

# Loads ------------------------------------------------------------------------------

DAILY_LOAD_SQL = f"SELECT * FROM ({LOAD_COUNTS}) WHERE load_date = DATE '{LOAD_DATE.isoformat()}'"
BACKFILL_DAYS_SQL = f"SELECT * FROM ({LOAD_COUNTS}) WHERE load_date BETWEEN DATE '{_S}' AND DATE '{_E}'"
INCREMENTAL_LOAD_SQL = LOAD_COUNTS
RELOAD_DAY_SQL = f"""
SELECT load_date, day, user_id, username, avatar_url, event_type, count FROM activity_counts
WHERE load_date <> DATE '{RELOAD_DATE.isoformat()}'
UNION ALL
SELECT * FROM ({LOAD_COUNTS}) WHERE load_date = DATE '{RELOAD_DATE.isoformat()}'
"""

# Stored counts -------------------------------------------------------------------

_STORED = "SELECT DISTINCT load_date, day, user_id, username, avatar_url, event_type, count FROM activity_counts"
COMPACT_ACTIVE_USERS_SQL = f"""
SELECT day, user_id, username, avatar_url, event_type, CAST(sum(count) AS BIGINT) AS count
FROM ({_STORED}) GROUP BY ALL
"""
REPAIR_DUPLICATE_LOADS_SQL = _STORED
DUPLICATED_LOADS_SQL = """
SELECT load_date, count(*) AS rows, count(DISTINCT (load_date, day, user_id, username, avatar_url, event_type, count))
       AS distinct_rows,
       count(*) - count(DISTINCT (load_date, day, user_id, username, avatar_url, event_type, count)) AS extra_rows
FROM activity_counts GROUP BY load_date
HAVING count(*) > count(DISTINCT (load_date, day, user_id, username, avatar_url, event_type, count))
"""
BUSIEST_DAY_FROM_COUNTS_SQL = f"""
WITH d AS (SELECT day, CAST(sum(count) AS BIGINT) AS events FROM ({_STORED}) GROUP BY day)
SELECT * FROM d WHERE events = (SELECT max(events) FROM d)
"""
BUSIEST_WEEKDAY_FROM_COUNTS_SQL = f"""
WITH d AS (SELECT dayname(day) AS weekday, CAST(sum(count) AS BIGINT) AS events FROM ({_STORED}) GROUP BY 1)
SELECT * FROM d WHERE events = (SELECT max(events) FROM d)
"""
USER_DAILY_TOTALS_SQL = f"""
SELECT day, user_id, CAST(sum(count) AS BIGINT) AS events, count(DISTINCT username) AS logins,
       count(DISTINCT event_type) AS event_types
FROM ({_STORED}) WHERE user_id IS NOT NULL GROUP BY day, user_id
"""
RANK_STORED_USERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(count) DESC, user_id) AS BIGINT) AS rank, user_id,
         CAST(sum(count) AS BIGINT) AS events
  FROM ({_STORED}) WHERE user_id IS NOT NULL AND day BETWEEN DATE '{_S}' AND DATE '{_E}' GROUP BY user_id
) WHERE rank <= {TOP_K}
"""

# Load runs --------------------------------------------------------------------------

PENDING_DAYS_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS logical_date
             FROM generate_series(TIMESTAMP '{_S}', TIMESTAMP '{_E}', INTERVAL 1 DAY) t(d)),
     r AS (SELECT logical_date, count(*) AS attempts, bool_or(state = 'success') AS done,
                  arg_max(state, (started_at, run_id)) AS last_state
           FROM load_runs GROUP BY logical_date)
SELECT cal.logical_date, coalesce(r.attempts, 0) AS attempts, r.last_state
FROM cal LEFT JOIN r USING (logical_date) WHERE NOT coalesce(r.done, false)
"""
RUN_ATTEMPTS_SQL = """
SELECT logical_date, count(*) AS attempts, count(*) FILTER (WHERE state = 'success') AS successes,
       count(*) FILTER (WHERE state = 'failed') AS failures,
       arg_max(state, (started_at, run_id)) AS final_state, min(started_at) AS first_started_at,
       max(ended_at) AS last_ended_at,
       coalesce(sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (WHERE ended_at IS NOT NULL), 0)
         ::DOUBLE AS runtime_seconds
FROM load_runs GROUP BY logical_date
"""
DOUBLE_LOADED_DAYS_SQL = """
WITH s AS (SELECT logical_date, count(*) AS successes FROM load_runs WHERE state = 'success' GROUP BY 1),
     c AS (SELECT load_date AS logical_date, count(*) AS stored_rows,
                  count(*) - count(DISTINCT (load_date, day, user_id, username, avatar_url, event_type, count))
                  AS extra_rows
           FROM activity_counts GROUP BY 1)
SELECT coalesce(s.logical_date, c.logical_date) AS logical_date, coalesce(successes, 0) AS successes,
       coalesce(stored_rows, 0) AS stored_rows, coalesce(extra_rows, 0) AS extra_rows
FROM s FULL JOIN c ON s.logical_date = c.logical_date
WHERE coalesce(successes, 0) >= 2 OR coalesce(extra_rows, 0) > 0
"""

LOAD_LATENCY_SQL = f"""
WITH l AS (SELECT {_SHARD_DATE} AS load_date, max(landed_at) AS last_landed_at FROM shard_lines GROUP BY 1),
     s AS (SELECT logical_date AS load_date, min(ended_at) AS first_success_at FROM load_runs
           WHERE state = 'success' GROUP BY 1)
SELECT coalesce(l.load_date, s.load_date) AS load_date, last_landed_at, first_success_at,
       (epoch_us(first_success_at) - epoch_us(last_landed_at)) / 3600000000.0 AS latency_hours
FROM l FULL JOIN s ON l.load_date = s.load_date
WHERE coalesce(l.load_date, s.load_date) IS NOT NULL
"""

# Streams (their final state) ----------------------------------------------------------

STREAM_ACTIVE_USERS_SQL = ACTIVE_USERS_SQL
STREAM_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, type AS event_type, count(*) AS events
FROM archive_events WHERE created_at IS NOT NULL GROUP BY ALL
"""
STREAM_QUARANTINE_SQL = QUARANTINE_REJECTS_SQL
STREAM_DAY_TOTALS_UPSERT_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS events, max(landed_at) AS last_landed_at
FROM ({CLASSIFIED_LINES}) WHERE kind = 'event' GROUP BY 1
"""

# Histories -----------------------------------------------------------------------

PULL_REQUEST_TURNAROUND_SQL = """
WITH p AS (SELECT repo.id AS repo_id, payload['number'] AS number, payload['action'] AS action, created_at,
                  CASE WHEN json_valid(payload['pull_request'])
                       THEN json_extract(payload['pull_request'], '$.merged') = 'true'::JSON END AS merged
           FROM archive_events WHERE type = 'PullRequestEvent' AND created_at IS NOT NULL AND repo.id IS NOT NULL),
     o AS (SELECT repo_id, number, min(created_at) AS opened_at FROM p
           WHERE action = 'opened' AND number IS NOT NULL GROUP BY ALL),
     c AS (SELECT repo_id, number, min(created_at) AS closed_at FROM p JOIN o USING (repo_id, number)
           WHERE action = 'closed' AND created_at >= opened_at GROUP BY ALL),
     m AS (SELECT repo_id, number, coalesce(bool_or(merged), false) AS merged FROM p JOIN c USING (repo_id, number)
           WHERE action = 'closed' AND created_at = closed_at GROUP BY ALL)
SELECT repo_id, number, opened_at, closed_at, (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 / 3600 AS hours_open, merged
FROM o LEFT JOIN c USING (repo_id, number) LEFT JOIN m USING (repo_id, number)
"""
WORK_SESSIONS_SQL = """
WITH e AS (SELECT actor.id AS user_id, created_at FROM archive_events WHERE created_at IS NOT NULL AND actor.id IS NOT NULL),
     s AS (SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
     n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM s)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events
FROM n GROUP BY user_id, session
"""
WEEKLY_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT actor.id AS u, CAST(date_trunc('week', {_UTC}) AS DATE) AS week
           FROM archive_events WHERE created_at IS NOT NULL AND actor.id IS NOT NULL),
     c AS (SELECT u, min(week) AS cohort_week FROM a GROUP BY u),
     n AS (SELECT cohort_week, count(*) AS all_users FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS BIGINT) AS weeks_later, count(*) AS users,
       count(*) / any_value(all_users) AS share
FROM a JOIN c USING (u) JOIN n USING (cohort_week) GROUP BY 1, 2
"""
RENAME_TIMELINE_SQL = """
WITH e AS (SELECT actor.id AS user_id, actor.login AS login, created_at FROM archive_events
           WHERE created_at IS NOT NULL AND actor.id IS NOT NULL AND actor.login IS NOT NULL)
SELECT user_id, login, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS events
FROM e WHERE user_id IN (SELECT user_id FROM e GROUP BY 1 HAVING count(DISTINCT login) > 1) GROUP BY ALL
"""
ORG_ACTIVITY_BY_DAY_SQL = f"""
SELECT org.id AS org_id, {_DAY} AS day, count(*) AS events, count(DISTINCT actor.id) AS users
FROM archive_events WHERE created_at IS NOT NULL AND org.id IS NOT NULL GROUP BY ALL
"""

# Loads that check first ------------------------------------------------------------

LOAD_NAMED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({LOAD_COUNTS}) WHERE load_date = DATE '{day.isoformat()}'" for day in NAMED_LOADS
)
CATCH_UP_LOADS_SQL = f"""
WITH pending AS (SELECT logical_date FROM ({PENDING_DAYS_SQL}))
SELECT load_date, day, user_id, username, avatar_url, event_type, count FROM activity_counts
WHERE load_date NOT IN (FROM pending)
UNION ALL SELECT * FROM ({LOAD_COUNTS}) WHERE load_date IN (FROM pending)
"""
AUDITED_LOAD_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS load_date
             FROM generate_series(TIMESTAMP '{_S}', TIMESTAMP '{_E}', INTERVAL 1 DAY) t(d)),
     g AS (SELECT load_date, count(*) AS missing, count(*) FILTER (WHERE outage_id IS NULL) AS unexplained
           FROM ({UNEXPECTED_GAPS_SQL}) GROUP BY 1),
     l AS (SELECT {_SHARD_DATE} AS load_date, count(*) FILTER (WHERE kind = 'event') AS events,
                  count(*) FILTER (WHERE kind IN ('malformed', 'bad_time')) AS rejected
           FROM ({CLASSIFIED_LINES}) GROUP BY 1),
     a AS (SELECT load_date, coalesce(missing, 0) AS missing_hours, coalesce(unexplained, 0) AS unexplained_hours,
                  coalesce(events, 0) AS events, coalesce(rejected, 0) AS rejected
           FROM cal LEFT JOIN g USING (load_date) LEFT JOIN l USING (load_date))
SELECT *, events > 0 AND unexplained_hours <= 2 AND 1000 * rejected <= 20 * (events + rejected) AS published FROM a
"""
DASHBOARD_FROM_ARCHIVE_SQL = f"""
WITH c AS ({BACKFILL_DAYS_SQL}),
     u AS (SELECT event_type, 'day' AS unit, strftime(day, '%Y-%m-%d') AS value, count FROM c
           UNION ALL SELECT event_type, 'weekday', dayname(day), count FROM c),
     t AS (SELECT 'type' AS scope, * FROM u UNION ALL SELECT 'all', NULL, unit, value, count FROM u),
     s AS (SELECT scope, event_type, unit, value, CAST(sum(count) AS BIGINT) AS events FROM t GROUP BY ALL)
SELECT * FROM s QUALIFY events = max(events) OVER (PARTITION BY scope, event_type, unit)
"""

# Development and communities ---------------------------------------------------------


def _json_object(text: str) -> str:
    """The text if it is JSON, so that paths can be taken from it."""
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def _whole(text: str, path: str) -> str:
    """The whole number at a path of a JSON text."""
    return f"CASE WHEN json_type({_json_object(text)}, '{path}') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string({text}, '{path}') AS BIGINT) END"


def _text(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END"


_COMMITS = f"""
SELECT *, {_text('entry', '$.sha')} AS sha FROM (
  SELECT id, shard, created_at, repo.id AS repo_id, actor.id AS user_id,
         unnest(CAST(list AS JSON[])) AS entry, generate_subscripts(CAST(list AS JSON[]), 1) AS place
  FROM (SELECT *, {_json_object("payload['commits']")} AS list FROM archive_events WHERE type = 'PushEvent')
  WHERE json_type(list) = 'ARRAY' AND created_at IS NOT NULL AND repo.id IS NOT NULL)
"""
PUSHED_COMMITS_SQL = f"""
WITH c AS (SELECT * FROM ({_COMMITS}) WHERE sha IS NOT NULL AND id IS NOT NULL),
     n AS (SELECT repo_id, sha, min(created_at) AS first_pushed_at, count(DISTINCT id) AS pushes FROM c GROUP BY ALL),
     f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY created_at, id, shard, place) = 1)
SELECT repo_id, sha, first_pushed_at, pushes, user_id, {_text('entry', '$.author.name')} AS author_name,
       {_text('entry', '$.author.email')} AS author_email, {_text('entry', '$.message')} AS message
FROM n JOIN f USING (repo_id, sha)
"""
DEVELOPER_SCORECARD_SQL = f"""
WITH e AS (SELECT *, actor.id AS u, repo.id AS r, CAST(date_trunc('week', {_UTC}) AS DATE) AS week, {_DATE} AS d
           FROM archive_events WHERE created_at IS NOT NULL AND actor.id IS NOT NULL),
     days AS (SELECT u, week, count(DISTINCT d) AS active_days FROM e GROUP BY ALL),
     commits AS (SELECT user_id AS u, CAST(date_trunc('week', {_UTC}) AS DATE) AS week, count(DISTINCT (repo_id, sha)) AS commits
                 FROM ({_COMMITS}) WHERE sha IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
     pulls AS (SELECT DISTINCT u, week, r, payload['number'] AS number FROM e
               WHERE type = 'PullRequestEvent' AND payload['action'] = 'opened' AND payload['number'] IS NOT NULL AND r IS NOT NULL),
     done AS (SELECT DISTINCT r, payload['number'] AS number, true AS merged FROM e
              WHERE payload['action'] = 'closed'
                AND json_extract({_json_object("payload['pull_request']")}, '$.merged') = 'true'::JSON),
     opened AS (SELECT u, week, count(*) AS pull_requests, count(merged) AS merged FROM pulls LEFT JOIN done USING (r, number) GROUP BY ALL),
     reviews AS (SELECT u, week, count(DISTINCT (r, n)) AS reviews
                 FROM (SELECT *, {_whole("payload['pull_request']", '$.number')} AS n FROM e WHERE type = 'PullRequestReviewEvent')
                 WHERE n IS NOT NULL AND r IS NOT NULL GROUP BY ALL)
SELECT u AS user_id, week, active_days, coalesce(commits, 0) AS commits, coalesce(pull_requests, 0) AS pull_requests,
       coalesce(merged, 0) AS merged, coalesce(reviews, 0) AS reviews
FROM days LEFT JOIN commits USING (u, week) LEFT JOIN opened USING (u, week) LEFT JOIN reviews USING (u, week)
"""
FIRST_RESPONSES_SQL = f"""
WITH e AS (SELECT type, payload['action'] AS action, created_at, repo.id AS repo_id, actor.id AS u, actor.login AS login,
                  CASE WHEN type LIKE 'Issue%' THEN 'issue' ELSE 'pull_request' END AS kind,
                  {_whole("payload[CASE WHEN type LIKE 'Issue%' THEN 'issue' ELSE 'pull_request' END]", '$.number')} AS number
           FROM archive_events
           WHERE created_at IS NOT NULL AND repo.id IS NOT NULL AND actor.id IS NOT NULL
             AND type IN ('IssuesEvent', 'IssueCommentEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')),
     o AS (SELECT repo_id, number, kind, u AS opener_id, created_at AS opened_at FROM e
           WHERE type IN ('IssuesEvent', 'PullRequestEvent') AND action = 'opened' AND number IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at, u, kind) = 1),
     a AS (SELECT repo_id, number, min(created_at) AS responded_at FROM e JOIN o USING (repo_id, number)
           WHERE type NOT IN ('IssuesEvent', 'PullRequestEvent') AND created_at >= opened_at AND u <> opener_id
             AND coalesce(login, '') NOT LIKE '%[bot]' GROUP BY ALL)
SELECT o.*, responded_at, (epoch_us(responded_at) - epoch_us(opened_at)) / 3.6e9 AS hours_waited
FROM o LEFT JOIN a USING (repo_id, number)
"""
TRENDING_REPOS_SQL = f"""
WITH s AS (SELECT DISTINCT repo.id AS repo_id, actor.id AS u, {_DATE} AS d FROM archive_events
           WHERE type = 'WatchEvent' AND created_at IS NOT NULL AND repo.id IS NOT NULL AND actor.id IS NOT NULL),
     n AS (SELECT CAST(day AS DATE) AS day, repo_id,
                  count(DISTINCT u) FILTER (WHERE d > day - {TREND_DAYS}) AS stars,
                  count(DISTINCT u) FILTER (WHERE d <= day - {TREND_DAYS}) AS previous
           FROM s JOIN (SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '{_S}', TIMESTAMP '{_E}', INTERVAL 1 DAY) t(g))
             ON d <= day AND d > day - {2 * TREND_DAYS} GROUP BY ALL)
SELECT day, row_number() OVER w AS rank, repo_id, stars, previous, stars - previous AS gain FROM n WHERE stars > previous
WINDOW w AS (PARTITION BY day ORDER BY stars - previous DESC, stars DESC, repo_id) QUALIFY rank <= {TOP_K}
"""
SIMILAR_REPOS_SQL = f"""
WITH s AS (SELECT DISTINCT repo.id AS r, actor.id AS u FROM archive_events
           WHERE type = 'WatchEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL),
     n AS (SELECT r, count(*) AS fans FROM s GROUP BY r),
     p AS (SELECT a.r AS a, b.r AS b, count(*) AS shared_users FROM s a JOIN s b ON a.u = b.u AND a.r <> b.r GROUP BY ALL),
     q AS (SELECT a AS repo_id, b AS similar_repo_id, shared_users, shared_users / (x.fans + y.fans - shared_users) AS similarity
           FROM p JOIN n x ON x.r = a JOIN n y ON y.r = b)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, shared_users DESC, similar_repo_id) AS rank,
       similar_repo_id, shared_users, similarity
FROM q QUALIFY rank <= {TOP_K}
"""
DEVELOPER_TEAMS_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT actor.id AS u, repo.id AS r FROM archive_events
                     WHERE type = 'PushEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL
                       AND coalesce(actor.login, '') NOT LIKE '%[bot]'),
     n AS (SELECT u, count(*) AS repos FROM s GROUP BY u),
     p AS (SELECT a.u AS a, b.u AS b FROM s a JOIN s b ON a.r = b.r AND a.u <> b.u JOIN n x ON x.u = a.u JOIN n y ON y.u = b.u
           GROUP BY a.u, b.u, x.repos, y.repos HAVING 100 * count(*) >= {TEAM_PERCENT} * (x.repos + y.repos - count(*))),
     t AS (SELECT a AS user_id, a AS reached FROM p UNION SELECT user_id, b FROM t JOIN p ON reached = a),
     g AS (SELECT user_id, min(reached) AS team_id FROM t GROUP BY user_id)
SELECT user_id, team_id, count(*) OVER (PARTITION BY team_id) AS members FROM g
"""
SHORT_SHARDS_SQL = f"""
WITH s AS (SELECT shard, {_SHARD_DATE} AS load_date, {_SHARD_HOUR} AS shard_hour,
                  count(*) FILTER (WHERE NOT regexp_full_match(line, '\\s*')) AS lines FROM shard_lines GROUP BY ALL),
     m AS (SELECT *, median(lines) OVER (PARTITION BY shard_hour, dayofweek(load_date)) AS usual_lines FROM s)
SELECT * FROM m WHERE 100 * lines < {SHORT_PERCENT} * usual_lines
"""
MISSING_LAKE_HOURS_SQL = MISSING_HOURS_SQL
PUBLISH_LOADS_SQL = BACKFILL_DAYS_SQL
_FORGOTTEN = ", ".join(map(str, FORGOTTEN_USERS))
_ACTOR = f"json_extract_string({_json_object('line')}, '$.actor.id')"
FORGET_USERS_SQL = f"""
WITH rows AS (
  SELECT 'raw' AS store, {_SHARD_DATE} AS load_date, regexp_full_match(line, '\\s*') AS blank,
         CASE WHEN json_valid(line) AND json_type({_json_object('line')}) = 'OBJECT' AND regexp_full_match({_ACTOR}, '-?[0-9]+')
              THEN try_cast({_ACTOR} AS BIGINT) END AS u FROM shard_lines
  UNION ALL SELECT 'facts', {_SHARD_DATE}, false, actor.id FROM archive_events WHERE created_at IS NOT NULL
  UNION ALL SELECT 'counts', load_date, false, user_id FROM activity_counts)
SELECT store, load_date, count(*) FILTER (WHERE u IN ({_FORGOTTEN})) AS removed,
       count(*) FILTER (WHERE coalesce(u NOT IN ({_FORGOTTEN}), true)) AS kept,
       count(*) FILTER (WHERE u IS NULL AND NOT blank) AS unclear
FROM rows GROUP BY ALL
"""
