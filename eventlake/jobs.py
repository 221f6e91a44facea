"""Ready-to-run jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``<root>/<name>.parquet``: ``shard_lines``, ``archive_events``,
``activity_counts``, ``load_runs``, ``archive_outages``) and returns a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's shared checkpoint folder and return what the table holds
afterwards.  Parameters default to the analysis month and the values below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import streaming
from eventlake.operators import activity, approx, communities, development, drift, histories, parse, quality, reports
from eventlake.operators import runs, shards, stored
from eventlake.plans import checked, forget, load, publish
from eventlake.plans.load import Targets
from eventlake.plans.maintenance import import_counts, repair_counts_table
from eventlake.schemas import COUNT_KEYS
from eventlake.session import prepare, scratch_path
from eventlake.sinks.lake import land_raw as land_raw_lines, read_lake, read_typed, rewrite_typed as rewrite_typed_copy
from eventlake.sinks.tables import read_active_users, read_general_activity, write_active_users as write_counts
from eventlake.sinks.tables import write_general_activity as write_facts
from eventlake.sources.lines import lines_of_period, read_shards as tag_shard_lines, spread
from eventlake.sources.files import stored_files
from eventlake.sources.tables import read_table

# The month the dashboard analyses.
PERIOD_START = dt.date(2022, 4, 1)
PERIOD_END = dt.date(2022, 4, 30)
# Default size of top-k reports.
TOP_K = 10
# Event types of the dashboard's filtered question.
CHOSEN_TYPES = ("PushEvent", "PullRequestEvent")
# Default date of the daily load, and of the reload (a load that was appended twice).
LOAD_DATE = dt.date(2022, 4, 2)
RELOAD_DATE = dt.date(2022, 4, 6)
# Dates loaded into the named tables; one comes twice.
NAMED_LOADS = (dt.date(2022, 4, 2), dt.date(2022, 4, 3), dt.date(2022, 4, 2))
# Days over which new stars are compared, and shares, in percent, for teams and short shards.
TREND_DAYS = 7
TEAM_PERCENT = 50
SHORT_PERCENT = 50
# Users to delete from all stores.
FORGOTTEN_USERS = (2_100_000_007,)
# Number of files of the typed copy, as in the sizing trial.
TYPED_FILES = 24

_COUNTS_DDL = "day date, user_id bigint, username string, avatar_url string, event_type string, count bigint"

# An analyst's question to the view ``activity_facts``: which kinds of activity are weekend work?
WEEKEND_WORK = """
SELECT event_type,
       count_if(weekday IN ('Saturday', 'Sunday')) AS weekend_events,
       count_if(weekday IN ('Saturday', 'Sunday')) / count(*) AS weekend_share,
       count(DISTINCT CASE WHEN weekday IN ('Saturday', 'Sunday') THEN repo.id END) AS weekend_repos
FROM activity_facts
GROUP BY event_type
"""


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "archive_events")


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return activity.general_activity(_events(spark, root))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "shard_lines")


def _all_lines(spark: SparkSession, root: str) -> DataFrame:
    # Jobs that parse every line spread a thinly split table over all cores.
    return spread(_lines(spark, root))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "activity_counts")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "load_runs")


def _targets(spark: SparkSession, label: str) -> Targets:
    base = scratch_path(spark, label)
    return Targets(f"{base}/general_activity", f"{base}/active_users", f"{base}/rejects")


# Fact rows and per-user counts -------------------------------------------------


def general_activity(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of every typed event with a time."""
    return _facts(spark, root)


def flatten_user(spark: SparkSession, root: str) -> DataFrame:
    """Events with the user's id, login and avatar as plain columns."""
    return activity.flatten_user(_events(spark, root))


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per-user daily counts of all typed events."""
    return activity.active_users(_events(spark, root))


def active_users_by_load_date(spark: SparkSession, root: str) -> DataFrame:
    """Per-user daily counts kept apart by the load date of each event's shard."""
    return activity.active_users_by_load_date(_events(spark, root))


def rank_active_users(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest per-user daily counts, ranked."""
    return activity.rank_active_users(_events(spark, root), k)


def filter_event_types(spark: SparkSession, root: str, types=CHOSEN_TYPES) -> DataFrame:
    """Fact rows of the chosen event types."""
    return activity.filter_event_types(_facts(spark, root), types)


def filter_period(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Fact rows of a period of event dates."""
    return activity.filter_period(_facts(spark, root), start, end)


def activity_sql(spark: SparkSession, root: str, query: str = WEEKEND_WORK) -> DataFrame:
    """Fact rows exposed as the view ``activity_facts`` and queried in SQL."""
    return activity.activity_sql(_facts(spark, root), query)


def write_general_activity(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Write the fact rows of the load dates [start, end] and read them back."""
    events = activity.with_load_date(_events(spark, root))
    events = events.where(F.col("load_date").between(F.lit(start), F.lit(end)))
    path = scratch_path(spark, "general_activity")
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    write_facts(activity.general_activity(events, "load_date"), path, days)
    return read_general_activity(spark, path).where(F.col("load_date").between(F.lit(start), F.lit(end)))


def write_active_users(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Write the per-user daily counts of the load dates [start, end] and read them back."""
    events = activity.with_load_date(_events(spark, root))
    events = events.where(F.col("load_date").between(F.lit(start), F.lit(end)))
    counts = activity.active_users_by_load_date(events)
    path = scratch_path(spark, "active_users")
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    write_counts(counts, path, days)
    return read_active_users(spark, path).where(F.col("load_date").between(F.lit(start), F.lit(end)))


# Dashboard reports ------------------------------------------------------------


def activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Events per calendar day: the base of the most-active-day question."""
    return reports.activity_by_day(_facts(spark, root))


def activity_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Events per weekday, totalled over all dates."""
    return reports.activity_by_weekday(_facts(spark, root))


def activity_by_day_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Events per event type and day."""
    return reports.activity_by_day_and_type(_facts(spark, root))


def activity_by_weekday_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Events per event type and weekday."""
    return reports.activity_by_weekday_and_type(_facts(spark, root))


def activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC hour of day over all dates."""
    return reports.activity_by_hour(_facts(spark, root))


def hour_weekday_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Events per weekday and hour: the grid of a weekly heat map."""
    return reports.hour_weekday_heatmap(_facts(spark, root))


def busiest_day(spark: SparkSession, root: str) -> DataFrame:
    """The most active day of the input; ties all returned."""
    return reports.busiest_day(_facts(spark, root))


def busiest_weekday(spark: SparkSession, root: str) -> DataFrame:
    """The most active weekday by total events; ties all returned."""
    return reports.busiest_weekday(_facts(spark, root))


def busiest_day_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The most active day of each event type."""
    return reports.busiest_day_by_type(_facts(spark, root))


def busiest_weekday_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The most active weekday of each event type."""
    return reports.busiest_weekday_by_type(_facts(spark, root))


def busiest_weekday_by_mean(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The weekday with most events per occurrence in the period."""
    return reports.busiest_weekday_by_mean(_facts(spark, root), start, end)


def busiest_day_for_types_in_period(
    spark: SparkSession, root: str, types=CHOSEN_TYPES, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """The dashboard's filtered question: busiest day for chosen types in a period."""
    return reports.busiest_day_for_types_in_period(_facts(spark, root), types, start, end)


def busiest_day_without_bots(spark: SparkSession, root: str) -> DataFrame:
    """The most active day counting human accounts only."""
    return reports.busiest_day_without_bots(_facts(spark, root))


def bot_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of events made by bot logins."""
    return reports.bot_share_by_day(_facts(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: events, distinct users, repositories and event types."""
    return reports.daily_summary(_facts(spark, root))


def event_type_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each event type's share of its day's events."""
    return reports.event_type_share_by_day(_facts(spark, root))


def top_users_by_day(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The most active user ids of each day, renames counted together."""
    return reports.top_users_by_day(_facts(spark, root), k)


def top_repos(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The repositories with most events over the input."""
    return reports.top_repos(_facts(spark, root), k)


def distinct_actors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct active user ids per day."""
    return reports.distinct_actors_by_day(_facts(spark, root))


def event_type_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Event types present, with volume and first and last event time."""
    return reports.event_type_catalog(_facts(spark, root))


def repo_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day and repository: events and distinct acting users."""
    return reports.repo_activity_by_day(_facts(spark, root))


def first_seen_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day: user ids seen for the first time, and all active user ids."""
    return reports.first_seen_users(_facts(spark, root))


def weekday_hour_share_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Each event type's share of its events per weekday and hour."""
    return reports.weekday_hour_share_by_type(_facts(spark, root))


def active_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per user id: longest run of consecutive active days, its span and all active days."""
    return reports.active_streaks(_facts(spark, root))


def approx_distinct_actors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active user ids per day, within a few percent."""
    return approx.approx_distinct_actors_by_day(_facts(spark, root))


def approx_user_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of events per user and day, per event type."""
    return approx.approx_user_count_quantiles(_facts(spark, root))


def heavy_actors(spark: SparkSession, root: str) -> DataFrame:
    """Accounts making at least one percent of all events."""
    return approx.heavy_actors(_facts(spark, root))


def pull_request_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per pull request: opened, first closed, hours between and whether merged."""
    return histories.pull_request_turnaround(_events(spark, root))


def work_sessions(spark: SparkSession, root: str, gap_minutes: float = histories.SESSION_GAP_MINUTES) -> DataFrame:
    """Per user id: spells of work without a longer pause than ``gap_minutes``."""
    return histories.work_sessions(_events(spark, root), gap_minutes)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users first seen in a week who are active again in later weeks."""
    return histories.weekly_retention(_events(spark, root))


def rename_timeline(spark: SparkSession, root: str) -> DataFrame:
    """First and last time of each login of users with several."""
    return histories.rename_timeline(_events(spark, root))


def org_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct acting users per organisation and day."""
    return histories.org_activity_by_day(_events(spark, root))


def developer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per developer and week: active days, commits, pull requests opened and merged, and reviews."""
    return development.developer_scorecard(_events(spark, root))


def pushed_commits(spark: SparkSession, root: str) -> DataFrame:
    """Write the commit table, each commit once per repository, and read it back."""
    return development.write_commits(_events(spark, root), scratch_path(prepare(spark), "commits"))


def first_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per issue and pull request: the wait for the first answer by another person."""
    return development.first_responses(_events(spark, root))


def developer_teams(spark: SparkSession, root: str, percent: int = TEAM_PERCENT) -> DataFrame:
    """Developers grouped by the repositories they push to."""
    return communities.developer_teams(_events(spark, root), percent)


def similar_repos(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """For every repository the others that the same users starred."""
    return communities.similar_repos(_events(spark, root), k)


def trending_repos(
    spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END, days: int = TREND_DAYS, k: int = TOP_K
) -> DataFrame:
    """Per day, the repositories whose new stars grew most."""
    return communities.trending_repos(_events(spark, root), start, end, days, k)


# Checks of the typed events -----------------------------------------------------


def renamed_users(spark: SparkSession, root: str) -> DataFrame:
    """User ids seen under more than one login."""
    return quality.renamed_users(_events(spark, root))


def renamed_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repository ids seen under more than one name."""
    return quality.renamed_repos(_events(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events stored in a shard later than their own hour."""
    return quality.late_events(_events(spark, root))


def late_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per load date, events by whole hours of lateness (0 on time)."""
    return quality.late_lag_histogram(_events(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Event ids stored more than once, with their shards."""
    return quality.duplicate_events(_events(spark, root))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, from its earliest shard."""
    return quality.dedup_events(_events(spark, root))


def wide_id_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose user, repo or org id exceeds the 32-bit range."""
    return quality.wide_id_events(_events(spark, root))


def event_quality_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per shard, typed rows missing time, actor, repo or type, and repeated ids."""
    return quality.event_quality_by_shard(_events(spark, root))


def payload_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per payload key and value of every event."""
    return quality.payload_entries(_events(spark, root))


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payload keys per event type, how often they occur and how long values get."""
    return quality.payload_key_profile(_events(spark, root))


# Raw lines and shards -----------------------------------------------------------


def read_shards(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Lines of the shards of [start, end], tagged with load date and hour."""
    return tag_shard_lines(_lines(spark, root), start, end)


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every valid line."""
    return parse.parse_events(_all_lines(spark, root), "line_id")


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with their reason."""
    return parse.quarantine_rejects(_all_lines(spark, root))


def infer_event_schema(spark: SparkSession, root: str) -> DataFrame:
    """Merged schema of the event lines, overall and per event type."""
    return parse.infer_event_schema(_all_lines(spark, root))


def shard_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per shard file: load date, hour and raw-lake path parts."""
    return shards.shard_keys(_lines(spark, root))


def shard_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: blank, rejected, event, repeated and late lines."""
    return shards.shard_profile(_all_lines(spark, root))


def missing_hours(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Archive hours of the period without any shard line."""
    return shards.missing_hours(_lines(spark, root), start, end)


def unexpected_gaps(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Missing hours with the known outage explaining each, or none."""
    outages = read_table(prepare(spark), root, "archive_outages")
    return shards.unexpected_gaps(_lines(spark, root), outages, start, end)


def missing_lake_hours(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Land all lines in a raw lake and find its missing hours from the lake's files alone."""
    lake = scratch_path(prepare(spark), "raw_lake")
    land_raw_lines(_lines(spark, root), lake)
    return shards.missing_stored_hours(spark, lake, start, end)


def short_shards(spark: SparkSession, root: str, percent: int = SHORT_PERCENT) -> DataFrame:
    """Shards with far fewer lines than usual for their hour and day of the week."""
    return shards.short_shards(_lines(spark, root), percent)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per load date, unknown keys of raw events and known keys with values of a wrong type."""
    return drift.schema_drift(_all_lines(spark, root))


def reconcile_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per load date, events parsed from raw lines against stored counts."""
    return shards.reconcile_loads(_all_lines(spark, root), _counts(spark, root))


def land_raw(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Land the lines of [start, end] in a raw lake and return what it holds."""
    lake = scratch_path(spark, "raw_lake")
    lines = lines_of_period(_lines(spark, root), start, end)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    land_raw_lines(lines, lake, days)
    return read_lake(spark, lake)


def rewrite_typed(spark: SparkSession, root: str, files: int = TYPED_FILES) -> DataFrame:
    """Rewrite the valid lines as a typed Parquet copy and read it back."""
    target = scratch_path(spark, "typed_copy")
    rewrite_typed_copy(_all_lines(spark, root), target, files)
    return read_typed(spark, target)


# Loads ----------------------------------------------------------------------------


def daily_load(spark: SparkSession, root: str, day=LOAD_DATE) -> DataFrame:
    """Run the daily load of ``day`` into fresh tables; its stored counts."""
    return load.daily_load(_lines(spark, root), _targets(spark, "daily_load"), day)


def backfill_days(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Load every date of [start, end] in one job; the stored counts."""
    return load.backfill(_lines(spark, root), _targets(spark, "backfill"), start, end)


def reload_day(spark: SparkSession, root: str, day=RELOAD_DATE) -> DataFrame:
    """Reload ``day`` into the stored counts table and return the whole table."""
    targets = _targets(spark, "reload")
    import_counts(_counts(spark, root), targets.active_users)
    return load.reload_day(_lines(spark, root), targets, day)


def load_named_tables(spark: SparkSession, root: str, dates=NAMED_LOADS, mode: str = "append", fmt: str = "orc") -> DataFrame:
    """Load ``dates`` into two tables that SQL reads by name; the counts table."""
    base = scratch_path(prepare(spark), "named")
    run = base.rsplit("-", 1)[-1]
    targets = Targets(f"{base}/general_activity", f"{base}/active_users", f"{base}/rejects", fmt)
    return load.load_named_tables(
        _lines(spark, root), targets, dates, f"general_activity_{run}", f"active_users_{run}", mode
    )


def publish_loads(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Load a period and publish it to two named tables at once; the counts table."""
    base = scratch_path(prepare(spark), "published")
    run = base.rsplit("-", 1)[-1]
    names = f"published_activity_{run}", f"published_users_{run}"
    return publish.publish_loads(_lines(spark, root), base, load.dates_between(start, end), *names)


def forget_users(spark: SparkSession, root: str, users=FORGOTTEN_USERS) -> DataFrame:
    """Fill the raw lake and both tables, delete ``users`` from all three and account for what was removed."""
    base = scratch_path(prepare(spark), "forget")
    lake, facts, counts = f"{base}/lake", f"{base}/general_activity", f"{base}/active_users"
    land_raw_lines(_lines(spark, root), lake)
    write_facts(activity.general_activity(activity.with_load_date(_events(spark, root)), "load_date"), facts, mode="append")
    import_counts(_counts(spark, root), counts)
    return forget.forget_users(spark, lake, facts, counts, users)


def catch_up_loads(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Load every scheduled day that never succeeded; the whole counts table."""
    targets, run_log = _targets(spark, "catch_up"), scratch_path(spark, "run_log")
    import_counts(_counts(spark, root), targets.active_users)
    _runs(spark, root).write.parquet(run_log)
    return checked.catch_up_loads(_lines(spark, root), run_log, targets, start, end)


def audited_load(
    spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END, most_missing: int = 2, most_rejected: int = 20
) -> DataFrame:
    """Load the days whose shards are complete and clean enough; the audit of all days."""
    outages = read_table(prepare(spark), root, "archive_outages")
    return checked.audited_load(
        _lines(spark, root), outages, _targets(spark, "audited"), start, end, most_missing, most_rejected
    )


def dashboard_from_archive(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """From raw shards through both stored tables to the dashboard's answers."""
    return checked.dashboard_from_archive(_lines(spark, root), _targets(spark, "dashboard"), start, end)


# Stored counts --------------------------------------------------------------------


def compact_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-user daily counts merged over loads, repeats counted once."""
    return stored.compact_active_users(_counts(spark, root))


def repair_duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the load dates of the stored counts that were appended twice;
    return the repaired table."""
    path = scratch_path(spark, "counts")
    import_counts(_counts(spark, root), path)
    repair_counts_table(spark, path)
    return read_active_users(spark, path)


def duplicated_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load dates whose rows were appended to the stored counts more than once."""
    return stored.duplicated_loads(_counts(spark, root))


def busiest_day_from_counts(spark: SparkSession, root: str) -> DataFrame:
    """The most active day according to the stored counts."""
    return stored.busiest_day_from_counts(_counts(spark, root))


def busiest_weekday_from_counts(spark: SparkSession, root: str) -> DataFrame:
    """The most active weekday according to the stored counts."""
    return stored.busiest_weekday_from_counts(_counts(spark, root))


def user_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per day and user id, stored events, logins and event types."""
    return stored.user_daily_totals(_counts(spark, root))


def rank_stored_users(spark: SparkSession, root: str, k: int = TOP_K, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """User ids ranked by stored events in a period."""
    return stored.rank_stored_users(_counts(spark, root), k, start, end)


# Load runs --------------------------------------------------------------------------


def pending_days(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Scheduled dates without a successful load attempt."""
    return runs.pending_days(_runs(spark, root), start, end)


def run_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date: attempts, outcomes, final state and time spent."""
    return runs.run_attempts(_runs(spark, root))


def load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: last shard landing, first successful load and hours between."""
    return runs.load_latency(_runs(spark, root), _lines(spark, root))


def double_loaded_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates loaded successfully more than once, with the stored rows repeated."""
    return runs.double_loaded_days(_runs(spark, root), _counts(spark, root))


# Streams ------------------------------------------------------------------------------


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if stored_files(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def stream_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per-user daily counts kept current from the typed events read as a stream."""
    base = scratch_path(prepare(spark), "stream_active_users")
    _run(streaming.start_active_users(streaming.stream_table(spark, root, "archive_events"), f"{base}/out", f"{base}/ck"))
    counts = streaming.read_counts(spark, f"{base}/out", COUNT_KEYS, "count")
    return spark.createDataFrame([], _COUNTS_DDL) if counts is None else counts


def stream_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour window and type, maintained from the typed events stream."""
    base = scratch_path(prepare(spark), "stream_hourly")
    _run(streaming.start_hourly_activity(streaming.stream_table(spark, root, "archive_events"), f"{base}/out", f"{base}/ck"))
    counts = streaming.read_counts(spark, f"{base}/out", ["window_start", "event_type"], "events")
    return spark.createDataFrame([], "window_start timestamp, event_type string, events bigint") if counts is None else counts


def stream_watermarked_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per type written once per window after a two-hour lateness allowance."""
    base = scratch_path(prepare(spark), "stream_watermarked")
    _run(streaming.start_watermarked_hourly(streaming.stream_table(spark, root, "archive_events"), f"{base}/out", f"{base}/ck"))
    df = _read_or_empty(spark, f"{base}/out", "window_start timestamp, window_end timestamp, event_type string, events bigint")
    return df.select("window_start", "window_end", "event_type", "events")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines routed to a quarantine as the shard lines stream in."""
    base = scratch_path(prepare(spark), "stream_quarantine")
    _run(streaming.start_quarantine(streaming.stream_table(spark, root, "shard_lines"), f"{base}/out", f"{base}/ck"))
    df = _read_or_empty(spark, f"{base}/out", "line_id bigint, shard string, reason string, line string")
    return df.select("line_id", "shard", "reason", "line")


def stream_day_totals_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-day event totals upserted as the shard lines stream in."""
    base = scratch_path(prepare(spark), "stream_day_totals")
    _run(streaming.start_day_totals(streaming.stream_table(spark, root, "shard_lines"), f"{base}/out", f"{base}/ck"))
    df = _read_or_empty(spark, f"{base}/out", "day date, events bigint, last_landed_at timestamp")
    return df.select("day", "events", "last_landed_at")


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the dates of shard lines as they land; the stored counts of all loads."""
    targets = _targets(prepare(spark), "incremental")
    base = scratch_path(spark, "incremental_ck")
    landed = streaming.stream_table(spark, root, "shard_lines")
    _run(streaming.start_incremental_load(landed, lambda: _lines(spark, root), targets, f"{base}/ck"))
    return _read_or_empty(spark, targets.active_users, "load_date date, " + _COUNTS_DDL).select("load_date", *COUNT_KEYS, "count")
