"""How software gets built: commits, pull requests, reviews and answers, from typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.payloads import is_true_at, json_value, list_of, text_at, whole_number_at
from eventlake.session import prepare

# Event types by what they are about and whether they answer it.
ABOUT = {
    "IssuesEvent": "issue",
    "IssueCommentEvent": "issue",
    "PullRequestEvent": "pull_request",
    "PullRequestReviewEvent": "pull_request",
    "PullRequestReviewCommentEvent": "pull_request",
}
OPENINGS = ("IssuesEvent", "PullRequestEvent")


def _payload(key: str) -> Column:
    return F.col("payload")[key]


def pushed_commits(events: DataFrame) -> DataFrame:
    """Each commit once per repository: who pushed it first, when, its author and message.

    The facts come from the entry with the earliest event time, then event id,
    shard and place in the push.  ``pushes`` counts the events that list the
    commit.
    """
    prepare(events.sparkSession)
    pushes = events.where("type = 'PushEvent' and id is not null and created_at is not null and repo.id is not null")
    entries = pushes.select(
        F.col("repo.id").alias("repo_id"), "created_at", "id", "shard", F.col("actor.id").alias("user_id"),
        F.posexplode(list_of(json_value(_payload("commits")))).alias("place", "entry"),
    )
    listed = entries.select(
        "repo_id", text_at(F.col("entry"), "$.sha").alias("sha"), "id",
        F.struct(
            "created_at", "id", "shard", "place", "user_id",
            text_at(F.col("entry"), "$.author.name").alias("author_name"),
            text_at(F.col("entry"), "$.author.email").alias("author_email"),
            text_at(F.col("entry"), "$.message").alias("message"),
        ).alias("first"),
    ).where("sha is not null")
    per_push = listed.groupBy("repo_id", "sha", "id").agg(F.min("first").alias("first"))
    return (
        per_push.groupBy("repo_id", "sha")
        .agg(F.min("first").alias("first"), F.count("*").alias("pushes"))
        .select(
            "repo_id", "sha", F.col("first.created_at").alias("first_pushed_at"), "pushes",
            "first.user_id", "first.author_name", "first.author_email", "first.message",
        )
    )


def write_commits(events: DataFrame, path: str) -> DataFrame:
    """Write the commit table, ordered by repository so that one repository is in few files, and read it back."""
    pushed_commits(events).repartitionByRange("repo_id", "sha").sortWithinPartitions("repo_id", "sha").write.mode(
        "overwrite"
    ).parquet(path)
    return events.sparkSession.read.parquet(path)


def developer_scorecard(events: DataFrame) -> DataFrame:
    """Per developer and week (its Monday): active days, commits, pull requests opened and merged, and reviews.

    Everything is counted once, however often events repeat it.  A pull request
    counts as merged in the week that opened it, whoever merged it and when.
    """
    prepare(events.sparkSession)
    given = events.where("created_at is not null and actor.id is not null")
    repo, kind, number = F.col("repo.id"), F.col("type"), _payload("number")

    def item(name: str, what: Column) -> Column:
        return F.struct(F.lit(name).alias("kind"), repo.alias("repo_id"), what.cast("string").alias("item"))

    commits = F.transform(list_of(json_value(_payload("commits"))), lambda entry: item("commit", text_at(entry, "$.sha")))
    opened = F.array(item("pull_request", number))
    reviewed = F.array(item("review", whole_number_at(json_value(_payload("pull_request")), "$.number")))
    work = (
        F.when(kind == "PushEvent", commits)
        .when((kind == "PullRequestEvent") & (_payload("action") == "opened"), opened)
        .when(kind == "PullRequestReviewEvent", reviewed)
    )
    day = F.array(F.struct(F.lit("day").alias("kind"), F.lit(None).cast("long").alias("repo_id"), F.to_date("created_at").cast("string").alias("item")))
    items = (
        given.select(
            F.col("actor.id").alias("user_id"),
            F.to_date(F.date_trunc("week", "created_at")).alias("week"),
            F.explode(F.concat(day, F.coalesce(F.when(repo.isNotNull(), work), F.array()))).alias("i"),
        )
        .select("user_id", "week", "i.*")
        .where("item is not null")
        .distinct()
    )
    merged = (
        given.where(repo.isNotNull() & number.isNotNull() & (_payload("action") == "closed"))
        .where(is_true_at(json_value(_payload("pull_request")), "$.merged"))
        .select(F.lit("pull_request").alias("kind"), repo.alias("repo_id"), number.alias("item"), F.lit(True).alias("merged"))
        .distinct()
    )

    def number_of(name: str, alias: str) -> Column:
        return F.count_if(F.col("kind") == name).alias(alias)

    return (
        items.join(merged, ["kind", "repo_id", "item"], "left")
        .groupBy("user_id", "week")
        .agg(
            number_of("day", "active_days"), number_of("commit", "commits"), number_of("pull_request", "pull_requests"),
            F.count_if("merged").alias("merged"), number_of("review", "reviews"),
        )
    )


def first_responses(events: DataFrame) -> DataFrame:
    """How long each issue and pull request waits for the first comment or review by another person.

    Bot accounts don't count as persons.  Threads that are not seen to open
    are left out; those without an answer have none.
    """
    prepare(events.sparkSession)
    about = F.create_map(*[F.lit(x) for pair in ABOUT.items() for x in pair])[F.col("type")]
    given = events.where("created_at is not null and repo.id is not null and actor.id is not null")
    steps = given.where(F.col("type").isin(list(ABOUT))).select(
        F.col("repo.id").alias("repo_id"),
        whole_number_at(json_value(F.when(about == "issue", _payload("issue")).otherwise(_payload("pull_request"))), "$.number").alias("number"),
        F.col("type").isin(list(OPENINGS)).alias("opening"),
        _payload("action").alias("action"),
        about.alias("kind"), "created_at", F.col("actor.id").alias("user_id"), F.col("actor.login").alias("login"),
    ).where("number is not null")
    thread = ["repo_id", "number"]
    opened = steps.where("opening and action = 'opened'").groupBy(*thread).agg(
        F.min(F.struct("created_at", "user_id", "kind")).alias("o")
    ).select(*thread, "o.kind", F.col("o.user_id").alias("opener_id"), F.col("o.created_at").alias("opened_at"))
    person = ~F.coalesce(F.col("login").endswith("[bot]"), F.lit(False))
    # One row per thread, person and moment is enough, so a busy bot or repeated rows stay out of the join.
    answers = steps.where(~F.col("opening") & person).select(*thread, "user_id", "created_at").distinct()
    answered = (
        answers.join(opened.select(*thread, "opener_id", "opened_at"), thread)
        .where("created_at >= opened_at and user_id != opener_id")
        .groupBy(*thread).agg(F.min("created_at").alias("responded_at"))
    )
    waited = (F.unix_micros("responded_at") - F.unix_micros("opened_at")) / 3_600_000_000
    return opened.join(answered, thread, "left").withColumn("hours_waited", waited)
