"""From raw lines to typed events and quarantined rejects.

A line is blank (ignored), rejected ('malformed' when it is not exactly one
JSON object, else 'bad_time' when ``created_at`` is missing, null, not text or
not a valid ISO-8601 instant) or an event.  ``classify_lines`` parses each
line once; the typed events and the rejects are both projections of it, so a
job that needs both should persist the classified rows and split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.lines import created_of, event_of, is_blank, parse_wrapped, reject_of
from eventlake.schemas import EVENT

EVENT_FIELDS = [f.name for f in EVENT.fields]
# Fields a job reads when it only needs to tell events from rejects.
TIME_ONLY = ("created_at",)
# Fields the fact rows and per-user counts are built from.
ACTIVITY_FIELDS = ("type", "created_at", "actor", "repo")
# What a line that is not blank can become.
EVENT_OUTCOME, REJECT_OUTCOME = "event", "reject"


def classify_lines(lines: DataFrame, fields=None) -> DataFrame:
    """Add ``blank`` (bool), ``reject`` (reason or null) and ``event`` (typed struct).

    Blank lines are not parsed at all.  ``fields`` names the event fields to
    read (default: all); ``created_at`` is always read, since it decides
    rejects.  The JSON parse is its own column in its own projection, so every
    field below reads that one parse (the optimizer does not inline an
    expensive expression used several times).
    """
    blank = is_blank("line")
    parsed = lines.withColumn("blank", blank).withColumn(
        "_wrapped", F.when(~F.col("blank"), parse_wrapped("line", fields))
    )
    timed = parsed.withColumn("_created", created_of("_wrapped"))
    return (
        timed.withColumn("reject", F.when(~F.col("blank"), reject_of("_wrapped", "_created")))
        .withColumn("event", F.when(~F.col("blank"), event_of("_wrapped", "_created", fields)))
        .drop("_wrapped", "_created")
    )


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Strict mode: the first rejected line fails the job, naming the line."""
    check = F.when(
        F.col("reject").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("rejected archive line ("), F.col("reject"), F.lit("): line "),
                F.coalesce(F.col("line_id").cast("string"), F.lit("without id")), F.lit(" of "), F.coalesce("shard", F.lit("?")),
            )
        ),
    )
    return _rows_where(classified, check.isNull(), [F.col(c) for c in classified.columns])


def _rows_where(classified: DataFrame, condition, fields: list) -> DataFrame:
    # Selecting rows through ``explode`` of a zero- or one-element array
    # rather than a filter: a filter would be pushed below the parse and
    # repeat the JSON parse inside it.
    packed = F.when(condition, F.array(F.struct(*fields)))
    return classified.select(F.explode(packed).alias("_row")).select("_row.*")


def events_of(classified: DataFrame, *keep: str) -> DataFrame:
    """Typed events of classified lines, with the ``keep`` columns in front."""
    present = classified.schema["event"].dataType.fieldNames()
    fields = [*[F.col(k) for k in keep], *[F.col("event").getField(n).alias(n) for n in present]]
    return _rows_where(classified, ~F.col("blank") & F.col("reject").isNull(), fields)


def rejects_of(classified: DataFrame, *keep: str) -> DataFrame:
    """Quarantine rows of classified lines: line id, shard, reason and raw
    text, then the ``keep`` columns."""
    fields = [F.col("line_id"), F.col("shard"), F.col("reject").alias("reason"), F.col("line"), *[F.col(k) for k in keep]]
    return _rows_where(classified, F.col("reject").isNotNull(), fields)


def outcomes_of(classified: DataFrame, *keep: str) -> DataFrame:
    """What became of each line that is not blank: its ``outcome``, and either
    the typed ``event`` or the quarantine row's columns; both with ``keep``."""
    rejected = F.col("reject").isNotNull()

    def of_reject(name: str):
        return F.when(rejected, F.col(name))

    fields = [
        *[F.col(k) for k in keep],
        F.when(~rejected, F.col("event")).alias("event"),
        *[of_reject(name).alias(name) for name in ("line_id", "shard", "line")],
        F.col("reject").alias("reason"),
        F.when(rejected, REJECT_OUTCOME).otherwise(EVENT_OUTCOME).alias("outcome"),
    ]
    return _rows_where(classified, ~F.col("blank"), fields)


def parse_events(lines: DataFrame, *keep: str, fields=None) -> DataFrame:
    """One typed event per line that is neither blank nor rejected; repeats
    kept.  ``fields`` limits the event fields read (default: all)."""
    return events_of(classify_lines(lines, fields), *keep)


def quarantine_rejects(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Rejected non-blank lines with their shard, raw text and reason.

    With ``strict`` the job fails at the first reject instead.
    """
    classified = classify_lines(lines, TIME_ONLY)
    if strict:
        classified = fail_on_reject(classified)
    return rejects_of(classified)


def infer_event_schema(lines: DataFrame) -> DataFrame:
    """Merged schema of all event lines, overall and per event type.

    Every non-blank line that parses as one JSON object counts.  Schemas merge
    in a distributed aggregate, so the result is one short row per event type
    and one row (``all_types`` true) merging all types.  It shows why the
    payload is read as a text map: its shape differs by event type.
    """
    variant = F.try_parse_json(F.col("line"))
    parsed = lines.select(F.col("line").rlike(r"^\s*\{").alias("_object"), variant.alias("v"))
    objects = _rows_where(
        parsed,
        F.col("_object") & F.col("v").isNotNull(),
        [F.try_variant_get(F.col("v"), "$.type", "string").alias("event_type"), F.col("v")],
    )
    # One rollup gives the rows per type and the row over all types in a
    # single aggregation, so each line is parsed once.
    return (
        objects.rollup("event_type")
        .agg(
            F.grouping("event_type").cast("boolean").alias("all_types"),
            F.count(F.lit(1)).alias("lines"),
            F.expr("schema_of_variant_agg(v)").alias("schema"),
        )
        .select("all_types", "event_type", "lines", "schema")
    )
