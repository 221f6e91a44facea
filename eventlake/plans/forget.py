"""Delete users who ask for it from the raw lake and both stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.lines import is_blank
from eventlake.functions.shards import shard_name
from eventlake.operators.drift import whole_object
from eventlake.session import prepare, staged
from eventlake.sinks.lake import land_raw, read_lake
from eventlake.sinks.tables import read_active_users, read_general_activity, write_active_users, write_general_activity


def acting_user(line: Column | str) -> Column:
    """The ``actor.id`` of a line that is one JSON object, a whole number with or without quotes."""
    actor = F.try_variant_get(whole_object(line), "$.actor.id", "variant")
    known = F.schema_of_variant(actor).isin("BIGINT", "STRING")
    text = F.when(known, F.try_variant_get(actor, "$", "string"))
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("long"))


def _forget(
    store: str, rows: DataFrame, user: Column, blank: Column, users: list[int], rewrite: Callable[[DataFrame, list], None]
) -> list[tuple]:
    """Rewrite the load dates of one store that hold rows of ``users``; what each date held before."""
    gone = F.coalesce(user.isin(users), F.lit(False))
    account = (
        rows.groupBy("load_date")
        .agg(
            F.count_if(gone).alias("removed"), F.count_if(~gone).alias("kept"), F.count_if(user.isNull() & ~blank).alias("unclear")
        )
        .collect()  # a row per load date
    )
    touched = [r.load_date for r in account if r.removed]
    if touched:
        left = rows.where(F.col("load_date").isin(touched) & ~gone)
        # Kept apart first, since a date is not overwritten while it is being read.
        with staged(left, f"kept_{store}") as kept:
            rewrite(kept, touched)
    return [(store, *r) for r in account]


def forget_users(spark: SparkSession, lake: str, facts: str, counts: str, users: Iterable[int]) -> DataFrame:
    """Remove every row of ``users`` from the raw lake and the tables at ``facts`` and ``counts``.

    Returns a row per store and load date: the rows ``removed`` and ``kept``,
    and those kept that name no user (``unclear``), which need a look by hand.
    Dates without rows of these users are left untouched.  The raw lines go
    first, so that no reload can bring a user back.
    """
    prepare(spark)
    ids, no = sorted(set(users)), F.lit(False)

    def land(kept: DataFrame, dates: list) -> None:
        land_raw(kept.select(shard_name("load_date", "shard_hour").alias("shard"), "line"), lake, dates)

    done = [
        *_forget("raw", read_lake(spark, lake), acting_user("line"), is_blank("line"), ids, land),
        *_forget(
            "facts", read_general_activity(spark, facts), F.col("user.id"), no, ids,
            lambda kept, dates: write_general_activity(kept, facts, dates),
        ),
        *_forget(
            "counts", read_active_users(spark, counts), F.col("user_id"), no, ids,
            lambda kept, dates: write_active_users(kept, counts, dates),
        ),
    ]
    return spark.createDataFrame(done, "store string, load_date date, removed long, kept long, unclear long")
