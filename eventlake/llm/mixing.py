"""Mix text sources to target weights along a curriculum that changes over training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import WORD_PATTERN
from eventlake.session import settle

# Slices of a source's shuffled documents; each is summed by itself, so no source is one task.
SLICES = 1024


def _repeating(values: Sequence[float], rank: Column) -> Column:
    """The value at ``rank`` (from 0) of a list that repeats."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod(rank, F.lit(len(values))) + 1).cast("int"))


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, most: float, ramps: Sequence[tuple[float, float]]
) -> DataFrame:
    """Add ``target`` (words to take) and the ramp of each source to (source_key, source_size).

    The targets share ``share`` times all words by weight.  A source gives at
    most ``most`` times its size; what it cannot give is shared by weight
    among the others.  Sources are put in order of the words per weight at
    which they run out, and the level that all others reach follows from
    running sums.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = (
        sources.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", _repeating(weights, F.col("rank")))
        .withColumn("limit", most * F.col("source_size"))
    )
    spent, weighed = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("limit", "weight"))
    level = (share * F.sum("source_size").over(everything) - spent) / (F.sum("weight").over(everything) - weighed)
    return (
        ranked.withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .withColumn("ramp_from", _repeating([a for a, _ in ramps], F.col("rank")))
        .withColumn("ramp_to", _repeating([b for _, b in ramps], F.col("rank")))
        .select("source_key", "source_size", "target", "ramp_from", "ramp_to")
    )


def _mixed(docs, id_column, source_column, text_column, weights, share, most, ramps, seed) -> DataFrame:
    """Each document as a struct, with its size, its source's figures, the words taken and the positions given."""
    sized = docs.select(
        F.struct("*").alias("document"),
        F.col(id_column).alias("id"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)).cast("long"), F.lit(0)).alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("source_key"),
        F.xxhash64(F.lit(seed), id_column).alias("shuffled"),
    ).withColumn("slice", F.shiftrightunsigned("shuffled", 64 - (SLICES - 1).bit_length()))
    slices = settle(sized.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size")))
    sources = slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))
    in_order = Window.partitionBy("source_key").orderBy("slice")
    plan = slices.select(
        "source_key", "slice", (F.sum("slice_size").over(in_order) - F.col("slice_size")).alias("slice_start")
    ).join(source_targets(sources, weights, share, most, ramps), "source_key")
    in_slice = Window.partitionBy("source_key", "slice").orderBy("shuffled", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sized.withColumn("reached", F.sum("size").over(in_slice) - F.col("size"))
        .join(plan, ["source_key", "slice"])
        .withColumn("start", F.col("slice_start") + F.col("reached"))
        .withColumn("passes", F.expr("if(source_size > 0, int(floor(target / source_size)), 0)"))
        .withColumn("part", F.expr("least(size, greatest(0, round(target) - passes * source_size - start))").cast("long"))
        .withColumn("taken", F.expr("passes * size + part"))
        .withColumn("copies", F.expr("if(size > 0, passes + int(part > 0 and 2 * part >= size), 0)"))
        .withColumn(
            "positions",
            F.expr(
                """if(copies > 0, transform(
                       transform(sequence(0, copies - 1), copy -> least(1d, (copy * source_size + start) / target)),
                       share -> if(ramp_from = ramp_to, share,
                                   (sqrt(pow(ramp_from, 2) + share * (pow(ramp_to, 2) - pow(ramp_from, 2))) - ramp_from)
                                   / (ramp_to - ramp_from))), array())"""
            ),
        )
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    ramps: Sequence[tuple[float, float]] = ((1, 3), (1, 1), (3, 1)),
    seed: int = 17,
) -> DataFrame:
    """Decide how many words of each document a training mix takes, and when.

    Returns a row per document: its id, ``size`` (its words), ``source_size``,
    ``target`` (words wanted of its source), ``taken`` (words the mix takes of
    it, repeats counted) and ``positions`` (the moments of training, from 0 to
    1, at which its copies come).

    Sources in code-point order, a null one last, get ``weights`` and ``ramps``
    in turn, repeating.  A ramp is a source's rate at the start and at the end
    of training, with a straight line between.  Its integral is the demand for
    the source's words up to a moment, and a document comes when the demand
    reaches the words before it, which inverts that integral.  A source's
    documents are shuffled by a hash of their ids and read as often as the
    target asks; the last pass stops when the target is met, within a document
    if need be.

    A null or empty text has no words and is never taken.  Repeated rows count
    as documents of their own, a null id is an id like others, and an empty
    table gives no rows.
    """
    mixed = _mixed(docs, id_column, source_column, text_column, weights, share, most, ramps, seed)
    return mixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "taken", "positions")


def training_order(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    ramps: Sequence[tuple[float, float]] = ((1, 3), (1, 1), (3, 1)),
    seed: int = 17,
) -> DataFrame:
    """The documents of the mix of :func:`mix_sources` in training order, with the columns of ``docs``.

    A document stands there once per copy.  The one that a source's target
    cuts off stays whole if at least half of it is taken.
    """
    mixed = _mixed(docs, id_column, source_column, text_column, weights, share, most, ramps, seed)
    return (
        mixed.select("document", "shuffled", F.explode("positions").alias("position"))
        .orderBy("position", "shuffled")
        .select("document.*")
    )
