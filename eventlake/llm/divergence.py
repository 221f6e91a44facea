"""Compare the vocabulary of a corpus's sources, language by language."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import settle

# A term: letters, and all characters beyond ASCII, as UTF-8 in lower case.
_TERM = re.compile(rb"[a-z\x80-\xFF]+")
# A task passes its counts on when it holds so many.
HELD_COUNTS = 300_000


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts (lang, source, term, count, texts) from distinct texts and their copies per source."""
    held: dict[tuple, list[int]] = {}

    def rows() -> pd.DataFrame:
        out = pd.DataFrame([(*key, *sums) for key, sums in held.items()], columns=["lang", "source", "term", "count", "texts"])
        out["term"] = out["term"].map(lambda term: term.decode("utf-8", "replace"))
        held.clear()
        return out

    for batch in batches:
        for lang, text, sources, copies in zip(batch["lang"], batch["text"], batch["sources"], batch["copies"]):
            found = Counter(_TERM.findall(text.encode("utf-8", "replace").lower()))
            for source, times in zip(sources, copies.tolist()):
                for term, count in found.items():
                    sums = held.setdefault((lang, source, term), [0, 0])
                    sums[0] += count * times
                    sums[1] += times
            if len(held) > HELD_COUNTS:
                yield rows()
    yield rows()


def _share(count: Column, total: str, terms: str) -> Column:
    """Smoothed share of a count in billionths, at least 1; decimals keep large products exact."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, F.greatest(F.col(total) + 2 * F.col(terms), F.lit(1)).cast("decimal(20,0)"))


def _gap(p: str, q: str) -> Column:
    """How far two shares are apart: their squared difference over their sum, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _text_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(a row per distinct text of a language with its copies per source, the (lang, source) groups).

    Copies are counted by digest before texts move, so a text that fills much
    of the corpus travels once per task.
    """
    keyed = docs.withColumn("digest", F.sha2("text", 256))
    per_source = settle(keyed.groupBy("lang", "digest", "source").count())
    copies = per_source.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "count")).alias("held"))
    texts = keyed.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    collapsed = texts.join(copies, ["lang", "digest"]).select(
        "lang", "text", F.col("held.source").alias("sources"), F.col("held.count").alias("copies")
    )
    return collapsed, per_source.select("lang", "source").distinct()


def source_divergence(
    docs: DataFrame,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    least_texts: int = 10,
    top: int = 10,
) -> DataFrame:
    """Tell how much each source's wording differs from that of other sources and of its language.

    Terms are runs of letters and characters beyond ASCII, A-Z read as a-z.  A
    language keeps those in at least ``least_texts`` of its documents.  Shares
    of terms are smoothed, counted in billionths and compared by their squared
    difference over their sum, all in whole numbers.

    Returns rows (``lang``, ``source``, ``part``, ``item``, ``value``,
    ``rank``).  Part ``pair`` has a row per other source of the language, the
    item, with the sum over all kept terms.  Part ``term`` has the ``top``
    terms that the source uses more than its language does.  Ranks start at 1
    per group and part; equal values rank by item.

    Equal texts of a language are tokenized once and weighed by their copies.
    Pairs of sources meet only at terms that both use.  What a term adds where
    one of them lacks it depends on the count alone, so those terms are added
    up by count.

    A null text, language or source counts as an empty one.  A source without
    kept terms takes part with counts of 0; in a language without any, all
    pairs have the value 0.  Repeated rows are documents of their own, texts
    are read whole, and an empty table gives no rows.
    """
    given = docs.select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
          for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text")))
    )
    texts, groups = _text_copies(given)
    # Tasks have added up their counts, so a term's few rows can meet at once, for all sources together.
    counts = (
        texts.mapInPandas(_term_counts, "lang string, source string, term string, count long, texts long")
        .repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts"))
    )
    of_term = Window.partitionBy("lang", "term")
    kept = settle(
        counts.select("*", F.sum("count").over(of_term).alias("everywhere"), F.sum("texts").over(of_term).alias("in_texts"))
        .where(F.col("in_texts") >= least_texts)
        .drop("texts", "in_texts")
    )
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    of_lang = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = settle(
        groups.join(sizes, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0)
        .withColumn("none", _share(F.lit(0), "total", "terms"))
    )
    shares = settle(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none",
        _share(F.col("count"), "total", "terms").alias("p"),
        _share(F.col("everywhere"), "lang_total", "terms").alias("q"),
    ))
    own = [F.col("lang"), F.col("source")]
    terms = shares.where("p > q").select(*own, F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    pairs = _pair_gaps(shares.drop("q"), groups).select(*own, F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def _pair_gaps(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, in both directions."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    # As if both sources lacked all terms of the language.
    value = (F.col("terms") * _gap("none", "other_none")).alias("value")
    lacking = groups.join(others, "lang").where("source != item").select("lang", "source", "item", value)
    # As if a term that one source uses were missing in the other.
    by_share = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))
    one_sided = by_share.join(others, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("n") * (_gap("p", "other_none") - _gap("none", "other_none"))).alias("value")
    )
    # What terms that both use really add.
    other = shares.toDF("lang", "item", "term", "other_none", "other_p")
    shared = shares.join(other, ["lang", "term"]).where("source < item").select(
        "lang", "source", "item",
        (_gap("p", "other_p") - _gap("p", "other_none") - _gap("none", "other_p") + _gap("none", "other_none")).alias("value"),
    )
    half = one_sided.unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    turned = half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return lacking.unionByName(half).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
