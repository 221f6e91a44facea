"""Draw the documents that look most like a target text collection, by hashed n-gram importance weights."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import settle

# Every byte but digits, letters in lower case and those of characters beyond ASCII separates words.
_BETWEEN_WORDS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PARTITION_BITS = 33  # monotonically_increasing_id holds the partition above these


def ngram_hashes(text: str | None, width: int) -> tuple[int, np.ndarray]:
    """(words, CRC-32 of each run of 1 to ``width`` words) of a text; letters A-Z are read as a-z.

    The words are set apart by single spaces, so that each run is one stretch
    of the text.  A scan that lets matches overlap finds a stretch at every
    word's start.
    """
    spaced = _BETWEEN_WORDS.sub(b" ", b" " + (text or "").encode("utf-8", "replace").lower() + b" ")
    hashes = []
    for more in range(width):
        runs = regex.finditer(rb" ([^ ]++(?: [^ ]++){%d})(?= )" % more, spaced, overlapped=True)
        hashes.append(np.fromiter(map(zlib.crc32, map(itemgetter(1), runs)), dtype=np.uint32))
    return spaced.count(b" ") - 1, np.concatenate(hashes)


def _hashed(texts: DataFrame, width: int, buckets: int, kind: str) -> DataFrame:
    """(id, words, features) of each text; features holds a 32-bit bucket number per feature."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [ngram_hashes(text, width) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "words": [words for words, _ in rows],
                    "features": [(hashes % np.uint32(buckets)).tobytes() for _, hashes in rows],
                }
            )

    return texts.mapInPandas(run, f"id {kind}, words long, features binary")


def _bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket; a task sends one row per bucket at most."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch["features"]:
                counts += np.bincount(np.frombuffer(features, dtype=np.uint32), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "held": counts[used]})

    sums = hashed.select("features").mapInPandas(run, "bucket long, held long").groupBy("bucket").agg(F.sum("held"))
    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, held in sums.collect():
        totals[bucket] = held
    return totals


def bucket_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    buckets = len(held)
    target = (wanted + 1).astype(float) * float(held.sum() + buckets)
    corpus = (held + 1).astype(float) * float(wanted.sum() + buckets)
    return np.floor(1000 * np.log(target / corpus)).astype(np.int64)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
    width: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, by how much likelier the target makes them.

    Features are all runs of 1 to ``width`` words, hashed to ``buckets``.  A
    document's ``weight`` is the sum over its features of the log ratio of
    their bucket's share in ``target`` to that in ``docs``, in thousandths.
    ``score`` adds Gumbel noise made from the id and ``seed``, so that the
    highest scores are a random draw by weight and reruns agree.

    Returns a row per document: its id, ``n_features``, ``weight``, ``score``
    and ``rank`` among those drawn (null for others).  Only documents with
    ``least_words`` words take part in the draw; ``percent`` is of their
    number, rounded down.  Equal scores rank by the smaller id.

    Every text is read whole, however long, and scanned once.  A null or empty
    text has no features and weight 0.  A null id draws the noise of an empty
    one and ranks last among equals; repeated rows take part one by one; an
    empty table gives no rows, and an empty target no evidence but smoothing.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    hashed = settle(_hashed(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), width, buckets, kind))
    wanted = _hashed(target.select(F.lit(None).alias("id"), F.col(target_text_column).alias("text")), width, buckets, "int")
    gains = bucket_gains(_bucket_counts(hashed, buckets), _bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([gains[np.frombuffer(features, dtype=np.uint32)].sum() for features in batch], dtype="int64")

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = hashed.select(
        "id",
        (F.octet_length("features") / 4).cast("long").alias("n_features"),
        F.pandas_udf(weigh, "long")("features").alias("weight"),
        F.floor(-1000 * F.log(-F.log(chance))).alias("noise"),
        (F.col("words") >= least_words).alias("eligible"),
    ).withColumn("score", F.col("weight") + F.col("noise"))
    # A row's place in the whole order is its place in its sorted partition and the rows of all before that.
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id")]
    ranked = settle(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id())).withColumn(
        "part", F.shiftright("place", _PARTITION_BITS)
    )
    parts = ranked.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("eligible").alias("able"))
    before, everywhere = Window.orderBy("part"), Window.partitionBy()
    parts = parts.select(
        "part",
        (F.sum("rows").over(before) - F.col("rows")).alias("before"),
        F.floor(F.sum("able").over(everywhere) * F.lit(percent) / 100).alias("drawn"),
    )
    rank = F.col("place").bitwiseAND(F.lit((1 << _PARTITION_BITS) - 1)) + F.col("before") + 1
    return ranked.join(parts, "part").select(
        F.col("id").alias(id_column), "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")
    )
