"""Near-duplicate documents by one-permutation MinHash and verified word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import send_small_batches, settle
from eventlake.llm.linking import linked_groups
from eventlake.llm.shingles import mix, shingle_hashes

# 32 bands of 4 bins: a pair at similarity 0.8 shares no band once in 20 million pairs.
BINS = 128
BAND_BINS = 4
# Up to so many ids, the texts to compare are picked out before the shuffle.
BROADCAST_IDS = 200_000
# Bits that tell sets apart before their texts are read, and how many of them every bucket holds.
PARITY_BITS = 1024
BUCKET_BITS = 256

_SIGNED_DDL = "id long, n_shingles long, set_a long, set_b long, parity array<long>, bands array<long>"


# For every bin its own random order of all bins, the same for all documents.
_ORDERS = mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a non-empty sorted hash set.

    The value range is cut into equal bins and each keeps its smallest hash.
    An empty bin copies the filled one that comes first in a random order of its
    own (optimal densification), so that every bin of two sets agrees with
    probability equal to their Jaccard similarity.
    """
    lows = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - (BINS - 1).bit_length())
    first = np.searchsorted(hashes, lows)
    held = np.diff(first, append=len(hashes)) > 0
    values = hashes[np.minimum(first, len(hashes) - 1)]
    filled = np.flatnonzero(held)
    if len(filled) < BINS:
        values[~held] = values[filled[_ORDERS[~held][:, filled].argmin(axis=1)]]
    return values


def parity(hashes: np.ndarray) -> np.ndarray:
    """Bits, each telling whether an odd number of the hashes falls on it, as longs.

    A hash that only one of two sets has flips one bit, so the sets differ in at
    least as many hashes as bits.
    """
    odd = np.bincount((hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def band_keys(values: np.ndarray, band_bins: int = BAND_BINS) -> np.ndarray:
    """One 64-bit key per band of ``band_bins`` neighbouring bins."""
    bands = values.reshape(-1, band_bins)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(band_bins):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def _sign(width: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_hashes(text, width)
                sums = np.array([np.add.reduce(found), np.bitwise_xor.reduce(mix(found))], dtype=np.uint64).view(np.int64)
                # A small set can only match its equals: one hash more or less is too much.
                alone = len(found) * 100 < percent * (len(found) + 1)
                rows.append((len(found), *sums, *((None, []) if alone else (parity(found), band_keys(signature(found))))))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "parity", "bands"], index=batch.index)
            out.insert(0, "id", batch["id"])
            yield out

    return run


def _confirm(width: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, left = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, left = a, shingle_hashes(text_a, width)
                right = shingle_hashes(text_b, width)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return run


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets have Jaccard similarity ``percent`` / 100 or more.

    Returns a row per document: its id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether it is that smallest one).

    * Documents with equal sets form one class, and only its smallest id goes
      on, so copies never meet pair by pair.
    * Documents that agree in a band share a bucket.  Its first candidates are
      stars around a few members, which connect most of a large group; then come
      the pairs that are still apart (see :func:`linked_groups`).
    * Sizes and parity bits of the sets rule out most candidates exactly, such as
      documents that share a passage, before any text moves.  Buckets hold 256
      bits; the pairs still apart at the end are told by 1,024.
    * Each candidate is confirmed on both full sets.

    Ids are longs and name one document each.  Texts that are null or hold no
    word have an empty set and link with nothing.  A row without id links with
    nothing, has a null component and is kept.  A repeated row is returned as
    often as it is given, and an empty table gives no rows.
    """
    send_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    signed = settle(texts.mapInPandas(_sign(width, percent), _SIGNED_DDL))
    sets = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.where("n_shingles > 0 and id is not null")
        .groupBy(*sets)
        .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"), F.first("parity").alias("parity"))
    )
    # Longs that lie a bucket's bits apart fold into one, which keeps the parity of its hashes.
    folded = BUCKET_BITS // 64
    bits = [
        F.expr(" ^ ".join(f"parity[{j}]" for j in range(k, PARITY_BITS // 64, folded))).alias(f"p{k}") for k in range(folded)
    ]
    buckets = classes.select(
        F.explode("bands").alias("bucket"), F.col("first_id").alias("node"), F.struct(F.col("n_shingles").alias("n"), *bits).alias("facts")
    )

    def near_enough(differing: list[str]) -> str:
        return f"{100 + percent} * ({' + '.join(differing)}) <= {100 - percent} * (facts.n + centre.n)"

    groups = linked_groups(
        buckets,
        f"""100 * least(facts.n, centre.n) >= {percent} * greatest(facts.n, centre.n)
            and {near_enough([f"bit_count(facts.p{k} ^ centre.p{k})" for k in range(folded)])}""",
        lambda pairs: _confirmed(pairs, texts, width, percent),
        details=classes.select(F.col("first_id").alias("node"), F.col("parity").alias("detail")),
        details_match=near_enough([f"bit_count(detail[{k}] ^ others_detail[{k}])" for k in range(PARITY_BITS // 64)]),
    )
    members = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "first_id").alias("component")
    )
    return (
        signed.select("id", *sets)
        .join(members, sets, "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) that hold on the whole texts."""
    wanted = settle(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if wanted.count() <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(wanted), "id", "left_semi")
    return (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .mapInPandas(_confirm(width, percent), "a long, b long")
    )
