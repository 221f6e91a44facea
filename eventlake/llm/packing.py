"""Tokenize documents and pack them into sequences of a fixed length with little padding."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.session import send_small_batches, settle

# How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of one length that one task numbers.
PIECES_PER_GROUP = 20_000
PRICING_ROUNDS = 40
# Of equally good shares the first counts, which keeps most of the linear program.
ROUNDED_SHARES = (1.0, 0.95, 0.8, 0.5, 0.25)


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


_tokenizer = lru_cache(maxsize=1)(Tokenizer.from_str)


def token_ids(text: str, ranks: bytes, tokenizer: str = "", declared: tuple[str, ...] = ()) -> bytes:
    """The token ids of ``text`` as little-endian 32-bit integers.

    Where a text holds a ``declared`` token, such as an end mark, ``tokenizer``
    (its JSON form) encodes it, since the ranks do not have those tokens.
    """
    if any(token in text for token in declared):
        return np.array(_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    return _encoding(ranks).encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def token_pieces(
    docs: DataFrame,
    ranks_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut those longer than ``capacity``.

    ``ranks_path`` is a byte-level vocabulary in rank form (default: the
    50,000-token one in the folder TOKENIZER_DIR).  Tokens that a tokenizer file
    of the same name with the ending .json declares get their ids.  Returns a row per piece:
    the document's id, ``piece`` (from 0), ``start`` (its tokens before the
    piece), ``length`` and ``ids`` (little-endian 32-bit token ids).  All
    pieces of a document but the first are full.  A null text counts as
    empty, which leaves ``end_id`` alone; repeated rows are documents of their
    own; an empty table gives no rows.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    tokenizer, declared = "", ()
    if os.path.exists(tokenizer_path := os.path.splitext(ranks_path)[0] + ".json"):
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer = file.read()
        declared = tuple(token["content"] for token in json.loads(tokenizer).get("added_tokens", ()))
    send_small_batches(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, tokenizer, declared))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for number, text in enumerate(batch["text"]):
                ids = token_ids(text or "", *vocabulary.value) + end
                total = len(ids) // 4
                first = total % capacity or capacity
                edges = [0, *range(min(first, total), total + 1, capacity)]
                rows += [(number, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids"])
            out.insert(0, "id", batch["id"].take(out.pop("row")).to_numpy())
            yield out

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_column)


def _fillings(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room, the dearest filling of at most that size and the length it holds last (0: none fits)."""
    best, last = np.zeros(len(price)), np.zeros(len(price), dtype=np.int64)
    for room in range(1, len(price)):
        values = price[1 : room + 1] + best[room - 1 :: -1]
        top = int(values.argmax())
        if values[top] > best[room - 1]:
            best[room], last[room] = values[top], top + 1
        else:
            best[room], last[room] = best[room - 1], 0
    return best, last


def _filling(room: int, last: np.ndarray) -> list[int]:
    lengths = []
    while room > 0:
        if last[room]:
            lengths.append(int(last[room]))
            room -= int(last[room])
        else:
            room -= 1
    return lengths


def _price_patterns(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Full patterns and how often to use each, possibly a fraction, by multiplicative weights.

    The linear program asks for the fewest sequences that cover every length.
    A length's price starts at its size and falls as patterns cover it.  Each
    round a knapsack over the prices finds the dearest filling beside every
    length, and patterns worth nearly as much as the best are used for half of
    what is left of their lengths.
    """
    sizes = np.arange(capacity + 1)
    covered, used = np.zeros(capacity + 1), {}
    for _ in range(PRICING_ROUNDS):
        price = np.where(counts > 0, sizes * np.exp(-covered / np.maximum(counts, 1)), 0.0)
        best, last = _fillings(price)
        open_ = np.flatnonzero(covered < counts)
        worth = price[open_] + best[capacity - open_]
        for length in open_[worth >= 0.98 * worth.max(initial=0)]:
            pattern = (int(length), *_filling(capacity - int(length), last))
            kinds, times = np.unique(pattern, return_counts=True)
            step = np.min((counts[kinds] - covered[kinds]) / times) / 2
            if step > 0 and sum(pattern) == capacity:
                covered[kinds] += step * times
                pattern = tuple(sorted(pattern, reverse=True))
                used[pattern] = used.get(pattern, 0) + step
    return used


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns for all that is left: the longest piece first, then always the longest that still fits."""
    plan = []
    while left.any():
        pattern, room, free = [], capacity, left.copy()
        while len(fits := np.flatnonzero(free[: room + 1])):
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        kinds, times = np.unique(pattern, return_counts=True)
        often = int((left[kinds] // times).min())
        plan.append((pattern, often))
        left[kinds] -= often * times
    return plan


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fill one sequence each, and how often to use each.

    ``counts[n]`` is the number of pieces of length ``n``.  The patterns of the
    linear program are used for a share of their amounts, rounded down, and
    best fit packs the rest.  Short pieces help to fill gaps in that rest, so
    the share that needs the fewest sequences is taken.
    """
    used = _price_patterns(counts, capacity)
    plans = []
    for share in ROUNDED_SHARES:
        left, plan = counts.astype(np.int64).copy(), []
        for pattern, amount in used.items():
            if often := int(share * amount):
                plan.append((list(pattern), often))
                np.subtract.at(left, list(pattern), often)
        plans.append(plan + _best_fit(left, capacity))
    return min(plans, key=lambda plan: sum(often for _, often in plan))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_column: str = "length") -> DataFrame:
    """Put pieces into sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Pieces of one sequence follow each other without gaps from offset 0.  Only
    the count of each length reaches the driver, which plans how lengths
    combine.  Every piece then gets a number among those of its length, and
    the plan tells its place from that number.  A common length is numbered in
    groups of about ``PIECES_PER_GROUP``, so that it is not one task.

    Lengths run from 1 to ``capacity``.  Repeated rows are separate pieces, and
    an empty table gives no rows.
    """
    pieces = settle(pieces)
    length = F.col(length_column)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, number in pieces.groupBy(length).count().collect():
        counts[size] = number
    slots = _slots(plan_sequences(counts, capacity))

    groups = max(1, -(-int(counts.max()) // PIECES_PER_GROUP))
    keyed = pieces.select(
        F.struct("*").alias("given"), length.alias("size"), F.xxhash64(*pieces.columns).alias("shuffled")
    ).withColumn("part", F.pmod("shuffled", F.lit(groups)))
    parts = keyed.groupBy("size", "part").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("size").orderBy("part")) - F.col("held")
    number = F.row_number().over(Window.partitionBy("size", "part").orderBy("shuffled")) - 1
    numbered = (
        keyed.withColumn("number", number)
        .join(parts.select("size", "part", before.alias("before")), ["size", "part"])
        .select("given", "size", (F.col("number") + F.col("before")).alias("number"))
    )
    place = F.pandas_udf(_placer(slots), "sequence_id long, offset long")
    return numbered.withColumn("place", place("size", "number")).select("given.*", "place.*")


def _slots(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first piece number, first sequence, pieces per sequence, offset of the first)."""
    slots, given, sequence = {}, {}, 0
    for pattern, often in plan:
        offset = 0
        for size in sorted(set(pattern), reverse=True):
            times = pattern.count(size)
            slots.setdefault(size, []).append((given.get(size, 0), sequence, times, offset))
            given[size] = given.get(size, 0) + often * times
            offset += size * times
        sequence += often
    return {size: np.array(rows, dtype=np.int64) for size, rows in slots.items()}


def _placer(slots: dict[int, np.ndarray]):
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(size), 2), dtype=np.int64)
        for kind, rows in number.groupby(size):
            slot = slots[kind]
            first, sequence, times, offset = slot[np.searchsorted(slot[:, 0], rows, side="right") - 1].T
            turn, nth = np.divmod(rows.to_numpy() - first, times)
            out[number.index.get_indexer(rows.index)] = np.stack([sequence + turn, offset + nth * kind], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return place
