"""Exact BM25 search: texts stream past blocks of queries, which keep their best matches and prune by block maxima."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import settle
from eventlake.llm.shingles import word_hashes

K1, B = 1.2, 0.75
# Documents indexed at a time, and queries that meet them in one pass over the texts.
SHARD_DOCS = 8192
QUERY_BLOCK = 8192
# Documents that one task reads, unless there are too few to occupy all cores.
LANE_DOCS = 65536
# Documents that share one upper bound.
BLOCK_DOCS = 64
# Words in more than this share of a shard's documents are scored after pruning.
FREQUENT = 1 / 16
# Queries scored together.
TOGETHER = 128


# More than rounding can change a score.
MARGIN = 1e-6


class Query:
    """A query's words with their weights, and the best documents it has met."""

    def __init__(self, number: int, terms: np.ndarray, weights: np.ndarray):
        self.number, self.terms, self.weights = number, np.asarray(terms).view(np.uint64), np.asarray(weights)
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0)

    def least(self, k: int) -> float:
        """The score that a document needs to be among the ``k`` best."""
        return self.scores[-1] if len(self.scores) == k else 0.0

    def offer(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        """Keep the ``k`` best of the documents known and given, ties by smaller id."""
        ids, scores = np.append(self.ids, ids), np.append(self.scores, np.round(scores, 9))
        first = np.lexsort((ids, -scores))[:k]
        self.ids, self.scores = ids[first], scores[first]


class ShardIndex:
    """Postings of a shard's documents, with the highest impact of each frequent word in each block.

    Documents are put in order of their commonest word, which brings those of
    one language together and keeps the bounds of the other blocks low.
    """

    def __init__(self, ids: np.ndarray, texts: list[bytes | None], mean_length: float):
        counted = [np.unique(word_hashes(text or b""), return_counts=True) for text in texts]
        lengths = np.array([times.sum() for _, times in counted], dtype=np.float64)
        top = [terms[counts.argmax()] if len(terms) else 0 for terms, counts in counted]
        order = np.lexsort((ids, np.array(top, dtype=np.uint64)))
        self.ids = ids[order]
        terms = np.concatenate([counted[i][0] for i in order])
        times = np.concatenate([counted[i][1] for i in order]).astype(np.float64)
        doc = np.repeat(np.arange(len(order), dtype=np.int32), [len(counted[i][0]) for i in order])
        del counted
        impact = times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[order][doc] / mean_length))
        by_term = np.argsort(terms, kind="stable")
        self.doc, self.impact = doc[by_term], impact[by_term]
        self.terms, self.start = np.unique(terms[by_term], return_index=True)
        self.start = np.append(self.start, len(doc))
        del terms, times, doc, impact, by_term

        size = np.diff(self.start)
        frequent = np.flatnonzero(size > FREQUENT * len(ids))
        self.row = np.full(len(self.terms), -1)
        self.row[frequent] = np.arange(len(frequent))
        blocks = -(-len(ids) // BLOCK_DOCS)
        self.dense = np.zeros((len(frequent), blocks * BLOCK_DOCS))
        for row, term in enumerate(frequent):
            held = slice(self.start[term], self.start[term + 1])
            self.dense[row, self.doc[held]] = self.impact[held]
        self.dense = self.dense.reshape(len(frequent), blocks, BLOCK_DOCS)
        self.ceiling = self.dense.max(axis=2, initial=0)
        self.dense = np.ascontiguousarray(self.dense.transpose(1, 0, 2))

    def search(self, queries: list[Query], k: int) -> None:
        """Offer the queries every document that can be among their ``k`` best.

        Rare words are scored on their postings.  The frequent ones can add no
        more to a document than their block's maxima; a block is scored in full
        only for the queries whose ``k`` best it could change.
        """
        blocks = len(self.dense)
        scores = np.zeros((len(queries), blocks * BLOCK_DOCS))
        weights = np.zeros((len(queries), self.dense.shape[1]))
        least = np.zeros(len(queries))
        for n, query in enumerate(queries):
            at = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
            known = self.terms[at] == query.terms if len(self.terms) else np.zeros(len(at), dtype=bool)
            at, weight = at[known], query.weights[known]
            rare = self.row[at] < 0
            weights[n] = np.bincount(self.row[at[~rare]], weight[~rare], weights.shape[1])
            first, size = self.start[at[rare]], self.start[at[rare] + 1] - self.start[at[rare]]
            postings = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            scores[n] = np.bincount(self.doc[postings], self.impact[postings] * np.repeat(weight[rare], size), scores.shape[1])
            # Frequent words only add to these scores, so the k-th of them is a bound already.
            least[n] = max(query.least(k), np.partition(scores[n], -k)[-k] if k <= scores.shape[1] else 0) - MARGIN

        scores = scores.reshape(len(queries), blocks, BLOCK_DOCS)
        live = scores.max(axis=2) + weights @ self.ceiling >= least[:, None]
        for block in range(blocks):
            asking = np.flatnonzero(live[:, block])
            scores[asking, block] += weights[asking] @ self.dense[block]
        for n, query in enumerate(queries):
            full = np.where(live[n][:, None], scores[n], 0).ravel()
            docs = np.flatnonzero((full > 0) & (full >= least[n]))
            if len(docs) > k:
                docs = docs[full[docs] >= np.partition(full[docs], -k)[-k] - MARGIN]
            query.offer(self.ids[docs], full[docs], k)


def _word_statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per word of a batch; the first row also carries the batch's documents and words."""
    for batch in batches:
        words = [word_hashes(text or b"") for text in batch["text"]]
        terms, docs = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
        out = pd.DataFrame({"term": np.append(terms, np.uint64(0)).view(np.int64), "held": np.append(docs, 0)})
        out["docs"], out["words"] = 0, 0
        out.loc[len(out) - 1, ["docs", "words"]] = len(words), sum(map(len, words))
        yield out


def _query_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for query, text in zip(batch["id"], batch["text"]):
            terms, times = np.unique(word_hashes(text or b""), return_counts=True)
            yield pd.DataFrame({"query": query, "term": terms.view(np.int64), "times": times})


class Lane:
    """Queries that wait for the texts of one lane, indexed a shard at a time."""

    def __init__(self, k: int, mean_length: float):
        self.k, self.mean_length = k, mean_length
        self.queries, self.ids, self.texts = [], [], []

    def add(self, rows: pd.DataFrame) -> None:
        """Take queries, all of which come first, and then texts."""
        asked = rows[rows["asked"]]
        self.queries += map(Query, asked["id"], asked["terms"], asked["weights"])
        texts = rows[~rows["asked"]]
        for id_, text in zip(texts["id"], texts["text"]):
            self.ids.append(id_)
            self.texts.append(text)
            if len(self.ids) == SHARD_DOCS:
                self.search()

    def search(self) -> None:
        """Let the queries meet the texts taken since the last time."""
        if self.ids and self.queries:
            index = ShardIndex(np.array(self.ids, dtype=np.int64), self.texts, self.mean_length)
            for first in range(0, len(self.queries), TOGETHER):
                index.search(self.queries[first : first + TOGETHER], self.k)
        self.ids, self.texts = [], []

    def best(self) -> pd.DataFrame:
        self.search()
        met = [q for q in self.queries if len(q.ids)]
        return pd.DataFrame({
            "query": np.repeat(np.array([q.number for q in met], dtype=np.int64), [len(q.ids) for q in met]),
            "id": np.concatenate([q.ids for q in met] or [[]]),
            "score": np.concatenate([q.scores for q in met] or [[]]),
        })


def _search_lanes(k: int, mean_length: float):
    """Matches of each lane, whose rows follow one another, queries first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, lane = None, None
        for batch in batches:
            for current, rows in batch.groupby("lane"):
                if current != number:
                    if lane:
                        yield lane.best()
                    number, lane = current, Lane(k, mean_length)
                lane.add(rows)
        if lane:
            yield lane.best()

    return run


def search_top_k(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each query text best by BM25.

    ``queries`` has the same id and text columns.  Returns rows
    (``query_id``, ``rank`` from 1, the document's id, ``score``).  Words are
    runs of characters other than white space, letters A-Z read as a-z; a
    repeated word of a query counts each time.  Scores are rounded to nine
    decimals, and equal ones are ranked by the smaller id.

    Blocks of queries have a bounded size and take turns; in each turn all texts
    move once, and every lane of texts meets the whole block.  Documents per
    word, the number of documents and their mean length are those of all
    documents, so scores do not depend on the lanes.

    Rows without id are left out, as documents and as queries.  A text that is
    null or without words matches nothing, a repeated row matches as often as
    it is there, and empty tables give no rows.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")
    )
    asked = queries.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")
    )
    counted = settle(
        texts.mapInPandas(_word_statistics, "term long, held long, docs long, words long")
        .groupBy("term")
        .agg(F.sum("held").alias("held"), F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    )
    number, words = counted.agg(F.sum("docs"), F.sum("words")).first()
    number, mean_length = number or 0, (words or 0) / (number or 1) or 1.0
    weight = F.col("times") * F.log(1 + (number - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weighed = settle(
        asked.mapInPandas(_query_words, "query long, term long, times long")
        .join(counted.where("held > 0").select("term", "held"), "term")
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("weight")))).alias("words"))
        .select("query", F.col("words.term").alias("terms"), F.col("words.weight").alias("weights"))
    )
    lanes = max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-number // LANE_DOCS))
    blocks = max(1, -(-weighed.count() // QUERY_BLOCK))
    waiting = texts.select(
        F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int").alias("lane"), F.lit(False).alias("asked"), "id", "text",
        F.lit(None).cast("array<long>").alias("terms"), F.lit(None).cast("array<double>").alias("weights"),
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = []
    for block in range(blocks):
        asking = weighed.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select(
            F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(True).alias("asked"),
            F.col("query").alias("id"), F.lit(None).cast("binary").alias("text"), "terms", "weights",
        )
        met = (
            waiting.union(asking)
            .repartitionById(lanes, F.col("lane"))
            .sortWithinPartitions("lane", F.desc("asked"))
            .mapInPandas(_search_lanes(k, mean_length), "query long, id long, score double")
        )
        found.append(settle(met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)))
    return reduce(DataFrame.union, found).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), "score"
    )
