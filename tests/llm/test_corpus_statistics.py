"""Vocabulary divergence and target resampling, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlake.llm import queries
from eventlake.llm.divergence import source_divergence
from eventlake.llm.importance import resample_to_target

# Made-up rows: nulls, an empty text, repeated rows and ids, ties, capitals beyond ASCII, a long text.
WORDS = ["Lake lake ÉTÉ été river", "river_stone lake 42 river", "tree", "", None, "lake " * 3000 + "stone"]
ROWS = [(n, WORDS[n % 6], ["en", "de", None][n % 3 if n % 7 else 0], ["a", "b", None, "c"][n % 4]) for n in range(70)]
ROWS += ROWS[:5] + [(None, "lake river tree " * 9, "en", "b"), (99, "x y", "fr", "only")]


def _stored(scale: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{table}.parquet")).to_pylist()


def plain_divergence(rows, least_texts=10, top=10):
    counts, texts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        counts[lang, source] += terms
        texts[lang].update(terms.keys())
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in texts[lang].items() if n >= least_texts]

        def shares(held):
            total = sum(held[t] for t in kept)
            return {t: 1 + 10**9 * (held[t] + 2) // (total + 2 * len(kept)) for t in kept}

        per = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s in names:
            pairs = [(sum(gap(per[s][t], per[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(gap(per[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and per[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, v, k) for k, (v, item) in enumerate(items[:most], 1)}
    return out


def plain_resampling(rows, target, width=1, buckets=10_000, percent=10, least_words=20, seed=2024):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = [(i, *features(text)) for i, text in rows]
    held, wanted = Counter(), Counter()
    for _, _, f in found:
        held.update(f)
    for text in target:
        wanted.update(features(text)[1])
    s, t = sum(held.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((held[b] + 1) * (t + buckets))))
    scored = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        scored.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((x for x in scored if x[1] >= least_words), key=lambda x: (-x[4], x[0] is None, x[0]))
    rank = {id(x): k for k, x in enumerate(able[: len(able) * percent // 100], 1)}
    return Counter((i, m, w, score, rank.get(id(x))) for x in scored for i, _, m, w, score in [x])


def test_divergence_equals_plain_counting(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").withColumn("count", F.lit(1))
    found = [tuple(r) for r in source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(ROWS)


def test_divergence_of_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r["doc_id"], r["text"], r["lang"], r["source"]) for r in _stored("sf0.001", "documents")]
    assert {tuple(r) for r in queries.source_vocabularies(spark, root).collect()} == plain_divergence(rows)


@pytest.mark.parametrize("width", [1, 3])
def test_resampling_equals_plain_counting(spark, width):
    rows, target = [r[:2] for r in ROWS], ["lake stone", None, "", "River river lake"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rank", F.lit(1))
    found = resample_to_target(
        docs, spark.createDataFrame([(t,) for t in target], "text string"), width=width, percent=50, least_words=4
    )
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == plain_resampling(rows, target, width, percent=50, least_words=4)


def test_resampling_of_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r["doc_id"], r["text"]) for r in _stored("sf0.001", "documents")]
    target = [r["text"] for r in _stored("sf0.001", "benchmark")]
    assert Counter(map(tuple, queries.benchmark_like_documents(spark, root).collect())) == plain_resampling(rows, target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence(docs).isEmpty()
    assert resample_to_target(docs, docs).isEmpty()
