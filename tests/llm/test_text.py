"""Languages, page text, tokens, packing and search on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from eventlake.llm import languages, packing, search
from eventlake.llm.labelled_pages import LABELLED_PAGES
from eventlake.llm.languages import identify_languages, train_text_model
from eventlake.llm.packing import pack_pieces, plan_sequences, token_pieces
from eventlake.llm.token_counts import count_tokens
from eventlake.llm.web_text import MAIN, PageTree, PartModel, evidence, extract_main_text
from eventlake.session import BATCH_BYTES

SENTENCES = {
    "en": "the ship left the harbour in the morning and came back with the evening tide",
    "de": "das schiff verließ den hafen am morgen und kam mit der flut am abend zurück",
    "fr": "le bateau a quitté le port au matin et il est revenu avec la marée du soir",
}
ODD_TEXTS = [
    None, "", " ", "a", "a  b   c", " lead", "trail ", "\n\n a\tb \n c", "日本語 ☃☃x", "don't stop", "x" * 5000,
    "<|endoftext|> it's 12,345 km", "tab\t tab", "end \n ", "ß é ̂ ñ",
]


def test_languages_weigh_all_evidence(spark):
    rng = random.Random(1)

    def text(language: str, n: int) -> str:
        return " ".join(rng.choice(SENTENCES[language].split()) for _ in range(n))

    labelled = spark.createDataFrame([(k, text(k, 30)) for k in SENTENCES for _ in range(20)], "lang string, text string")
    languages, model = train_text_model(labelled)
    assert languages == ["de", "en", "fr"]
    rows = [(f"{k}{n}", text(k, 25), k, None, "a.example.com") for k in SENTENCES for n in range(10)]
    rows += [("wrong tag", text("fr", 25), "en", None, None), ("no text", None, "en", "en", "a.example.com")]
    rows += [("junk", "12 % $$ ...", "en", None, None), ("", "", None, None, None)]
    # A word that says little goes with the host, whose other pages are all French.
    rows += [(f"host{n}", text("fr", 25), "fr", "fr", "b.example.org") for n in range(30)]
    rows += [("short", "mi", None, "fr", "b.example.org")]
    table = spark.createDataFrame(rows, "doc_id string, text string, lang string, path string, host string")
    found = identify_languages(table, languages, model, declared=F.col("lang"), address=F.col("path"), host=F.col("host"))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    assert all(got[f"{k}{n}"].language == k and got[f"{k}{n}"].kept for k in SENTENCES for n in range(10))
    assert got["wrong tag"].language == "fr"
    assert not any(got[k].kept for k in ("no text", "junk", ""))
    assert got["short"].language in ("fr", None)


def test_languages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    found = identify_languages(docs, *train_text_model(docs), declared=F.col("lang"), host=F.col("source"))
    assert found.count() == 0


# Pages whose structure is not among those that the model was trained on.
PAGES = [
    ("<p>Hello there.<p>How are you?", "Hello there.\nHow are you?"),
    ("Just text &amp; more", "Just text & more"),
    (None, ""),
    ("", ""),
    (
        "<html><body><div class='cookie-banner'><p>We value your privacy and use cookies.</p></div><div id='content'>"
        "<h1>T  i</h1><p>One two three four five six seven.</p><p>x</p></div><div class='comments'><p>first! a good text"
        "</p></div></body></html>",
        "T i\nOne two three four five six seven.\nx",
    ),
    (
        "<body><nav><a href=1>a</a></nav><main><h1>T</h1><p>Alpha beta</p><aside>see this</aside><form><label>mail</label>"
        "</form><p>Gamma</p><section class='reader-comments'><p>Great article indeed</p></section></main><footer>c</footer>",
        "T\nAlpha beta\nGamma",
    ),
    (
        "<body><header><h1>Site</h1></header><article><h1>A</h1><p>B <b>bold</b>, c&nbsp;d<br>e</p><ul><li>x<li>y</ul>"
        "<div class=advert>buy</div><script>var t='</p>'</script></article>",
        "A\nB bold, c d e\nx\ny",
    ),
    (
        "<body><div class=menu><a href=/>Home</a></div><table><tr><td class=content><p>We know that <math><mi>x</mi><mo>=</mo>"
        "<mn>2</mn></math> holds for all of them.</p></td><td class=sidebar><a href=/1>More</a> <a href=/2>News</a></td></tr></table>",
        "We know that x=2 holds for all of them.",
    ),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame(
        [(k, None, html, "x") for k, (html, _) in enumerate(PAGES)], "page_id long, url string, html string, text string"
    )
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {k: text for k, (_, text) in enumerate(PAGES)}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_marginals_equal_a_sum_over_all_labellings():
    import itertools

    model = PartModel(LABELLED_PAGES)
    for html, _ in PAGES:
        elements = PageTree(html or "").elements[:7]
        sums, total = [0.0] * len(elements), 0.0
        for parts in itertools.product(range(3), repeat=len(elements)):
            weight = 1.0
            for element, part in zip(elements, parts):
                above = None if element.parent < 0 else parts[element.parent]
                weight *= model.pair.get((element.tag, above), model.any_pair[above])[part]
                weight *= math.prod(model.shown[item][part] for item in evidence(element) if item in model.shown)
            total += weight
            sums = [x + weight * (part == MAIN) for x, part in zip(sums, parts)]
        assert model.main_marginals(elements) == pytest.approx([x / total for x in sums], abs=1e-9)


def test_languages_of_texts_kept_from_training(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("length(text) > 200")
    languages, model = train_text_model(docs.where("doc_id % 2 = 0"))
    # The declared language is the answer here, so it is no evidence.
    others = docs.where("doc_id % 2 = 1")
    found = identify_languages(others, languages, model, host=F.col("source")).join(others.select("doc_id", "lang"), "doc_id")
    right, kept, number = found.agg(F.count_if(F.expr("language = lang")), F.count_if("kept"), F.count("*")).first()
    assert number > 300 and right >= 0.97 * number and kept >= 0.97 * number


def test_host_suffixes_count_as_evidence(spark):
    labelled = spark.createDataFrame([(k, t) for k, t in SENTENCES.items() for _ in range(20)], "lang string, text string")
    rows = [(n, SENTENCES[k], k) for n, k in enumerate(list(SENTENCES) * 20)] + [(100, "la a on", "de"), (101, "la a on", "fr")]
    table = spark.createDataFrame(rows, "doc_id long, text string, tld string")
    found = identify_languages(table, *train_text_model(labelled), suffix=F.col("tld")).where("doc_id >= 100")
    assert {r.doc_id: r.language for r in found.collect()} == {100: "de", 101: "fr"}


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    texts = ODD_TEXTS + list(SENTENCES.values())
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    want = {k: len(tokenizer.encode(t or "").ids) for k, t in enumerate(texts)}
    assert dict(count_tokens(docs).collect()) == want


def test_packing_restores_every_token(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD_TEXTS + [" ".join(SENTENCES["de"].split() * n) for n in (1, 3, 9)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    pieces = token_pieces(docs.union(docs.where("doc_id = 3")), capacity=64)
    packed = pack_pieces(pieces, capacity=64).collect()
    whole = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}
    for r in packed:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole[r.doc_id][r.start : r.start + r.length]
        assert r.piece == 0 or r.length == 64
    assert sum(r.length for r in packed) == sum(map(len, whole.values())) + len(whole[3])
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    checked = pieces.withColumn("crc", F.crc32("ids")).collect()
    assert all(r.crc == zlib.crc32(r.ids) for r in checked)
    assert pack_pieces(token_pieces(docs.limit(0))).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    spark.conf.unset(BATCH_BYTES)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat('word ', 1000) as text")
    assert token_pieces(docs.limit(2)).count() == 2
    assert docs.mapInPandas(sizes, "size long").agg({"size": "max"}).first()[0] < 2_000_000


@pytest.mark.parametrize("seed", [1, 2])
def test_plan_covers_every_length_with_little_waste(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(257, dtype=np.int64)
    counts[1:] = rng.integers(0, 400, 256)
    plan = plan_sequences(counts, 256)
    used = Counter()
    for pattern, often in plan:
        assert sum(pattern) <= 256 and often > 0
        used.update({size: often * pattern.count(size) for size in set(pattern)})
    assert used == Counter({size: int(n) for size, n in enumerate(counts) if n})
    least = math.ceil((np.arange(257) * counts).sum() / 256)
    assert sum(often for _, often in plan) <= 1.01 * least + 1


def test_plan_keeps_the_linear_program_on_a_tie(monkeypatch):
    counts = np.array([0, 0, 0, 100, 100, 100, 0, 0, 0])
    plan = plan_sequences(counts, 8)
    monkeypatch.setattr(packing, "ROUNDED_SHARES", (1.0,))
    assert plan == plan_sequences(counts, 8)
    monkeypatch.setattr(packing, "ROUNDED_SHARES", (0.0,))
    assert plan != plan_sequences(counts, 8)


def test_a_text_is_encoded_in_one_call(monkeypatch):
    calls = []
    for name in ("encode_ordinary", "encode_to_numpy"):
        encode = getattr(packing.tiktoken.Encoding, name)
        monkeypatch.setattr(packing.tiktoken.Encoding, name, lambda *args, _encode=encode, **kw: calls.append(1) or _encode(*args, **kw))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        assert packing.token_ids(" ".join(f"word{k}" for k in range(500)), file.read())
    assert len(calls) == 1


def test_language_training_needs_memory_for_one_text_at_a_time():
    texts = [SENTENCES["en"] * 200] * 50
    tracemalloc.start()
    features, times = languages.count_features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    one = languages.text_features(texts[0])
    assert dict(zip(features.tolist(), times.tolist())) == {f: 50 * n for f, n in Counter(one.tolist()).items()}
    assert peak < 50 * one.nbytes


def test_a_lane_keeps_k_matches_however_many_shards_it_reads(monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 10)
    asked = pd.DataFrame({"lane": 0, "asked": True, "id": [7, 8], "text": None})
    words = np.sort(search.word_hashes(b"a b")).view(np.int64)
    asked["terms"], asked["weights"] = [words, words[:1]], [np.ones(2), np.ones(1)]
    texts = pd.DataFrame({"lane": 0, "asked": False, "id": range(95), "text": [b"a b" + b" c" * (i % 50) for i in range(95)]})
    texts["terms"], texts["weights"] = None, None
    found = pd.concat(search._search_lanes(3, 20.0)(iter([asked, texts[:33], texts[33:]])))
    assert found.groupby("query")["id"].apply(list).to_dict() == {7: [0, 50, 1], 8: [0, 50, 1]}


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 60)
    monkeypatch.setattr(search, "QUERY_BLOCK", 10)
    rng = random.Random(9)
    vocabulary = [f"w{int(rng.paretovariate(0.8))}" for _ in range(4000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 80))) for _ in range(200)] + [None, "", "W1 w1", "w1 W1"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    bags = [Counter((t or "").lower().split()) for t in texts]
    held, mean = Counter(w for b in bags for w in b), sum(sum(b.values()) for b in bags) / len(bags)

    def score(query: Counter, bag: Counter) -> float:
        length = search.K1 * (1 - search.B + search.B * sum(bag.values()) / mean)
        return sum(
            n * math.log(1 + (len(bags) - held[w] + 0.5) / (held[w] + 0.5)) * bag[w] * (search.K1 + 1) / (bag[w] + length)
            for w, n in query.items() if w in bag
        )

    got = {}
    for r in search.search_top_k(docs, docs.where("doc_id % 8 = 0 or doc_id > 199"), k=5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.doc_id, round(r.score, 6))
    for k in (k for k in range(len(texts)) if k % 8 == 0 or k > 199):
        best = sorted((-round(score(bags[k], bag), 9), j) for j, bag in enumerate(bags) if score(bags[k], bag) > 0)[:5]
        assert got.get(k, {}) == {n: (j, round(-s, 6)) for n, (s, j) in enumerate(best, 1)}
    assert search.search_top_k(docs.limit(0), docs).count() == 0
