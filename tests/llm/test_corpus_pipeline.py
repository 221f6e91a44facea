"""Every stage of the corpus pipeline on made-up documents with nulls, empty texts and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the ship left harbour in morning and came back with evening tide over calm water".split(),
    "de": "das schiff verließ den hafen am morgen und kam mit der flut abends wieder zurück".split(),
}


def _text(lang: str, seed: int, words: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + f" {k * seed % 997}" * (k % 2) for k in range(words))


@pytest.fixture
def docs(spark):
    rows = [(k, _text(lang, k), lang, f"s{k % 3}") for k, lang in enumerate(["en", "de"] * 20)]
    rows += [(90, None, "en", "s1"), (91, "", None, None), (92, "12 % $$ ...", "en", "s1"), (7, "!! ?? 11", "de", "s1")]
    rows += [(93, rows[3][1], "de", None), (94, f"{rows[4][1]}\nnew {_text('en', 99, 60)}", "en", "s2")]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)


def test_unknown_languages_go_and_rows_are_judged_one_by_one(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(40), 93, 94])


def test_repeated_lines_and_emptied_documents_go(spark, docs):
    left = {r.doc_id: r for r in pipeline.drop_repeated_lines(spark, docs.where("doc_id != 7"), "").collect()}
    assert 93 not in left and 90 not in left and 91 not in left
    assert left[94].text.startswith("new ") and left[94].n_chars == len(left[94].text)
    assert set(left) == {*range(40), 92, 94} - {7}


def test_one_near_duplicate_of_each_group_stays(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs.where("doc_id != 7"), "")
    assert {r.doc_id for r in kept.collect()} == ({*range(40), 90, 91, 92, 94} - {7}) and kept.columns == docs.columns


def test_mixed_and_packed_documents(spark, docs):
    mixed = pipeline.mix_by_source(spark, docs, "")
    copies = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and not {90, 91} & set(copies) and max(copies.values()) <= 4
    pieces = pipeline.pack_sequences(spark, mixed, "").collect()
    assert Counter(r.doc_id for r in pieces) == copies
    ends = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_an_empty_corpus_gives_no_sequences(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.isEmpty()
