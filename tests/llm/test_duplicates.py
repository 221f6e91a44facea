"""Near-duplicate documents, lines and vectors against plain comparisons of all pairs.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest

from eventlake.llm import line_dedup, near_duplicates as near
from eventlake.operators.components import connected_components
from eventlake.llm.line_dedup import remove_repeated_lines
from eventlake.llm.linking import linked_groups
from eventlake.llm.near_duplicates import near_duplicates
from eventlake.llm.vectors import near_duplicate_vectors


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def smallest_reachable(keys, linked) -> dict:
    """Smallest key of each key's group, by repeated passes over all pairs."""
    group = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(keys, 2):
            if group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
                changed = True
    return group


def similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def edited(base: list[str], edits: int, rng: random.Random) -> list[str]:
    out = list(base)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(k, k + 1) for k in range(40)]
    hub = [(1000, k) for k in range(1001, 1100)]
    links = spark.createDataFrame([*chain, *chain, *hub, (5, 5)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == {k: 0 for k in range(41)} | {k: 1000 for k in range(1000, 1100)}


@pytest.mark.parametrize("rounds", [1, 2, 5])
def test_groups_of_a_bucket_with_many_pairs(spark, rounds):
    members = spark.range(40).selectExpr("1L as bucket", "id as node", "1L as facts")
    groups = linked_groups(members, "true", lambda pairs: pairs.where("a div 2 = b div 2"), rounds)
    assert dict(groups.collect()) == {k: k - k % 2 for k in range(40)}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    texts = [" ".join(edited(base, rng.randrange(9), rng)) for _ in range(40)]
    texts += [" ".join(f"x{rng.randrange(5000)}" for _ in range(n)) for n in (1, 2, 3, 4, 5, 30, 400)]
    texts += [texts[3].upper(), texts[0], None, "", " \n ", "one two", "One\ttwo", "é é é", "a b c d e", "a b c d"]
    docs = spark.createDataFrame(
        [(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, band string, component long"
    )
    sets = {}
    for k, t in enumerate(texts):
        w = words(t)
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    want = smallest_reachable(range(len(texts)), lambda a, b: similar(sets[a], sets[b]))
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in sets
    }


def test_near_duplicates_among_many_that_share_a_passage(spark):
    rng = random.Random(8)
    passage = [f"p{k}" for k in range(30)]
    texts = [passage + [f"w{rng.randrange(10**6)}" for _ in range(25)] for _ in range(400)]
    # Pairs at a similarity of just 0.8 and more: 51 shingles, of which a new last word changes one each.
    near = [[*text[: len(text) - edits], *(f"n{rng.randrange(10**6)}" for _ in range(edits))] for text in texts[:150] for edits in (1, 5)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts + near)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    want = {k: k for k in range(400)} | {400 + k: k // 2 for k in range(300)}
    found = sum(got[k] == want[k] for k in range(400, 700))
    assert found >= 0.99 * 300 and all(got[k] == k for k in range(400))


def test_texts_of_a_large_group_that_are_not_quite_similar_are_told_apart_unread(spark, monkeypatch):
    confirmed, read = near._confirmed, []
    monkeypatch.setattr(near, "_confirmed", lambda pairs, *args: read.append(pairs.count()) or confirmed(pairs, *args))
    rng = random.Random(4)
    passage = [f"p{k}" for k in range(330)]
    texts = [passage + [f"w{rng.randrange(10**6)}" for _ in range(70)] for _ in range(120)]  # similarity 0.7
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert all(r.kept for r in near_duplicates(docs).collect())
    assert read[-1] < 120  # of 7,140 pairs


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "same text here"), (1, "same text here"), (None, "same text here"), (2, "same text here")]
    got = sorted(near_duplicates(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False),
    ]


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(300)}" for _ in range(30)]
    lines = [" ".join(edited(base, rng.randrange(4), rng)) for _ in range(25)]
    lines += ["", "  ", "Yes.", "yes.", "a b c d", "a b c d e", "b a", "A B", "only once in all texts"]
    rng.shuffle(lines)
    texts = ["\n".join(lines[k : k + 6]) for k in range(0, len(lines), 6)] + [None, ""]
    docs = spark.createDataFrame([(f"n{k}", t, k) for k, t in enumerate(texts)], "words string, text string, doc_id long")
    places = [(k, i) for k, t in enumerate(texts) if t is not None for i in range(len(t.split("\n")))]
    sets = {(k, i): set(words(texts[k].split("\n")[i])) for k, i in places}
    stays = {b: not any(similar(sets[a], sets[b]) for a in places if a < b) for b in places}
    want = {
        k: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if stays[k, i])
        for k, t in enumerate(texts)
    }
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == want


@pytest.mark.parametrize("crowd", [line_dedup.CROWD, 1_000_000])
def test_repeated_lines_among_many_with_the_same_words(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(11)
    lines = [rng.sample(range(40), 12) for _ in range(300)]
    lines += [[*line[1:], 40 + k % 3] for k, line in enumerate(lines[:100])]
    lines += [rng.sample(range(100, 124), 21) for _ in range(100)]
    rng.shuffle(lines)
    stays = [not any(similar(set(a), set(b)) for a in lines[:k]) for k, b in enumerate(lines)]
    text = [" ".join(f"w{word}" for word in line) for line in lines]
    got = remove_repeated_lines(spark.createDataFrame([(1, "\n".join(text))], "doc_id long, text string")).first()
    assert got.text.split("\n") == [line for line, stay in zip(text, stays) if stay]


def test_large_groups_of_similar_lines_are_read_twice_at_most(spark, monkeypatch):
    reads, compare = [], line_dedup._similar_lines
    monkeypatch.setattr(line_dedup, "_similar_lines", lambda *args: reads.append(1) or compare(*args))
    # Made-up lines: three groups, each twice the one before.  "s" and "t" are in all, and rarer than the groups' own words.
    own = [" ".join(f"g{g}w{k}" for k in range(10)) for g in range(3)]
    lines = [f"s t {own[g]} n{g}x{n}" for g in range(3) for n in range(15 << g)] + [" ".join(own * 500)]
    docs = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id for r in remove_repeated_lines(docs).collect() if r.text}
    assert got == {0, 15, 45, 105}
    assert len(reads) <= 2


def test_large_groups_of_similar_lines_do_not_meet_pair_by_pair(spark, monkeypatch):
    met, meetings = [], line_dedup._meetings

    def counted(*args):
        pairs = meetings(*args)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(line_dedup, "_meetings", counted)
    passage = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(k, f"{passage} own{k}") for k in range(200)], "doc_id long, text string")
    assert [r.doc_id for r in remove_repeated_lines(docs).collect() if r.text] == [0]
    assert sum(met) < 200  # of 19,900 pairs


def test_lines_stay_that_only_a_later_line_connects(spark):
    first, second, later = "a b c d e f g h i x", "y b c d e f g h i j", "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, first), (2, second), (3, f"{later}\nend")], "doc_id long, text string")
    assert dict(remove_repeated_lines(docs).collect()) == {1: first, 2: second, 3: "end"}


def test_repeated_lines_with_other_white_space(spark):
    rows = [(1, "one two three"), (2, "One\ttwo\x0b\x0cthree\r\nfour five"), (3, "one two\xa0three")]  # a hard space is a letter
    got = dict(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {1: rows[0][1], 2: "four five", 3: rows[2][1]}


def test_repeated_lines_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    rows = [(2, "a b\nc"), (2, "a b\nc"), (None, "a b"), (1, "A  b")]
    got = remove_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "a b"), (1, "A  b"), (2, "c"), (2, "c")]


def test_vectors_match_all_pairs(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.33) for x in rng.choice(centres)] for _ in range(150)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], [0.0] * 12, None, [], [1.0] * 11 + [math.nan], [1.0, None]]
    vectors += [[1.0, 0.0], [1.0], [math.inf, 1.0]]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")

    def linked(a: int, b: int) -> bool:
        x, y = vectors[a], vectors[b]
        if any(v is None or not any(v) or any(c is None or not math.isfinite(c) for c in v) for v in (x, y)):
            return False
        return sum(p * q for p, q in zip(x, y)) >= 0.9 * math.hypot(*x) * math.hypot(*y)

    keys = range(len(vectors))
    group = smallest_reachable(keys, linked)
    want = {k: (sum(linked(k, j) for j in keys if j != k), group[k], group[k] == k) for k in keys}
    got = near_duplicate_vectors(rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert sum(links for links, _, _ in want.values()) > 100


@pytest.mark.parametrize("rows", [[], [(None, [1.0]), (4, None)]])
def test_vectors_without_links(spark, rows):
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.n_links, r.component_id == r.vec_id or r.vec_id is None, r.kept) for r in got) == [(0, True, True)] * len(rows)
