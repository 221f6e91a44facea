"""Personal data spans against Python's patterns, and other forms against labelled texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from eventlake.llm import queries
from eventlake.llm.personal_data import find_personal_data

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _valid(kind: str, match: str) -> bool:
    digits = [int(d) for d in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, m.start(), m.end())
        for kind in KINDS
        for m in re.finditer(PATTERNS[kind], text or "")
        if _valid(kind, m[0])
    ]


def _texts() -> list:
    """Made-up texts that are full of near misses, with nulls, an empty and two long ones."""
    pick = random.Random(5)
    parts = ["a@b.c", "@", ".", "-", "+1", " ", "(", ")", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "0",
             "7", "255", "x_y%z", "é", "🚀", "", "\n", "+49 (30) 901820", "$0", "\\", "00", "b.c-d"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(1, 40))) for _ in range(600)]
    return texts + [None, "", "ann@lake.org 10.1.2.3 " * 3000, "1" * 50_000 + "a" * 50_000 + ".a" * 20_000]


@pytest.fixture(scope="module")
def found(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    return texts, {r.doc_id: r for r in find_personal_data(docs).collect()}


def test_fixed_formats_equal_python_patterns(found):
    texts, rows = found
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].fixed] == plain_spans(text), text and text[:200]


def test_spans_hold_the_fixed_ones_in_order_and_are_redacted(found):
    texts, rows = found
    for i, text in enumerate(texts):
        spans = [tuple(s) for s in rows[i].spans]
        assert set(map(tuple, rows[i].fixed)) <= set(spans)
        assert spans == sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
        left, reached = "", 0
        for start, end, kind in sorted((a, b, k) for k, a, b in spans):
            if start >= reached:
                left += (text or "")[reached:start] + f"[{kind}]"
            reached = max(reached, end)
        assert rows[i].redacted == left + (text or "")[reached:]


def test_other_forms_are_judged_by_format_and_context(spark):
    # Made-up texts, none of which the model has learned from.
    personal = [
        ("Please call (415) 555-0123 tonight", "phone", "(415) 555-0123"),
        ("mail ruth.klein (at) harbour (dot) org now", "email", "ruth.klein (at) harbour (dot) org"),
        ("the server 203[.]0[.]113[.]99 is down", "ip", "203[.]0[.]113[.]99"),
        ("credit card 3782 822463 10005 was charged", "card", "3782 822463 10005"),
    ]
    other = [
        "order 20231105 was shipped", "at 11:45:10 it rained", "ISBN 978-0-306-40615-7 in print", "from 2001 to 2014, 35 000 people",
        'token = "11acdfb36bb72224148e6160f674b4be45601"', "the number 8007782375593431 is no card", "they met at noon. Then they left",
    ]
    texts = [t for t, _, _ in personal] + other
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for (text, kind, span), row in zip(personal, rows):
        assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [(kind, span)]
    assert [list(row.spans) for row in rows[len(personal) :]] == [[]] * len(other)


def test_stored_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{root}/documents.parquet").to_pylist()}
    rows = queries.documents_with_personal_data(spark, root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in spans) for kind in KINDS]
        assert set(written.split(",")) - {""} <= set(row.spans.split(","))


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
