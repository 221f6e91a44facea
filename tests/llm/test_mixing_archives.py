"""Source mixing against its rules, and archive round trips, on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from eventlake.llm.archives import mark_revisits, read_arc, read_warc, write_warc
from eventlake.llm.mixing import mix_sources, training_order


def shared_out(sizes: list[int], weights: list[int], share: float, most: float) -> list[float]:
    """Targets by handing out the excess again until no source is above its limit."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while open_:
        level = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if level * weights[k] > most * sizes[k]}
        for k in full or open_:
            targets[k] = most * sizes[k] if full else level * weights[k]
        left -= sum(targets[k] for k in full)
        open_ = open_ - full if full else set()
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, "word " * (k % 13), ["a", "B", None, "é", "b"][k % 5 if k > 300 else 0], k) for k in range(600)]
    rows += [(600, None, "a", 0), (601, "", "only empty", 0), (5, "word " * 5, "a", 5), (None, "some words", "b", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_mix_meets_the_targets(docs):
    texts = docs.select("doc_id", "text", "source").collect()
    order = sorted({r.source for r in texts}, key=lambda s: (s is None, s or ""))
    sizes = [sum(len((r.text or "").split()) for r in texts if r.source == s) for s in order]
    want = shared_out(sizes, [(5, 2, 1)[k % 3] for k in range(len(order))], 1.5, 2.0)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(texts)
    assert sorted({round(r.target, 6) for r in mixed}) == sorted({round(t, 6) for t in want})
    for target in {r.target for r in mixed}:
        assert abs(sum(r.taken for r in mixed if r.target == target) - target * want.count(target)) <= 1
    assert all(r.taken <= 2 * r["size"] for r in mixed)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_ramps_bring_sources_early_or_late(docs):
    whole = mix_sources(docs.where("source is not null"), ramps=((1, 9), (9, 1)), weights=(1,), share=1.0)
    means = whole.join(docs.select("doc_id", "source").distinct(), "doc_id").select("source", F.explode("positions").alias("p"))
    early_late = dict(means.groupBy("source").agg(F.avg("p")).collect())
    assert early_late["B"] > 0.6 > 0.4 > early_late["a"]


def test_training_order_repeats_whole_documents(docs):
    ordered = training_order(docs)
    assert ordered.columns == docs.columns
    copies = {r.doc_id: r.n for r in ordered.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert 600 not in copies and 601 not in copies and max(n for k, n in copies.items() if k != 5) == 2
    assert training_order(docs.limit(0)).count() == 0


# Two made-up archives, of version 1 and 2; the second is cut off inside its last record.
HTTP = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n"
PAYLOADS = [b"<p>one</p>\n", b"", b"line\r\n\r\nline\r\n\r\n", b"<p>one</p>\n", b"\xff\x00raw\r\n", b""]


def archive(version: int, records: list[bytes]) -> bytes:
    names = b"URL IP-address Archive-date Content-type Archive-length"
    more = b""
    if version == 2:
        names = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
        more = b"200 - - 0 x.arc "
    block = b"%d 0 maker\n%s\n" % (version, names)
    out = b"filedesc://x.arc 0.0.0.0 19990203 text/plain %s%d\n%s\n" % (more if version == 2 else b"", len(block), block)
    for url, content in records:
        out += b"%s 192.0.2.7 19990203040506 text/html %s%d\n%s\n" % (url, more, len(content), content)
    return out


def test_archives_keep_every_payload(spark, tmp_path):
    pages = [(b"http://example.com/%d" % k, HTTP % k + payload) for k, payload in enumerate(PAYLOADS)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc.gz").write_bytes(gzip.compress(archive(1, [*pages[:3], (b"dns:example.com", b"192.0.2.7")])))
    (tmp_path / "arc" / "b.arc.gz").write_bytes(gzip.compress(archive(2, [*pages[3:], (b"http://cut/", b"x" * 50)])[:-21]))
    number = F.regexp_extract(F.col("http").cast("string"), r"X-Number: (\d+)", 1)
    records = mark_revisits(read_arc(spark, str(tmp_path / "arc")), last=number)
    write_warc(records, str(tmp_path / "warc"))
    read = read_warc(spark, str(tmp_path / "warc")).withColumn("number", number).collect()
    assert sorted(r.record_type for r in read) == ["resource", "response", "response", "response", "response", "response",
                                                   "revisit", "revisit", "warcinfo", "warcinfo"]
    by_number = {int(r.number): r for r in read if r.number}
    for k, payload in enumerate(PAYLOADS):
        last = max(j for j, other in enumerate(PAYLOADS) if other == payload)
        record = by_number[k]
        assert record.headers["warc-payload-digest"] == "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.headers["warc-date"] == "1999-02-03T04:05:06Z"
        if last == k:
            assert (record.record_type, bytes(record.payload)) == ("response", payload)
        else:
            assert (record.record_type, record.headers["warc-refers-to"]) == ("revisit", by_number[last].record_id)
    cut = [r for r in read if r.headers.get("warc-truncated")]
    assert [bytes(r.payload) for r in cut] == [b"x" * 30]
    assert len({r.record_id for r in read}) == len(read)
