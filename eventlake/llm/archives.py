"""Convert legacy ARC web archives to WARC, and read both formats.

Archives are gzip files, which Spark reads from start to end in one task, so
records can be cut by the lengths they declare.  A task holds one record at a
time, however large its file is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
END = CRLF * 2

# Fields of a record's header line by the archive's version; the length is always last.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
_ARC_DDL = (
    "file string, position long, record_id string, record_type string, url string, ip string, date string,"
    " mime string, http binary, payload binary, payload_digest string, truncated boolean"
)
_WARC_DDL = "record_id string, record_type string, headers map<string,string>, http binary, payload binary"


def cut_records(
    pieces: Iterator[bytes], separator: bytes, read_header: Callable[[bytes], dict]
) -> Iterator[tuple[dict, bytes]]:
    """(header, content) of each record of one archive, given the parts between its separators.

    Content may hold separators itself, so parts are joined again until the
    declared length is reached.  The last record is shorter than declared if
    the archive was cut off.
    """
    header, parts, held = None, [], 0
    for piece in pieces:
        if header is None:
            if not piece.strip():
                continue
            header, parts, held = read_header(piece.lstrip()), [], 0
        else:
            parts += [piece, separator]
            held += len(piece) + len(separator)
        if held >= header["length"]:
            yield header, b"".join(parts)[: header["length"]]
            header = None
    if header is not None:
        yield header, b"".join(parts[:-1])


def _by_file(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Iterator[bytes]]]:
    """The parts of each file; a file's parts must be used up before the next file is asked for."""
    rows = ((file, value) for batch in batches for file, value in zip(batch["file"], batch["value"]))
    row = next(rows, None)

    def same_file(file: str) -> Iterator[bytes]:
        nonlocal row
        while row is not None and row[0] == file:
            yield row[1]
            row = next(rows, None)

    while row is not None:
        yield row[0], same_file(row[0])


def _table(records: Iterator[tuple], columns: list[str], most_bytes: int = 1 << 24) -> Iterator[pd.DataFrame]:
    """Records as tables of bounded size."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += sum(len(value) for value in record if isinstance(value, bytes))
        if size > most_bytes or len(held) == 2000:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _columns(ddl: str) -> list[str]:
    return re.findall(r"(\w+) (?:string|long|boolean|binary|map<string,string>)", ddl)


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """Headers and body of an HTTP message; other content is all body."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    http, _, payload = content.partition(END.encode())
    return http, payload


def _parts(spark: SparkSession, path: str, separator: str) -> DataFrame:
    return (
        spark.read.option("lineSep", separator).text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    )


def _iso_date(date: str, otherwise: str) -> str:
    digits = re.fullmatch(r"(\d{4})(\d\d)(\d\d)(\d\d)?(\d\d)?(\d\d)?", date)
    if not digits:
        return otherwise
    year, month, day, *clock = digits.groups("00")
    return f"{year}-{month}-{day}T{':'.join(clock)}Z"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files at ``path``, described as WARC would.

    An archive's first record states its version, which says what the fields
    of the header lines are.  Identifiers follow from the file's name and the
    record's place in it, so a rerun gives the same ones.  A date that is no
    ARC date becomes that of the archive.  ``truncated`` marks a last record
    that is shorter than it declares.
    """

    def convert(file: str, pieces: Iterator[bytes]) -> Iterator[tuple]:
        fields = ARC_FIELDS["1"]

        def read_header(line: bytes) -> dict:
            values = line.decode("utf-8", "replace").strip().rsplit(" ", len(fields) - 1)
            return dict(zip(fields, values)) | {"length": int(values[-1])}

        name, opened = file.rsplit("/", 1)[-1], "1970-01-01T00:00:00Z"
        for position, (header, content) in enumerate(cut_records(pieces, b"\n", read_header)):
            url = header["url"]
            if url.startswith("filedesc:"):
                fields = ARC_FIELDS.get(content[:1].decode("ascii", "replace"), fields)
                kind, opened = "warcinfo", _iso_date(header["date"], opened)
            else:
                kind = "response" if url.lower().startswith(("http:", "https:")) else "resource"
            http, payload = _split_http(content)
            yield (
                file, position, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{position}')}>", kind, url,
                header["ip"], _iso_date(header["date"], opened), header["mime"], http, payload,
                base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(content) < header["length"],
            )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file, pieces in _by_file(batches):
            yield from _table(convert(file, pieces), _columns(_ARC_DDL))

    return _parts(spark, path, "\n").mapInPandas(run, _ARC_DDL)


def mark_revisits(records: DataFrame, last: Column) -> DataFrame:
    """Turn responses whose payload another one repeats into revisits of it.

    Of the responses with one payload, that with the largest ``last`` stays;
    ``refers_to`` names it in the others, which lose their payload.  Other
    records stay as they are.
    """
    response = F.col("record_type") == "response"
    kept = (
        records.where(response)
        .groupBy("payload_digest")
        .agg(F.max(F.struct(last.alias("last"), "record_id")).alias("kept"))
        .select("payload_digest", F.col("kept.record_id").alias("original"))
    )
    repeats = response & (F.col("record_id") != F.col("original"))
    return (
        records.join(kept, "payload_digest", "left")
        .withColumn("refers_to", F.when(repeats, F.col("original")))
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), F.col("record_type")).otherwise("revisit"))
        .drop("original")
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records, as :func:`read_arc` and :func:`mark_revisits` give them, as WARC 1.1 files under ``path``."""
    http = F.length("http") > 0
    length = F.length("payload") + F.when(http, F.length("http") + len(END)).otherwise(0)
    lines = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(F.col("record_type") != "warcinfo", F.col("url")),
        "WARC-IP-Address": F.when(F.col("record_type") != "warcinfo", F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(
            F.col("refers_to").isNotNull(), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        ),
        "WARC-Truncated": F.when(F.col("truncated"), F.lit("length")),
        "Content-Type": F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("mime")),
        "Content-Length": length.cast("string"),
    }
    head = F.concat_ws(CRLF, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()])
    content = F.concat(
        F.when(http, F.concat(F.col("http").cast("string"), F.lit(END))).otherwise(F.lit("")),
        F.col("payload").cast("string"),
    )
    records.select(F.concat(head, F.lit(END), content).alias("value")).write.option("lineSep", END).text(
        path, compression="gzip"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files at ``path``: id, type, all headers by lower-case name, HTTP headers and payload."""

    def read_header(block: bytes) -> dict:
        lines = block.decode("utf-8", "replace").split(CRLF)[1:]
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        return header | {"length": int(header["content-length"])}

    def records(pieces: Iterator[bytes]) -> Iterator[tuple]:
        for header, content in cut_records(pieces, END.encode(), read_header):
            del header["length"]
            yield header.get("warc-record-id"), header.get("warc-type"), header, *_split_http(content)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, pieces in _by_file(batches):
            yield from _table(records(pieces), _columns(_WARC_DDL))

    return _parts(spark, path, END).mapInPandas(run, _WARC_DDL)
