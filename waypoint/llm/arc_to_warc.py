"""Converting legacy ARC web archives to WARC 1.1.

An ARC file opens with a version block that names the fields of all record
header lines: five in version 1, ten in version 2. Each record is such a line
followed by as many bytes as it declares. The converter works out what WARC
asks for beyond this: identifiers, timestamps, record types and digests.
Records whose payload was archived before become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

V1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
V2 = ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"]
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHORT = "record_id string, uri string, ip string, date string, type string, content_type string, digest string, payload_bytes long"


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _plain(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC file, the version block first.

    Lines that are no header with a length are skipped, so a damaged record
    does not hide the ones after it; a record cut short keeps what is there.
    """
    fields, at = V1, 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        at = end + 1
        names = V1 if line[0].startswith("filedesc:") and len(line) == len(V1) else fields
        if len(line) != len(names) or not re.fullmatch("[0-9]+", line[-1]):
            continue
        content = data[at: at + int(line[-1])]
        at += int(line[-1])
        if line[0].startswith("filedesc:"):
            fields = V2 if content[:1] == b"2" else V1
        yield dict(zip(names, line, strict=True)), content


def _iso(date: str) -> str:
    """A 14-digit time as WARC writes it; missing or invalid digits become the earliest time."""
    d = date.ljust(14, "0")
    try:
        datetime.strptime(d if re.fullmatch("[0-9]{8,14}", date) else "", "%Y%m%d%H%M%S")
    except ValueError:
        d = "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _converted(with_content: bool):
    schema = ["record_id", "uri", "ip", "date", "type", "content_type", "digest", "payload_bytes", "head", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                for number, (h, content) in enumerate(arc_records(_plain(data.as_py() or b""))):
                    kind, mime, head, payload = "resource", h["Content-type"], b"", content
                    if h["URL"].startswith("filedesc:"):
                        kind, mime = "warcinfo", "application/warc-fields"
                        payload = f"description: converted from {h['URL'][9:].lstrip('/')}\r\n".encode()
                    elif content.startswith(b"HTTP/"):
                        kind, mime = "response", "application/http;msgtype=response"
                        cut = content.find(b"\r\n\r\n") + 4
                        head, payload = (content[:cut], content[cut:]) if cut > 3 else (content, b"")
                    digest = digest_of(payload)
                    own = UUID(bytes=sha1(f"{name} {number} {h['URL']} {h['Archive-date']} {digest}".encode()).digest()[:16], version=5)
                    rows.append((f"<urn:uuid:{own}>", h["URL"], h["IP-address"], _iso(h["Archive-date"]), kind, mime, digest, len(payload),
                                 *((head, payload) if with_content else ())))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], schema[:len(rows[0])])

    return run


def convert_archives(archives: DataFrame, path: str, prefer: Column | None = None, revisit_bytes: int = 0) -> None:
    """Write the records of ``archives`` as gzipped WARC files to the new folder ``path``.

    ``archives(path, content)`` holds whole ARC files, gzipped or not, as
    Spark's ``binaryFile`` source reads them. Of the responses with the same
    payload of at least ``revisit_bytes`` bytes, the one with the largest
    ``prefer`` (an expression over ``uri``, ``date`` and ``record_id``; by
    default the earliest date) stays a response and the others become revisits
    of it. Null contents have no records.
    """
    archives = archives.select(F.col("path").cast("string").alias("path"), F.col("content").cast("binary").alias("content"))
    known = archives.mapInArrow(_converted(False), SHORT).where(F.col("type") == "response").where(F.col("payload_bytes") >= revisit_bytes)
    order = F.struct(-F.unix_timestamp(F.to_timestamp("date")) if prefer is None else prefer, "record_id")
    first = known.groupBy("digest").agg(F.max_by(F.struct("record_id", "uri", "date"), order).alias("first"), F.count("*").alias("n")).where("n > 1")
    records = archives.mapInArrow(_converted(True), f"{SHORT}, head binary, payload binary").join(first.drop("n"), "digest", "left")

    again = (F.col("type") == "response") & (F.col("payload_bytes") >= revisit_bytes) & (F.col("first.record_id") != F.col("record_id"))
    again = F.coalesce(again, F.lit(False))
    size = F.length("head") + F.when(again, 0).otherwise(F.length("payload"))

    def line(name: str, value: Column | str, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), F.col(value) if isinstance(value, str) else value, F.lit("\r\n"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    about = F.col("type") != "warcinfo"
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))), line("WARC-Record-ID", "record_id"),
        line("WARC-Date", "date"), line("WARC-Target-URI", "uri", about), line("WARC-IP-Address", "ip", about),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), about), line("WARC-Profile", F.lit(PROFILE), again),
        line("WARC-Refers-To", "first.record_id", again), line("WARC-Refers-To-Target-URI", "first.uri", again),
        line("WARC-Refers-To-Date", "first.date", again), line("Content-Type", "content_type"), line("Content-Length", size.cast("string")),
        F.lit("\r\n"), F.col("head").cast("string"), F.when(again, "").otherwise(F.col("payload").cast("string")))
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        header = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
        at = end + 4 + int(header["content-length"])
        yield header, data[end + 4: at]


WARC = "record_id string, record_type string, uri string, date string, refers_to string, refers_to_uri string, payload_digest string, payload_bytes long, payload binary"


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for h, block in warc_records(_plain(data.as_py())):
                    kind, stored = h["warc-type"], h.get("warc-payload-digest", "").removeprefix("sha1:")
                    payload = block[block.find(b"\r\n\r\n") + 4:] if h["content-type"].startswith("application/http") else block
                    if kind == "revisit":
                        payload, digest = None, stored
                    elif (digest := digest_of(payload)) != stored and stored:
                        raise ValueError(f"{h['warc-record-id']}: the payload does not have the stored digest {stored}")
                    rows.append((h["warc-record-id"], kind, h.get("warc-target-uri"), h["warc-date"], h.get("warc-refers-to"),
                                 h.get("warc-refers-to-target-uri"), digest, None if payload is None else len(payload),
                                 payload if with_payload else None))
                if rows:
                    kinds = [*[pa.string()] * 7, pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], [x.split()[0] for x in WARC.split(", ")])

    return run


def read_warcs(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC files in ``path``; every stored payload is checked against its digest.

    A revisit has no payload of its own: its ``payload_digest`` and
    ``payload_bytes`` are those of the response it refers to.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read(with_payload), WARC)
    sizes = records.where(F.col("record_type") == "response").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes"))
    return records.join(sizes, "refers_to", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).select(
        *[x.split()[0] for x in WARC.split(", ")])
