"""Writing pages as WARC archives and reading archives back, record by record.

``write_archives`` makes one WARC record per page and one gzip member per
record.  Of pages with equal payloads only the one with the largest id is
stored in full, as a ``response``; the others are ``revisit`` records that refer
to it.  ``read_archives`` goes through each archive once: it inflates in small
steps, cuts records by their content length and checks every digest.

Spark has no writer for binary files, but its text writer copies strings byte
for byte and puts a separator of choice after each.  A gzip member ends with
its length as a little-endian number, of which the last byte is zero below 16
MiB: that byte is left out and zero is the separator.  A longer record is
followed by an empty member, which ends in zero as well and which readers skip.
The archives thus land on any storage that Spark can write to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.storage import body

_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_READ = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean, payload binary"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"\s", lambda blank: f"%{ord(blank[0]):02X}", url or "about:blank"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", pages_per_archive: int = 10_000) -> None:
    """Write ``pages (page_id, url, html)`` as gzipped WARC archives into the new folder ``path``.

    Equal payloads of at least ``min_bytes`` bytes are stored once.  Null html
    is an empty payload, a null url ``about:blank``.  Rows that repeat a
    ``page_id`` are written as often as they occur.
    """
    payloads = pages.select("page_id", "url", body("html").cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (
        payloads.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", "original")
    )
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, url, payload, original in batch.itertuples(index=False):
                number = None if pd.isna(page_id) else int(page_id)
                member = gzip.compress(record(number, url, payload, None if pd.isna(original) else int(original), date), 6, mtime=0)
                out.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
            yield pd.DataFrame({"member": out})

    rows = payloads.join(shared, "digest", "left").select(F.col("page_id").cast("string"), "url", "payload", refers_to.cast("string").alias("refers_to"))
    rows.mapInPandas(members, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", pages_per_archive
    ).text(path)


class _Member:
    """The inflated bytes of one gzip member, read on demand."""

    def __init__(self, archive: BinaryIO, rest: bytes, step: int):
        self.archive, self.compressed, self.step = archive, rest, step
        self.inflate, self.ready = zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Inflate another step; false at the end of the member."""
        if self.inflate.eof:
            return False
        data = self.inflate.unconsumed_tail or self.compressed or self.archive.read(self.step)
        self.compressed = b""
        if not data:
            raise ValueError("the archive ends within a record")
        self.ready += self.inflate.decompress(data, self.step)
        return True

    def until(self, mark: bytes) -> bytes:
        """The bytes before the next ``mark``, which is skipped."""
        while (at := self.ready.find(mark)) < 0:
            if not self.more():
                raise ValueError("a record has no end of its header")
        found, self.ready = self.ready[:at], self.ready[at + len(mark) :]
        return found

    def exactly(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        parts, missing = [self.ready[:size]], size - len(self.ready)
        self.ready = self.ready[size:]
        while missing > 0:
            if not self.more():
                raise ValueError("a record is shorter than its content length")
            parts.append(self.ready[:missing])
            self.ready, missing = self.ready[missing:], missing - len(self.ready)
        return b"".join(parts)


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def records(archive: BinaryIO, step: int = 1 << 16) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzipped WARC archive.

    A record that ends early or without its closing blank lines raises
    ``ValueError``: what follows couldn't be framed.
    """
    rest = archive.read(step)
    while rest:
        member = _Member(archive, rest, step)
        while not member.ready and member.more():
            pass
        if member.ready:
            fields = _fields(member.until(b"\r\n\r\n"))
            block = member.exactly(int(fields["content-length"]))
            if member.exactly(4) != b"\r\n\r\n":
                raise ValueError("a record is longer than its content length")
            yield fields, block
        while member.more():
            if member.ready:
                raise ValueError("a member holds more than one record")
        rest = member.inflate.unused_data or archive.read(step)


def parse(fields: dict[str, str], block: bytes) -> dict:
    """The page of one record; ``intact`` tells whether both digests hold."""
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    number = lambda name: int(digits) if (digits := re.sub(r"[^0-9-]", "", fields.get(name, "").rpartition(":")[2])) else None
    promised = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "page_id": number("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"),
        "payload_bytes": int(_fields(head)["content-length"]) if revisit else len(payload),
        "payload_digest": promised if revisit else _digest(payload),
        "intact": fields.get("warc-block-digest") == f"sha1:{_digest(block)}" and (revisit or promised == _digest(payload)),
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in the folder ``path``.

    ``payload`` is null for revisits, and everywhere without ``payloads``.
    """

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in records(io.BytesIO(content)):
                    rows.append(parse(fields, block) | ({} if payloads else {"payload": None}))
                    size += len(block) if payloads else 0
                    if size > 1 << 24 or len(rows) >= 5000:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(pages, _READ)


def _frame(rows: list[dict]) -> pd.DataFrame:
    names = [field.split(" ")[0] for field in _READ.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64", "intact": "bool"})
