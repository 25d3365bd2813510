"""Web archives: writing pages as WARC records and reading them back one by one.

Every record is a gzip member of its own, so a reader can start at any of them.  The reader
goes through a file in order: it inflates piece by piece, takes the block by its stated
length, and checks the payload against its digest.  Pages with equal payloads are stored
once; the others refer to the one with the smallest id.

Missing or repeated values: a missing payload is empty; a page without an id refers to an
equal page that has one, else it is stored in full; rows that share an id are written alike.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import time
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import files
from tablecraft.sources.storage import checkpointed, fresh_dir

PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 18


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


class ArchiveError(ValueError):
    """A record that is cut short, has a wrong length or does not match its digest."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, mtime=0)


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a stream, each read in small steps."""
    data = stream.read(READ_BYTES)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                raise ArchiveError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """All records in order; raises ``ArchiveError`` at the first that is damaged."""
    for member in members(stream):
        head, found, rest = member.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        if not found or not lines[0].startswith("WARC/"):
            raise ArchiveError("a record does not begin with its version")
        headers = dict(x.split(": ", 1) for x in lines[1:])
        size = int(headers.get("Content-Length", -1))
        if size < 0 or rest[size:] != b"\r\n\r\n":
            raise ArchiveError("a record's block does not have the stated length")
        record = Record(headers, rest[:size])
        if headers["WARC-Type"] == "response" and "sha1:" + payload_digest(payload_of(record)) != headers["WARC-Payload-Digest"]:
            raise ArchiveError("a payload does not match its digest")
        yield record


def payload_of(record: Record) -> bytes:
    """What follows the HTTP header of a record's block."""
    return record.block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   smallest_shared: int = 0, file_bytes: int = 64 << 20) -> DataFrame:
    """Write a record per page below ``folder``; returns the ``path`` of each file.

    Payloads of at least ``smallest_shared`` bytes are stored once, under the smallest page id.
    """
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    # Which page stands for its copies is found from digests and ids alone.
    least = rows.where(F.length("payload") >= smallest_shared).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    shared = least.where("n > 1 AND first IS NOT NULL").select("digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, paths, size = None, [], 0
        for batch in batches:
            for page, address, data, first in zip(*(batch[c] for c in ("id", "url", "payload", "first"))):
                page, address, data, first = page.as_py(), address.as_py(), data.as_py(), first.as_py()
                again = first is not None and first != page
                headers = {"WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<{PAGE}{'' if page is None else page}>",
                           "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + payload_digest(data),
                           "Content-Type": "application/http; msgtype=response"}
                if address:
                    headers["WARC-Target-URI"] = quote(address, safe="%/:=&?~#+!$,;'@()*[]")
                if again:
                    headers |= {"WARC-Refers-To": f"<{PAGE}{first}>", "WARC-Profile": SAME_PAYLOAD}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n".encode()
                if out is None:
                    out, path = files.create(folder, ".warc.gz")
                    paths.append(path)
                member = record_bytes(headers, http if again else http + data)
                out.write(member)
                size += len(member)
                if size >= file_bytes:
                    out.close()
                    out, size = None, 0
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return checkpointed(rows.join(shared, "digest", "left").select("id", "url", "payload", "first").mapInArrow(write, "path string"))


def read_archives(paths: DataFrame) -> DataFrame:
    """A row per record: ``page_id``, ``url``, ``record_type``, ``payload`` (NULL for revisits), its full size and digest, and ``refers_to``."""
    number = lambda x: int(x.strip("<>").removeprefix(PAGE)) if x and x.strip("<>") != PAGE else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows = []
            with files.read(path) as stream:
                for record in read_records(stream):
                    h = record.headers
                    http = record.block.partition(b"\r\n\r\n")[0].decode()
                    size = int(next(x for x in http.split("\r\n") if x.startswith("Content-Length: "))[16:])
                    rows.append((number(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), h["WARC-Type"],
                                 payload_of(record) if h["WARC-Type"] == "response" else None, size,
                                 h["WARC-Payload-Digest"].removeprefix("sha1:"), number(h.get("WARC-Refers-To"))))
                    if len(rows) == 500:
                        yield pack(rows)
                        rows = []
            if rows:
                yield pack(rows)

    out = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    return paths.repartition(max(1, paths.count())).mapInArrow(read, out)  # a task for each archive


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and describe their records as read back from the files."""
    pages = spark.read.parquet(os.path.join(tables, "pages.parquet"))
    return read_archives(write_archives(pages, fresh_dir(spark, "archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
