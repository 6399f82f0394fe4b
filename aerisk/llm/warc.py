"""WARC archives as Spark tables, with payloads in chunks.

Archives are written and read through Spark's text source, so any storage that
Spark reaches will do. Payloads beyond a size are written as segments, which
the format calls continuation records; reading gives rows of a record and a
chunk number, with a digest that grows from chunk to chunk, and holds no more
than a chunk at a time.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerisk.llm.tables import Workspace, column, map_batches

#: Bytes of a segment, and of a chunk row.
CHUNK_BYTES = 1 << 20
#: Revisited payloads up to which their records are looked up by broadcast.
BROADCAST_REVISITS = 500_000

RECORD_ID = "urn:x-record:"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32: ten hex digits at a time become eight."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _name(page: str, part: Column | None = None) -> Column:
    return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit("") if part is None else part, F.lit(">"))


def _field(key: str, value: Column, when: Column | None = None) -> Column:
    """A header line, or nothing unless ``when`` holds."""
    line = F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit("\r\n"))
    return line if when is None else F.when(when, line).otherwise("")


def write_archive(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record for every page to gzipped WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it, without a
    payload. A null payload is empty; rows that share an id and a payload are
    written each, and a page without an id is always a response.
    """
    work = Workspace(pages.sparkSession, "archive")
    body = F.coalesce(column(pages, payload).cast("binary"), F.lit(b""))
    rows = pages.select(column(pages, page_id).cast("long").alias("page"), column(pages, url).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body"))).withColumn("bytes", F.octet_length("body").cast("long"))
    named = rows.where(F.col("page").isNotNull() & (F.col("bytes") >= least_bytes)).select("page", "digest")
    named = work.save(named, "digests")
    first = named.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = work.save(named.distinct().join(first, "digest").where("page != first"), "revisits")
    if revisits.count() <= BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    rows = rows.join(revisits, ["page", "digest"], "left")

    last = F.greatest(F.ceil(F.col("bytes") / chunk_bytes) - 1, F.lit(0))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("first").isNull(), last).otherwise(0).cast("long"))).alias("part"), last.alias("last"))
    whole = F.col("last") == 0
    chunk = F.when(F.col("first").isNotNull(), F.lit(b"")).when(whole, F.col("body")).otherwise(
        F.substring("body", (F.col("part") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)))
    segmented = F.col("first").isNull() & ~whole
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(F.col("first").isNotNull(), "revisit").when(F.col("part") > 0, "continuation").otherwise("response")),
        _field("WARC-Record-ID", F.when(F.col("part") > 0, _name("page", F.concat(F.lit("#"), F.col("part")))).otherwise(_name("page"))),
        _field("WARC-Segment-Origin-ID", _name("page"), F.col("part") > 0),
        _field("WARC-Segment-Number", F.col("part") + 1, segmented),
        _field("WARC-Segment-Total-Length", F.col("bytes"), segmented & (F.col("part") == F.col("last"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A"), F.col("part") == 0),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), F.col("part") == 0),
        _field("WARC-Refers-To", _name("first"), F.col("first").isNotNull()),
        _field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), F.col("first").isNotNull()),
        _field("X-Payload-Length", F.col("bytes"), F.col("first").isNotNull()),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.octet_length("chunk")), F.lit("\r\n"))
    records = rows.withColumn("chunk", chunk).select(F.concat(head.cast("binary"), F.col("chunk")).cast("string").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


CHUNKS = "record_id string, chunk long, record_type string, refers_to string, url string, data binary, payload_bytes long, payload_digest string, last boolean"


class _Record:
    """The record that is being read: its header, what is left of its block, and the payload's digest so far."""

    def __init__(self, header: dict[bytes, bytes], before: _Record | None):
        def get(key: bytes) -> str:
            return header.get(key, b"").decode("utf-8", "replace")

        self.left = int(header.get(b"content-length", b"0"))
        self.data = bytearray()
        if get(b"warc-type") == "continuation" and before is not None:
            self.name, self.kind, self.refers, self.url, self.sum, self.size, self.chunk = (
                before.name, before.kind, before.refers, before.url, before.sum, before.size, before.chunk)
        else:
            self.name, self.kind, self.url = get(b"warc-record-id").strip("<>"), get(b"warc-type"), get(b"warc-target-uri")
            self.refers = get(b"warc-refers-to").strip("<>") or None
            self.sum, self.size, self.chunk = hashlib.sha1(), 0, 0
        self.ends = b"warc-segment-number" not in header or b"warc-segment-total-length" in header
        self.known = (int(header.get(b"x-payload-length", b"0")), get(b"warc-payload-digest").removeprefix("sha1:")) if self.kind == "revisit" else None

    def row(self, keep: bool) -> tuple:
        data = bytes(self.data)
        self.data.clear()
        self.sum.update(data)
        self.size += len(data)
        self.chunk += 1
        size, digest = self.known or (self.size, b32encode(self.sum.digest()).decode())
        return self.name, self.chunk - 1, self.kind, self.refers, self.url, data if keep else None, size, digest, self.ends and not self.left


def read_archive(spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES, data: bool = True) -> DataFrame:
    """Rows of (record_id, chunk) of the WARC files below ``path``, which must be gzipped.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up
    to and with the chunk, so those of the ``last`` chunk are the record's. A
    revisit has one empty chunk with what its header says of the payload.
    ``data=False`` leaves the bytes out. An empty payload has one chunk.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))
    names = [part.split()[0] for part in CHUNKS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, record, header = [], 0, None, None
        schema = pa.schema(list(zip(names, [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()], strict=True)))
        for batch in batches:
            for line in batch.column(0).to_pylist():
                if record is not None and record.left:
                    part = (line + b"\n")[: record.left]
                    record.left -= len(part)
                    record.data += part
                elif header is None:
                    header = {} if line.startswith(b"WARC/") else None
                    continue
                elif line.rstrip(b"\r"):
                    key, _, value = line.partition(b":")
                    header[key.strip().lower()] = value.strip()
                    continue
                else:
                    record, header = _Record(header, record), None
                    if record.left:
                        continue
                while record.left == 0 or len(record.data) >= chunk_bytes:
                    rows.append(record.row(data))
                    held += len(rows[-1][5] or b"") + 200
                    if record.left == 0:
                        break
                if held >= 4 * chunk_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return map_batches(lines, parse, CHUNKS)
