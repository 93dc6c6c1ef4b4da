"""Web archives: writes pages as WARC records, and puts segmented records together again when reading.

A page is stored as an HTTP response whose body has chunked transfer framing.  A record whose block is longer
than a set size is cut into segments: the first keeps the record's headers, the others are ``continuation``
records that name the first one as their origin.  Of pages with equal payloads, from a set size on, only the one
with the largest id is stored; the others become ``revisit`` records that refer to it.

Archives are written and read by Spark's text source, so they can lie in any store: a record ends with two line
breaks, which serve as the line separator.  Files are compressed whole, so each is read from its start.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text import blocks, copied_if_small, written

VERSION = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 4096
SEGMENT_BYTES = 1 << 14
REVISIT_FROM_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
SEGMENT = "record_id string, segment int, total_bytes bigint, headers map<string,string>, block binary"


def _chunked(payload: bytes) -> bytes:
    pieces = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(piece), piece) for piece in pieces) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body with chunked transfer framing; chunk extensions and trailers are skipped."""
    pieces, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(pieces)
        piece = body[end + 2 : end + 2 + size]
        if len(piece) < size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        pieces.append(piece)
        at = end + 4 + size


def _record(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return VERSION + "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + RECORD_END + block


def _page_records(page: dict, segment_bytes: int, date: str) -> Iterator[bytes]:
    """The record of one page, in as many segments as it needs."""
    url = page["url"] and "".join(f"%{ord(c):02X}" if c < " " else c for c in page["url"])
    revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
        "WARC-Target-URI": url, "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Payload-Length": page["size"], "Page-ID": page["page_id"],
    }
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL, "Refers-To-Page-ID": page["original"]}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if not revisit:
        block += _chunked(page["payload"])
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    starts = range(0, len(block), segment_bytes)
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(starts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": number}
        if number == len(starts):
            more["WARC-Segment-Total-Length"] = len(block)
        yield _record(more, block[start : start + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, date: dt.datetime | None = None) -> None:
    """Write ``pages`` (``page_id, url, payload``) to compressed archives in the folder ``path``.

    ``payload`` is binary; null counts as empty.  Pages with equal payloads and the same, largest id are all
    stored, and so are pages without an id if no copy has one.  Other columns are ignored.  An empty table
    gives archives without records.
    """
    payload = F.coalesce("payload", F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"), F.xxhash64(payload).alias("hash"))
    same = ["digest", "size", "hash"]
    large = pages.where(F.col("size") >= REVISIT_FROM_BYTES)
    originals = large.groupBy(*same).agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    marked = pages.join(copied_if_small(written(originals, "archive-originals")), same, "left")
    original = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "payload"):
            yield pa.RecordBatch.from_arrays([pa.array([record for page in batch.to_pylist() for record in _page_records(page, segment_bytes, stamp)], pa.binary())], ["record"])

    marked = marked.withColumn("original", original).mapInArrow(records, "record binary")
    marked.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


def _records(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of every record, from the pieces of files cut at ``RECORD_END + VERSION``.

    A block may hold those bytes itself, so a record ends where its length says, over as many pieces as it takes.
    """
    file, held = None, bytearray()
    for name, line in lines:
        if name != file:
            if held.strip():
                raise ValueError(f"the last record of {file} is cut off")
            file, held = name, bytearray(line)
        else:
            held += (RECORD_END if held else b"") + VERSION + line
        while (head := held.find(RECORD_END, len(VERSION))) > 0:
            named = (field.partition(":") for field in held[len(VERSION) : head].decode().split("\r\n"))
            fields = {key.lower(): value.strip() for key, _, value in named}
            end = head + len(RECORD_END) + int(fields["content-length"])
            if len(held) < end:
                break
            yield fields, bytes(held[head + len(RECORD_END) : end])
            del held[:end]
            if held.startswith(RECORD_END):
                del held[: len(RECORD_END)]
    if held.strip():
        raise ValueError(f"the last record of {file} is cut off")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"record_id": pa.string(), "segment": pa.int32(), "total_bytes": pa.int64(), "headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
    held, size = [], 0
    packed = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.values())], list(types))
    lines = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    for fields, block in _records(lines):
        first = fields["warc-type"] != "continuation"
        total = fields.get("warc-segment-total-length") or (None if "warc-segment-number" in fields else len(block))
        held.append((fields["warc-record-id" if first else "warc-segment-origin-id"], int(fields.get("warc-segment-number", 1)), total and int(total), list(fields.items()) if first else None, block))
        size += len(block) + 1000
        if size > 1 << 23:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    whole_number = lambda text: None if text is None else int(text)
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            parts = row["parts"]
            block = b"".join(part["block"] for part in parts)
            if [part["segment"] for part in parts] != list(range(1, len(parts) + 1)) or len(block) != row["total_bytes"] or row["headers"] is None:
                raise ValueError(f"segments of {row['record_id']} are missing")
            fields = dict(row["headers"])
            kind, digest, payload = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:"), None
            size = int(fields["payload-length"])
            if kind == "response":
                payload = unchunked(block[block.index(RECORD_END) + len(RECORD_END) :])
                size, stored = len(payload), digest
                if (digest := hashlib.sha1(payload).hexdigest()) != stored:
                    raise ValueError(f"the payload of {row['record_id']} differs from its digest")
            found.append((whole_number(fields.get("page-id")), fields.get("warc-target-uri"), payload, size, digest, kind, whole_number(fields.get("refers-to-page-id"))))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], [c.split()[0] for c in PAGE.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages of archives back: ``page_id, url, payload``, size and SHA-1 of the whole payload, and more.

    ``record_type`` is response or revisit; a revisit has no payload of its own, and ``refers_to`` names the page
    that has it.  Segments are gathered by the record they began with, and joined by number.  Missing segments,
    a wrong total length or a wrong digest raise an error.
    """
    lines = spark.read.option("lineSep", (RECORD_END + VERSION).decode()).text(path)
    segments = lines.select("_metadata.file_path", F.col("value").cast("binary").alias("line")).mapInArrow(_segments, SEGMENT)
    part = F.struct("segment", "block")
    cut = F.col("total_bytes").isNull() | (F.col("segment") > 1)
    joined = segments.where(cut).groupBy("record_id").agg(
        F.max("total_bytes").alias("total_bytes"), F.first("headers", ignorenulls=True).alias("headers"), F.array_sort(F.collect_list(part)).alias("parts")
    )
    return segments.where(~cut).select("record_id", "total_bytes", "headers", F.array(part).alias("parts")).unionByName(joined).mapInArrow(_pages, PAGE)
