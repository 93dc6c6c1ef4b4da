"""Archives: what is written is read back, whatever the payload holds.  All pages are made up."""

import gzip
import hashlib
import os
import random

import pytest

from linkrank.llm import warc

SCHEMA = "page_id bigint, url string, payload binary, digest string, size string, original string"


def pages():
    rng = random.Random(3)
    long = bytes(rng.randrange(256) for _ in range(70_000))
    nested = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 400
    payloads = [None, b"", b"\r\n", "<p>é 中</p>".encode(), long, long, long, b"x" * 999, b"x" * 999, b"y" * 1000, b"y" * 1000, nested, b"\r\n\r\n" * 9000, b"0\r\n\r\n"]
    rows = [(i, f"http://a.example/{i}\r\nX: y" if i % 2 else None, p, "a", "b", "c") for i, p in enumerate(payloads)]
    return [*rows, rows[6], (None, None, long, "a", "b", "c"), (None, None, b"z" * 2000, "a", "b", "c"), (None, None, b"z" * 2000, "a", "b", "c")]


@pytest.mark.parametrize("segment_bytes", [100, 5000, 1 << 20])
def test_pages_come_back_whole(spark, tmp_path, segment_bytes):
    rows = pages()
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, segment_bytes)
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()]
    want = []
    for page_id, _, payload, *_ in rows:
        payload = payload or b""
        ids = [r[0] for r in rows if r[2] == payload and len(payload) >= 1000 and r[0] is not None]
        original = max(ids) if ids and max(ids) != page_id else None
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if original is None else "revisit", original))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    stored = {r.page_id: bytes(r.payload) for r in warc.read_archives(spark, path).where("record_type = 'response' AND page_id IS NOT NULL").collect()}
    assert stored == {i: p or b"" for i, _, p, *_ in rows if i in stored} and len(stored) == 11


def test_archives_follow_the_format(spark, tmp_path):
    path = tmp_path / "archive"
    warc.write_archives(spark.createDataFrame(pages()[3:5], SCHEMA).coalesce(1), str(path), 50_000)
    data = b"".join(gzip.open(path / name).read() for name in sorted(os.listdir(path)) if name.endswith(".gz"))
    kinds = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        kinds.append((fields["WARC-Type"], fields.get("WARC-Segment-Number"), "WARC-Segment-Total-Length" in fields))
        data = rest[size + 4 :]
    assert kinds == [("response", None, False), ("response", "1", False), ("continuation", "2", True)]


def test_faults_are_found(spark, tmp_path):
    with pytest.raises(ValueError, match="shorter"):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    assert warc.unchunked(b"3;x=y\r\nabc\r\n0\r\nA: b\r\n\r\n") == b"abc"
    with pytest.raises(ValueError, match="cut off"):
        list(warc._records(iter([("f", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")])))


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archives(spark, path).count() == 0
