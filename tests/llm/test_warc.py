"""Archives: exact round trips, and records as other writers make them.  All pages are made up."""

import gzip
import random

import pytest

from pricelens.llm import warc


def payloads():
    pick = random.Random(8)
    long = bytes(pick.randrange(256) for _ in range(300_000))
    inner = b"a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n\r\nWARC/"  # looks like records
    return [b"", b"", b"same", b"same", b"same", inner, inner * 900, long, long, b"\r\n\r\n", b"0\r\n\r\n", None]


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(i, None if i % 3 else f"http://x/ü\r\n{i}", p) for i, p in enumerate(payloads())]
    rows += [(2, None, b"same"), (None, None, b"same"), (20, "u", long := b"x" * 5000), (20, "u", long), (21, "u", b"y")]
    pages = spark.createDataFrame([(i, u, bytearray(p or b"")) for i, u, p in rows], "page_id LONG, url STRING, payload BINARY")
    pages = pages.selectExpr("*", "1 AS id", "2 AS sha1", "'x' AS type")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.with_revisits(pages, least_bytes=1).repartition(3), path, segment_bytes=1000)
    found = warc.read_pages(warc.read_records(spark, path)).collect()
    largest = {}
    for i, _, p in rows:
        largest[p or b""] = max(largest.get(p or b"", -1), -1 if i is None else i)
    expected = []
    for i, _, p in rows:
        p = p or b""
        again = p != b"" and largest[p] != i
        expected.append(("" if i is None else str(i), "revisit" if again else "response", str(largest[p]) if again else None, None if again else p, len(p), None))
    page = lambda name: name and name.split(":")[2]
    got = [(page(r.id), r.type, page(r.refers_to), r.payload if r.payload is None else bytes(r.payload), r.payload_bytes, r.fault) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    empty = str(tmp_path / "empty")
    warc.write_archives(warc.with_revisits(pages.limit(0)), empty)
    assert warc.read_pages(warc.read_records(spark, empty)).count() == 0


def record(kind, name, block, **more):
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in more.items()}
    return b"WARC/1.0\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in headers.items()) + b"\r\n" + block + b"\r\n\r\n"


def test_broken_and_foreign_records_are_told_apart(spark, tmp_path):
    head, chunked = b"HTTP/1.1 200 OK\r\n\r\n", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    part = lambda n, origin, block, **more: record("continuation", f"{origin}-{n}", block, WARC_Segment_Number=n, WARC_Segment_Origin_ID=f"<{origin}>", **more)
    files = [
        record("response", "plain", head + b"hello") + record("response", "chunks", chunked + b"3;x=1\r\nabc\r\n2\r\nde\r\n0\r\nTrailer: 1\r\n\r\n")
        + record("response", "short chunk", chunked + b"9\r\nabc\r\n0\r\n\r\n") + part(3, "cut", b"lo", WARC_Segment_Total_Length=len(head) + 5),
        part(2, "cut", b"l") + record("response", "cut", head + b"he", WARC_Segment_Number=1)
        + record("response", "gap", head, WARC_Segment_Number=1) + part(3, "gap", b"x", WARC_Segment_Total_Length=len(head) + 2)
        + record("response", "sum", head, WARC_Segment_Number=1) + part(2, "sum", b"x", WARC_Segment_Total_Length=99)
        + record("response", "stops", head + b"long text")[:-12],
    ]
    for i, data in enumerate(files):
        (tmp_path / f"{i}.warc.gz").write_bytes(gzip.compress(data[:50]) + gzip.compress(data[50:]))
    found = {r.id: (r.payload and bytes(r.payload), r.fault) for r in warc.read_pages(warc.read_records(spark, str(tmp_path))).collect()}
    assert found == {
        "plain": (b"hello", None), "chunks": (b"abcde", None), "short chunk": (None, "framing"), "cut": (b"hello", None),
        "gap": (None, "segments"), "sum": (None, "length"), "stops": (None, "length"),
    }


@pytest.mark.parametrize("payload", [b"", b"x", b"\r\n" * 40, bytes(range(256)) * 3])
def test_chunks_round_trip(payload):
    assert warc.unchunked(warc.chunked(payload, 7)) == payload
    with pytest.raises(ValueError):
        warc.unchunked(warc.chunked(payload, 7)[:-5])
