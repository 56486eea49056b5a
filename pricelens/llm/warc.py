"""Write web pages to WARC archives and read them back.

An archive is a gzip file of records: headers, an empty line and a block.  A page's
block is an HTTP response in chunked transfer framing.  A block above a given size is
cut into segments: the first one is the ``response`` record, the others are
``continuation`` records that name it.  Pages with equal content refer to one response
by a ``revisit`` record without content.

Archives are read record by record, so memory depends on the largest record and not on
the file.  Continuation records are grouped by the record they continue and put in the
order of their segment numbers.  The total length given in the last one is verified
before the chunks are decoded.  Records that aren't cut are not shuffled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import read_table, stage, staging_path

VERSION = b"WARC/1.1\r\n"
#: What lies between records, and the part of it that readers split files at.
END = "\r\n\r\n"
NEXT = END + "WARC/"
CHUNK_BYTES, SEGMENT_BYTES = 16_384, 262_144
#: Parts in which pages meet the response that they repeat; one content can be very frequent.
PARTS = 16
#: Rows that are turned into Python objects at a time, and bytes of blocks in one batch of results.
ROWS, BATCH_BYTES = 64, 8_000_000
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

RECORD = """id string, type string, refers_to string, digest string, segment int, origin string, total long, complete boolean,
            block binary"""
PAGE = "id string, type string, refers_to string, digest string, payload binary, payload_bytes long, fault string"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), size):
        chunk = payload[at : at + size]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; ValueError if it is broken off
    or malformed.  Chunk extensions and trailing headers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk's length is wrong")
        parts.append(body[end + 2 : at])
        at += 2


def _record(block: bytes, **headers) -> bytes:
    lines = [b"%s: %s\r\n" % (name.replace("_", "-").encode(), str(value).encode()) for name, value in headers.items() if value is not None]
    return b"".join([VERSION, *lines, b"Content-Length: %d\r\n\r\n" % len(block), block])


def page_records(page: dict, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    own = f"<{page['id']}>"
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    digest = "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    about = {"WARC_Record_ID": own, "WARC_Date": "1970-01-01T00:00:00Z", "WARC_Target_URI": url}
    if page["refers_to"] is not None:
        yield _record(HEAD + b"Content-Length: %d\r\n\r\n" % page["size"], WARC_Type="revisit", **about, WARC_Payload_Digest=digest,
                      WARC_Refers_To=f"<{page['refers_to']}>", WARC_Truncated="length", Content_Type="application/http;msgtype=response",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    block = HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(page["payload"])
    parts = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    yield _record(parts[0], WARC_Type="response", **about, WARC_Payload_Digest=digest, Content_Type="application/http;msgtype=response",
                  WARC_Segment_Number=1 if parts[1:] else None)
    for number, part in enumerate(parts[1:], start=2):
        yield _record(part, WARC_Type="continuation", **about | {"WARC_Record_ID": f"<{page['id']}:{number}>"}, WARC_Segment_Number=number,
                      WARC_Segment_Origin_ID=own, WARC_Segment_Total_Length=len(block) if number == len(parts) else None)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield from batch.slice(at, ROWS).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, large: str) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size; most of it is in the column ``large``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[large] or b"") + 1000
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` to a new folder of archives, one for each partition.

    ``pages`` has ``id`` (a URI, unique unless the whole row repeats), ``url``, ``payload``
    (binary, null for a revisit), ``sha1`` (hexadecimal) and ``size`` of the full payload, and
    ``refers_to``, the id of the response that a revisit repeats.  Control characters
    and spaces in a URL are percent-encoded; a null one is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ({"record": record} for page in _rows(batches) for record in page_records(page, segment_bytes))
        yield from _batches(records, pa.schema([("record", pa.binary())]), "record")

    rows = pages.select("id", "url", "payload", "sha1", "size", "refers_to").mapInArrow(run, "record binary")
    # Spark's strings hold any bytes, and its text files end each with the given mark.
    rows.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives in a folder.

    Files are split at the mark between records.  A block may hold that mark too, so
    pieces are joined until the block has its full length.  Gzip files are read in order by one
    task each, which this needs.  ``complete`` is false for a record that its file breaks off."""

    def parse(piece: bytes) -> tuple[dict[str, str], bytes]:
        head, _, block = piece.partition(b"\r\n\r\n")
        lines = [line.partition(b":") for line in head.split(b"\r\n")[1:]]
        return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}, block

    def row(headers: dict[str, str], block: bytes) -> dict:
        size, number = int(headers.get("content-length", 0)), lambda name: int(headers[name]) if name in headers else None
        bare = lambda name: headers[name].strip("<>") if name in headers else None
        return {
            "id": bare("warc-record-id"), "type": headers.get("warc-type"), "refers_to": bare("warc-refers-to"),
            "digest": headers.get("warc-payload-digest", "").partition(":")[2] or None, "segment": number("warc-segment-number"),
            "origin": bare("warc-segment-origin-id"), "total": number("warc-segment-total-length"),
            "complete": len(block) >= size, "block": block[:size],
        }

    def records(pieces: Iterator[dict]) -> Iterator[dict]:
        file, headers, blocks, missing = None, None, [], 0
        for piece in pieces:
            if headers is not None and piece["file_path"] == file and missing > 0:
                blocks.append(piece["value"])
                missing -= len(NEXT) + len(piece["value"])
                continue
            if headers is not None:
                yield row(headers, NEXT.encode().join(blocks))
            file = piece["file_path"]
            headers, block = parse(piece["value"])
            blocks, missing = [block], int(headers.get("content-length", 0)) - len(block)
        if headers is not None:
            yield row(headers, NEXT.encode().join(blocks))

    schema = pa.schema([("id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                        ("segment", pa.int32()), ("origin", pa.string()), ("total", pa.int64()), ("complete", pa.bool_()), ("block", pa.binary())])
    pieces = spark.read.option("lineSep", NEXT).text(path).select("_metadata.file_path", F.col("value").cast("binary"))
    return pieces.mapInArrow(lambda batches: _batches(records(_rows(batches)), schema, "block"), RECORD)


def read_pages(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``id``, ``type``, ``refers_to``, ``digest``, ``payload``
    (null for a revisit), ``payload_bytes`` (of the full payload) and ``fault``.

    ``fault`` is null, or says why a payload is null: ``segments`` (one is missing),
    ``length`` (segments don't add up to the total) or ``framing`` (a broken chunk or
    HTTP header).  Whole records that repeat give a row each."""
    part = F.struct("segment", "block", "total", "complete", "type", "refers_to", "digest")
    whole = records.where("segment is null").select("id", F.array(part).alias("segments"))
    cut = records.where("segment is not null").groupBy(F.coalesce("origin", "id").alias("id")).agg(F.sort_array(F.collect_list(part)).alias("segments"))

    def payload(segments: list[dict]) -> tuple[bytes | None, int | None, str | None]:
        block = b"".join(s["block"] for s in segments)
        if len(segments) > 1 or segments[0]["segment"]:
            if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or segments[-1]["total"] is None:
                return None, None, "segments"
        if not all(s["complete"] for s in segments) or segments[-1]["total"] not in (None, len(block)):
            return None, None, "length"
        head, mark, body = block.partition(b"\r\n\r\n")
        lines = [line.partition(b":") for line in head.lower().split(b"\r\n")[1:]]
        http = {name.strip(): value.strip() for name, _, value in lines}
        try:
            if segments[0]["type"] == "revisit":
                return None, int(http[b"content-length"]) if b"content-length" in http else None, None
            if not mark:
                raise ValueError("the HTTP header doesn't end")
            body = unchunked(body) if http.get(b"transfer-encoding") == b"chunked" else body
        except ValueError:
            return None, None, "framing"
        return body, len(body), None

    def pages(rows: Iterator[dict]) -> Iterator[dict]:
        for page in rows:
            first = page["segments"][0]
            # Records that repeat as a whole have every segment as often.
            copies = max(1, sum(s["segment"] == 1 for s in page["segments"]))
            found = dict(zip(("payload", "payload_bytes", "fault"), payload(page["segments"][::copies])))
            yield from [{"id": page["id"], "type": first["type"], "refers_to": first["refers_to"], "digest": first["digest"], **found}] * copies

    schema = pa.schema([("id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("fault", pa.string())])
    return whole.union(cut).mapInArrow(lambda batches: _batches(pages(_rows(batches)), schema, "payload"), PAGE)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``payload``) as ``write_archives`` takes them.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest
    ``page_id`` is the response; the others revisit it and lose their payload.  Pages without an id
    are revisits if any equal one has an id."""
    sized = pages.select("page_id", "url", "payload", F.sha1("payload").alias("sha1"), F.length("payload").cast("long").alias("size"))
    equal = sized.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("main"), F.count("*").alias("n"))
    equal = stage(equal.where("n > 1 and main is not null").select("sha1", "main"), "equal-pages")
    every = equal.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    dealt = sized.withColumn("deal", F.pmod(F.xxhash64("page_id"), F.lit(PARTS)))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("sha1"))
    again = F.col("main").isNotNull() & ~F.col("main").eqNullSafe(F.col("page_id"))
    return dealt.join(every, ["sha1", "deal"], "left").select(
        name(F.col("page_id")).alias("id"), "url", F.when(~again, F.col("payload")).alias("payload"), "sha1", "size",
        F.when(again, name(F.col("main"))).alias("refers_to"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` to archives and report what these hold when read back: each page's
    size, digest, and whether it is a response or revisits one."""
    pages = read_table(spark, tables_dir, "pages")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    path = staging_path(spark, "archives")
    write_archives(with_revisits(pages), path)
    page_of = lambda name: F.split_part(F.col(name), F.lit(":"), F.lit(3)).try_cast("long")
    found = read_pages(read_records(spark, path))
    return found.select(page_of("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), page_of("refers_to").alias("refers_to"), "fault")
