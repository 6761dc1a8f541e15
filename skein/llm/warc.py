"""Web archive files: writing pages as WARC records and putting them together again.

Long records are split into segments: the first keeps its type, the others are
continuation records that name the first one's id and their own number, and the
last one states the total length.  Page bodies use chunked transfer framing.
Pages whose content equals an earlier one's are written as revisits of it.
Every record is a gzip member of its own, so readers can start at any record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_if_small
from skein.llm.storage import written

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 8 * 1024
# Keeps an archive file, which a reading task holds in memory, to some tens of megabytes.
RECORDS_PER_FILE = 8192
BATCH_BYTES = 16 << 20
GZIP_LEVEL = 6

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, digest string, refers_to long, "
    "origin_id string, segment int, total_length long, block binary"
)
PAGE_SCHEMA = "page_id long, payload_digest string, intact boolean, payload binary"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# The revisit profile of the WARC 1.1 standard for equal payloads.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = re.compile(r"<urn:page:(-?\d+)")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A body in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The content of a chunked body; None when the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        head = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", head):
            return None
        size = int(head, 16)
        if size == 0:
            return b"".join(parts)
        part = body[line + 2 : line + 2 + size]
        at = line + 4 + size
        if len(part) < size or body[at - 2 : at] != b"\r\n":
            return None
        parts.append(part)


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 segment_bytes: int = SEGMENT_BYTES, date: str = "1970-01-01T00:00:00Z") -> Iterator[bytes]:
    """The records of one page.

    A response is named by page and content, so that revisits can name it without
    looking it up; other records get random names.
    """
    digest = base32_sha1(payload)
    named = page_id is not None and refers_to is None
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}/{digest if named else uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", "", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        yield _record(fields | {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}/{digest}>"}, b"")
        return
    block = _HTTP_HEAD + chunked(payload)
    fields["Content-Type"] = "application/http;msgtype=response"
    pieces = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(pieces) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record(fields, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        yield _record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None,
            },
            piece,
        )


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    Of pages with equal content the one with the smallest page_id is written in
    full and the others refer to it; a page without an id is always written in
    full, and so are repeated rows of the smallest id, under one record name.  A
    null html is empty.
    """
    if not 0 < segment_bytes <= 8 << 20:
        raise ValueError("segment_bytes must be positive and at most 8 MB")
    html = F.coalesce("html", F.lit(""))
    digests = written(pages.select("page_id", F.sha1(html.cast("binary")).alias("digest")), "page-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    repeats = digests.join(firsts, "digest").where("page_id != refers_to")
    repeats = written(repeats.select(F.col("page_id").alias("_page"), "refers_to", "digest").distinct(), "revisits")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                for record in page_records(*row, segment_bytes, date):
                    # The text writer ends each row with a separator.  A member ends with its
                    # length in four bytes, of which the last is zero below 16 MB: that one.
                    out.append(gzip.compress(record, GZIP_LEVEL)[:-1])
                    held += len(out[-1])
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    same = (pages["page_id"] == F.col("_page")) & (F.sha1(html.cast("binary")) == F.col("digest"))
    (
        pages.join(broadcast_if_small(repeats), same, "left")
        .select(F.col("page_id").cast("long"), "url", html.cast("binary"), "refers_to")
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))  # the bytes as they are
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record in a file, gzipped or not."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_records(spark: SparkSession, path: str, segmented: bool | None = None) -> DataFrame:
    """One row per record under ``path``; ``segmented`` keeps only records that are, or aren't, segments."""

    def page(urn: str | None) -> int | None:
        found = _PAGE_URN.match(urn or "")
        return int(found[1]) if found else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "page_id", "digest", "refers_to", "origin_id", "segment", "total_length", "block"]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]

        def made(out: list[tuple]) -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for content in batch.column(0):
                out, held = [], 0
                for fields, block in parse_records(content.as_py()):
                    number = fields.get("warc-segment-number")
                    if segmented is not None and segmented != (number is not None):
                        continue
                    total = fields.get("warc-segment-total-length")
                    record_id = fields.get("warc-record-id")
                    out.append((
                        record_id, fields.get("warc-type"), page(record_id),
                        fields.get("warc-payload-digest", "").rpartition(":")[2] or None, page(fields.get("warc-refers-to")),
                        fields.get("warc-segment-origin-id", record_id), number and int(number), total and int(total), block,
                    ))
                    held += len(block)
                    if held > BATCH_BYTES:
                        yield made(out)
                        out, held = [], 0
                yield made(out)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, RECORD_SCHEMA)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_digest, intact, payload) of every archived response.

    Segments are gathered by the id of their first record and ordered by number,
    wherever they lie; whole records are decoded where they are read.  A page
    is ``intact`` when all segments are there, their lengths add up to the
    stated total, the framing is sound and the digest matches; else its payload
    is null.
    """
    whole = read_records(spark, path, segmented=False).where("record_type = 'response'")
    whole = whole.select("page_id", "digest", F.lit(None).cast("long").alias("total"), F.array("block").alias("blocks"))
    # Repeated rows share a record name, so equal segments are gathered once and their pages counted.
    parts = F.sort_array(F.collect_set(F.struct("segment", "block")))
    joined = (
        read_records(spark, path, segmented=True)
        .groupBy("origin_id")
        .agg(F.max("page_id").alias("page_id"), F.max("digest").alias("digest"),
             F.coalesce(F.max("total_length"), F.lit(-1)).alias("total"), parts.alias("parts"),
             F.count_if(F.col("segment") == 1).cast("int").alias("copies"))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1)))))
        .select("page_id", "digest", "total", F.col("parts.block").alias("blocks"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for digest, total, blocks in zip(*[c.to_pylist() for c in batch.columns[1:]]):
                block = b"".join(blocks)
                head, _, body = block.partition(b"\r\n\r\n")
                payload = unchunked(body) if re.search(rb"(?i)\ntransfer-encoding: *chunked", head) else body
                sound = payload is not None and total in (None, len(block)) and digest in (None, base32_sha1(payload))
                payloads.append(payload if sound else None)
            column = pa.array(payloads, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), column.is_valid(), column],
                ["page_id", "payload_digest", "intact", "payload"],
            )

    return whole.union(joined).mapInArrow(decode, PAGE_SCHEMA)


def read_revisits(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_digest, refers_to) of every revisit record."""
    records = read_records(spark, path, segmented=False).where("record_type = 'revisit'")
    return records.select("page_id", F.col("digest").alias("payload_digest"), "refers_to")
