"""Web archives read back, on small pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import zlib
from collections import Counter

from skein.llm import warc

SCHEMA = "page_id long, url string, html string"


def members(content: bytes):
    """Each gzip member of a file, unpacked on its own."""
    while content:
        unpack = zlib.decompressobj(wbits=31)
        yield unpack.decompress(content)
        content = unpack.unused_data


def test_every_page_comes_back_and_revisits_name_a_record(spark, tmp_path):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab<>\r\n\0é", k=n)) for n in (0, 1, 40, 900, 5000)] + [None]
    pages = [(i % 50, rng.choice(["http://a/ b", None]), rng.choice(texts)) for i in range(120)]
    pages += [pages[7]] * 3 + [(None, None, texts[4])] * 2
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), path, segment_bytes=300)

    first: dict[str, int] = {}
    for page, _, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    full = [(p, h or "") for p, _, h in pages if p is None or first[h or ""] == p]
    revisits = [(p, first[h or ""], h or "") for p, _, h in pages if p is not None and first[h or ""] != p]
    got = warc.read_pages(spark, path).collect()
    assert all(r.intact for r in got) and Counter((r.page_id, bytes(r.payload).decode()) for r in got) == Counter(full)
    found = Counter((r.page_id, r.refers_to, r.payload_digest) for r in warc.read_revisits(spark, path).collect())
    assert found == Counter((p, to, warc.base32_sha1(html.encode())) for p, to, html in revisits)

    heads = []
    for file in (tmp_path / "archive").glob("part-*"):
        content = file.read_bytes()
        records = list(members(content))
        assert b"".join(records) == gzip.decompress(content)
        for record in records:
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            [(fields, block)] = warc.parse_records(record)
            assert len(block) == int(fields["content-length"])
            heads.append(fields)
    names = {f["warc-record-id"] for f in heads if f["warc-type"] == "response"}
    assert {f["warc-refers-to"] for f in heads if f["warc-type"] == "revisit"} <= names
    assert all(f["warc-profile"] == warc.SAME_PAYLOAD for f in heads if f["warc-type"] == "revisit")


def test_broken_segments_and_empty_tables(spark, tmp_path):
    payload = hashlib.sha256(b"x").hexdigest().encode() * 20
    records = list(warc.page_records(1, None, payload, None, segment_bytes=200))
    for name, kept in {"whole": records, "no-start": records[1:], "no-end": records[:-1], "gap": records[:2] + records[3:]}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(b"".join(kept[::-1]))
        got = warc.read_pages(spark, str(tmp_path / name)).collect()
        assert [(r.intact, r.payload and bytes(r.payload)) for r in got] == [(True, payload) if name == "whole" else (False, None)]
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "empty"))
    assert warc.read_pages(spark, str(tmp_path / "empty")).count() == 0
