"""The corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import benchmarks, licenses, line_overlap, mixing, quality, repeats, secrets, sharding, simhash, warc
from skein.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, rank int, key string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Prose of random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 7))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(5, 160)))) for i in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    rows += [(100 + i, f"{rows[i][1]}\n{passage}\n{rows[i + 1][1]}") for i in range(8)]
    rows += [(200 + i, rows[20][1]) for i in range(5)] + [(300, rows[21][1] + " x")]
    return [*rows, (400, None), (401, ""), (402, "é" * 80), (403, "=" * 300), (404, "=" * 299), (7, rows[7][1]), (None, rows[8][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The last two columns clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 1, "k") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for size, letters in [(1, 1), (2, 1), (9, 2), (60, 1), (200, 2), (500, 20)]:
        text = rng.integers(0, letters, size)
        assert suffix_array(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("options", [{}, {"contexts_per_shard": 2}], ids=["sorted", "spread"])
def test_repeated_passages_equal_brute_force(docs, empty, texts, options):
    rows = [(i if i is not None else 2**63, (t or "").encode()) for i, t in texts]
    first: dict[bytes, int] = {}
    for i, text in sorted(rows):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    expected = []
    for i, text in rows:
        gone = {at + k for at in range(len(text) - 49) if first[text[at : at + 50]] < i for k in range(50)}
        kept = bytes(c for at, c in enumerate(text) if at not in gone)
        expected.append((len(text), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs, **options).select("n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert repeats.remove_repeats(empty).count() == 0


def test_a_short_notice_in_every_document_is_no_repeat_by_itself(spark):
    """45 bytes stand in all documents; with the bytes around them, only some documents repeat others."""
    rng = random.Random(3)
    notice = "All rights reserved. Contact the legal office"
    sides = ["".join(rng.choices("abcdefgh ", k=30)) for _ in range(12)]
    rows = [(i, f"{rng.random()}{rng.choice(sides)}{notice}{rng.choice(sides)}{rng.random()}") for i in range(400)]
    rows += [(400 + i, f"{rng.random()}{notice}{rng.random()}") for i in range(400)]
    first: dict[str, int] = {}
    for i, text in rows:
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    gone = {i: len({at + k for at in range(len(t) - 49) if first[t[at : at + 50]] < i for k in range(50)}) for i, t in rows}
    assert any(gone.values()) and not all(gone.values())
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for options in ({}, {"contexts_per_shard": 20}):
        assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(frame, **options).collect()} == gone


def test_near_links_connect_all_fingerprints_within_three_bits(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for seed in list(prints)[:12]:
        for _ in range(6):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(seed)
    nodes = sorted(prints)

    def groups(links) -> set[frozenset]:
        home = {n: frozenset([n]) for n in nodes}
        for a, b in links:
            joined = home[a] | home[b]
            home.update(dict.fromkeys(joined, joined))
        return set(home.values())

    frame = spark.createDataFrame([(int(np.uint64(n).astype(np.int64)),) for n in nodes], "p long")
    for distance in (1, 2, 3):
        found = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(frame, distance).collect()]
        assert all((a ^ b).bit_count() <= distance for a, b in found)
        assert groups(found) == groups((a, b) for a in nodes for b in nodes if (a ^ b).bit_count() <= distance)


def test_near_duplicates_keep_the_smallest_id(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert {r.component_id for r in rows if r.doc_id in (20, 200, 204)} == {20}
    assert {r.fingerprint for r in rows if r.doc_id in (400, 401)} == {"0" * 16}
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert 20 in kept and not kept & {200, 201, 204}
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_counts_and_verdicts(spark, docs, empty):
    odd = "one two three one two three # |\nsame\nsame\n"
    row = quality.judge(spark.createDataFrame([(1, odd, "en", "s", 1, "k")], SCHEMA)).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 32, 2, 1, 6)
    assert row.base_failed and not row.kept
    assert quality.judge(docs).count() == docs.count() and quality.judge(empty).count() == 0


def test_documents_without_a_common_language_are_judged_by_the_nearest(spark):
    rng = random.Random(3)

    def prose(language: str) -> str:
        common = {"en": ["the", "of", "and", "to"], "de": ["der", "die", "und", "das"], "fi": ["ja", "on", "ei", "se"]}[language]
        return " ".join(rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices("aeinrst", k=5)) for _ in range(120))

    rows = [(i, prose(lang), lang) for i in range(2400) for lang in [("en", "de")[i % 2]]]
    rows += [(9000, prose("de"), None), (9001, prose("fi"), "fi"), (9002, prose("fi").upper(), "fi")]
    rows += [(i, prose("en").upper(), None) for i in range(9003, 9020)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id >= 9000").collect()
    assert {r.doc_id: r.kept for r in judged} == {i: i < 9002 for i in range(9000, 9020)}
    assert all(r.class_distance is not None and r.word_distance is not None for r in judged)


def test_mixing_repeats_scarce_sources_and_drops_nothing(spark, empty):
    rows = [(i, "a b c d", "en", "big" if i % 10 else None, 1, "k") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    used = {r.source: r["count"] for r in mixing.mix(docs, max_repeats=2.0).groupBy("source").count().collect()}
    assert used["big"] == 360 and 78 <= used[None] <= 82
    assert mixing.mix(empty).count() == 0


def test_shards_are_even_and_slots_gapless(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = [sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes)
    assert sharding.shard_documents(empty, 4).count() == 0


def test_archives_round_trip_with_segments_and_revisits(spark, tmp_path):
    pages = [(1, "http://a/", "x" * 700), (2, None, "WARC/1.1\r\n\r\n0\r\n"), (3, "u", "x" * 700), (4, "u", None), (5, "u", ""), (None, "u", "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "w"), segment_bytes=64)
    got = {r.page_id: bytes(r.payload).decode() for r in warc.read_pages(spark, str(tmp_path / "w")).collect() if r.intact}
    assert got == {1: "x" * 700, 2: pages[1][2], 4: "", None: "é"}
    assert {(r.page_id, r.refers_to) for r in warc.read_revisits(spark, str(tmp_path / "w")).collect()} == {(3, 1), (5, 4)}
    assert warc.unchunked(b"5\r\nabc") is None


def test_benchmark_matches_cover_windows_and_short_items(spark, docs, empty):
    long_item, short = " ".join(f"w{i}" for i in range(14)), "Tiny Item"
    bench = spark.createDataFrame([(1, long_item), (2, short), (3, None), (4, "zz")], "item_id long, text string")
    rows = [(1, f"x {long_item.upper()} y"), (2, "a tiny, ITEM b"), (3, " ".join(long_item.split()[:9])), (4, None), (5, "zz tiny")]
    report = benchmarks.contamination_report(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in report.collect()} == {
        1: (16, 14, 1), 2: (4, 2, 1), 3: (9, 0, 0), 4: (0, 0, 0), 5: (2, 1, 1)}
    assert benchmarks.remove_contaminated(empty, bench).count() == 0
    assert benchmarks.remove_contaminated(docs, bench.where("false")).count() == docs.count()


def test_line_blocks_go_from_the_later_document(spark, empty):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\ny\na"), (3, "d\n\nq"), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.removed for r in line_overlap.line_report(frame, min_words=2).collect()}
    assert found == {1: [], 2: [1, 2], 3: [], 4: []}
    assert line_overlap.remove_lines(rows[1][1], [1, 2]) == "x\ny\na"
    assert line_overlap.line_report(empty).count() == 0


def test_copies_go_whole_although_their_lines_come_from_several_documents(spark):
    long_line = " ".join(f"w{i}" for i in range(25))
    copied = f"own words\nmenu\nhome\n{long_line}\nmore own words\nbye"
    rows = [(1, "menu\nhome\nnews"), (2, f"other\n{long_line}\nend"), (3, copied), (4, copied), (5, "menu\nhome\nfresh"),
            (6, "short"), (7, "short"), (8, "bye\nshort"), (9, "p\nq"), (10, "p\nq")]
    report = line_overlap.line_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.removed for r in report.collect() if r.removed} == {3: [1, 2, 3], 4: [0, 1, 2, 3, 4, 5], 7: [0], 10: [0, 1]}


def test_copies_go_whole_although_their_blocks_first_stood_in_another_order(spark):
    x, y = ("\n".join(f"line {i} of block {name}" for i in range(40)) for name in "xy")
    rows = [(1, f"{x}\n{y}"), *[(i, f"{y}\n{x}") for i in (2, 3, 4)], (5, f"{y}\nown line\n{x}")]
    report = line_overlap.line_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.n_lines - r.n_removed for r in report.collect()} == {1: 80, 2: 0, 3: 0, 4: 0, 5: 1}


def test_secrets_are_found_once_per_content(spark, tmp_path):
    # Made-up credentials.
    text = "é token=token: abcdefgh password = 'abc12345' " + "AKIA" + "Z" * 16 + " " + "0a" * 16
    files = spark.createDataFrame([("a", text), ("b", text), ("c", None)], "path string, text string")
    ledger = str(tmp_path / "ledger")
    for _ in range(2):  # the second run finds everything in the ledger
        rows = secrets.scan_versions(files, ledger).withColumn("spans", secrets.spans_text(F.col("findings"))).collect()
        spans = {r.path: r.spans for r in rows}
        start = text.index("password")
        assert spans["a"] == spans["b"] == f"assign:{start}:{start + 20},access:{start + 22}:{start + 42},hex:{start + 43}:{start + 75}"
        assert spans["c"] == ""
        assert spark.read.parquet(ledger).count() == 2


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    rows = [("p/LICENSE", "Released under the MIT License."), ("p/a/x.py", "code"), ("p/q/COPYING", "Licensed under CC BY 4.0."),
            ("p/q/r/y.py", None), ("z.py", ""), ("p/q/own.py", "# Licensed under the Apache License, Version 2.0.\nx")]
    got = {r.path: (r.licence, r.origin) for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "p/LICENSE": ("MIT", "p/LICENSE"), "p/a/x.py": ("MIT", "p/LICENSE"), "p/q/COPYING": ("CC-BY-4.0", "p/q/COPYING"),
        "p/q/r/y.py": ("CC-BY-4.0", "p/q/COPYING"), "z.py": (None, None), "p/q/own.py": ("Apache-2.0", "p/q/own.py")}


def test_whole_licence_files_headers_and_identifiers_are_recognised(spark):
    known = dict(licenses.known_texts()[::-1])
    # The holders are made up for the test.
    mit = "The MIT License (MIT)\n\nCopyright (c) 2019 Jorun Quist\n" + known["MIT"].split("MIT License", 1)[1]
    header = dict(licenses.NOTICES)["LGPL-3.0"]
    rows = [(f"{name}/LICENSE", known[name]) for name in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-NC-4.0")]
    rows += [("m/COPYING.txt", mit), ("m/src/x.c", "int x;"), ("h.c", f"/* Copyright (C) 2019 Jorun Quist\n\n{header} */\nint x;"),
             ("s.py", "# SPDX-License-Identifier: MIT\nx = 1"), ("t.c", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */"),
             ("u.md", "MIT License"), ("v.md", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"), ("w.md", "BSD 3-Clause License"),
             ("LICENSE-fish", "We asked for a licence to sell fish, and the answer was no.")]
    got = {r.path: r.licence for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: path.split("/")[0] for path, _ in rows[:6]} | {
        "m/COPYING.txt": "MIT", "m/src/x.c": "MIT", "h.c": "LGPL-3.0", "s.py": "MIT", "t.c": "(GPL-2.0-only OR MIT)",
        "u.md": "MIT", "v.md": "GPL-3.0", "w.md": "BSD-3-Clause", "LICENSE-fish": None}
