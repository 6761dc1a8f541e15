"""Benchmark passages against a search through all places.  Texts are random words made for the tests."""

from __future__ import annotations

import random
import re

from skein.llm.benchmarks import contamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 4


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def longest_matches(doc: list[str], item: list[str]) -> set[tuple[int, int]]:
    """(start, words) of all common runs that no other one holds."""
    least = min(WINDOW, len(item)) or len(doc) + 1
    runs = set()
    for i in range(len(doc)):
        for j in range(len(item)):
            n = 0
            while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                n += 1
            if n >= least:
                runs.add((i, n))
    return {(i, n) for i, n in runs if not any((a, m) != (i, n) and a <= i and i + n <= a + m for a, m in runs)}


def test_passages_equal_a_search_through_all_places(spark):
    rng = random.Random(5)
    letters = ["Ab", "c", "d3", "é", "f"]
    items = [" ".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(12)] + [None, "c-c", "?!"]
    docs = [", ".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(40)] + [None, ""]
    a, b = " ".join(f"a{i}" for i in range(10)), " ".join(f"b{i}" for i in range(10))
    items.append(f"{a} between {b}")
    docs.append(f"{b} {a}")
    bench = spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(items)], "item_id string, text string")
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, n_words int").repartition(3)
    for row in contamination_report(table, bench, WINDOW).collect():
        doc, found = words(docs[row["doc_id"]]), {}
        for m in row["matches"]:
            item = words(items[int(m["item_id"][1:])])
            assert doc[m["start"] : m["start"] + m["words"]] == item[m["item_start"] : m["item_start"] + m["words"]]
            found.setdefault(m["item_id"], set()).add((m["start"], m["words"]))
        expected = {f"q{i}": runs for i, item in enumerate(items) if (runs := longest_matches(doc, words(item)))}
        assert found == expected
        hit = {at + k for runs in expected.values() for at, n in runs for k in range(n)}
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(doc), len(hit), len(expected))
        if row["doc_id"] == len(docs) - 1:
            assert found == {f"q{len(items) - 1}": {(0, 10), (10, 10)}}
