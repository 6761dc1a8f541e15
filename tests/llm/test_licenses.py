"""Licences of files, on notices and folders made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from skein.llm import licenses

TEMPLATES = [("A", "this text is under licence alpha of the guild"), ("B", "licence beta: share and share alike, keep this notice"),
             ("B", "under licence beta"), ("C", "licence gamma gamma gamma")]


def closest(text: str) -> str | None:
    """The template nearest to a text by plain TF-IDF cosine, ties by name."""

    def terms(t: str) -> Counter:
        return Counter(re.findall(r"[a-z0-9]+", t.lower()))

    known = [(name, terms(t)) for name, t in TEMPLATES]
    found = Counter(term for _, t in known for term in t)

    def vector(counts: Counter) -> dict[str, float]:
        return {t: (1 + math.log(n)) * math.log(1 + len(known) / found.get(t, 1)) for t, n in counts.items()}

    mine = vector(terms(text))
    scores = []
    for name, counts in known:
        other = vector(counts)
        product = sum(w * other.get(t, 0) for t, w in mine.items())
        scores.append((-round(product / math.hypot(*mine.values()) / math.hypot(*other.values()), 9), name))
    return min(scores)[1] if -min(scores)[0] >= licenses.MIN_COSINE else None


def test_notices_and_inheritance_equal_brute_force(spark):
    rng = random.Random(8)
    folders = ["", "p/", "p/a/", "p/a/b/", "q/", "q/a/"]
    files: dict[str, str | None] = {f"{f}LICENSE": rng.choice(TEMPLATES)[1] for f in ("p/", "p/a/b/", "q/a/")}
    for i in range(150):
        words = rng.choice(TEMPLATES)[1].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(["fish", "under", "the", "licence"])
        files[f"{rng.choice(folders)}f{i}.txt"] = rng.choice([" ".join(words), "code", "", None])

    def own(text: str | None) -> str | None:
        return closest(text) if text and "licence" in text.lower() else None

    def expected(path: str) -> tuple:
        if own(files[path]):
            return own(files[path]), path
        folder = path.rpartition("/")[0]
        while folder:
            if f"{folder}/LICENSE" in files:
                return own(files[f"{folder}/LICENSE"]), f"{folder}/LICENSE"
            folder = folder.rpartition("/")[0]
        return None, None

    rows = spark.createDataFrame([*files.items(), *list(files.items())[:5], (None, "licence beta")], "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in licenses.file_licences(rows, TEMPLATES).collect()}
    assert got == {path: expected(path) for path in files}
    assert licenses.file_licences(rows.where("false"), TEMPLATES).count() == 0
