"""Word, symbol, line and repeat counts against a plain Python version, on texts made up for the test."""

from __future__ import annotations

import random
import re

from skein.llm import quality


def counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_brute_force(spark):
    rng = random.Random(6)
    pieces = ["the", "of", "A", "é", "\U0001f600", "#", "x|y", "<b>", "a\u00a0b", "\u2003", "7,", "."]
    breaks = [" ", "  ", "\n", "\t", "\n\n", "\r\n", "\x0b", " \n "]
    texts: list[str | None] = [None, "", " ", "\n\n", "a", "a a a a", "a b c a b c"]
    texts += ["".join(rng.choice(pieces[:k]) + rng.choice(breaks) for _ in range(rng.randint(1, 120))) for k in (2, 5, 12) for _ in range(40)]
    texts.append(" ".join(f"w{i % 700}" for i in range(1500)))
    frame = spark.createDataFrame([(i, t, rng.choice(["en", None])) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = quality.judge(frame).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: counts(t) for i, t in enumerate(texts)}
