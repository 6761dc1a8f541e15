"""Line blocks shared with earlier documents.  The documents are random letters made for the tests."""

from __future__ import annotations

import random

from skein.llm.line_overlap import aligned_lines, line_report, long_blocks


def in_common_pairs(new: list[int], old: list[int]) -> set[int]:
    """Lines of ``new`` that stand next to a neighbour they have in ``old`` too."""
    pairs = set(zip(old, old[1:]))
    return {at + k for at in range(len(new) - 1) if (new[at], new[at + 1]) in pairs for k in (0, 1)}


def test_alignment_finds_all_common_blocks_of_different_lines():
    rng = random.Random(8)
    for _ in range(300):
        old = rng.sample(range(60), rng.randint(0, 30))
        blocks = [old[a : a + rng.randint(1, 6)] for a in sorted(rng.sample(range(31), 4))]
        rng.shuffle(blocks)
        new = []
        for block in blocks:
            new += [line for line in block if line not in new] + [100 + len(new)] * rng.randint(0, 1)
        assert set(aligned_lines(new, old, [1] * len(new), 20)) == in_common_pairs(new, old), (new, old)


def test_a_line_of_the_earlier_document_is_used_once():
    assert aligned_lines([1, 2, 1, 2, 1, 2], [1, 2, 9, 1, 2], [1] * 6, 20) == [0, 1, 2, 3]
    assert aligned_lines([5, 7, 5], [5], [30, 1, 30], 20) == [0]
    assert aligned_lines([], [1], [], 20) == aligned_lines([1], [], [1], 20) == []


def test_reports_equal_a_comparison_with_each_first_holder(spark):
    rng = random.Random(2)
    docs: list[list[str]] = []
    for i in range(60):
        lines = [f"{i} {n} " + "word " * rng.randint(1, 9) for n in range(rng.randint(1, 8))]
        for source in rng.sample(docs, min(len(docs), 2)):
            start = rng.randrange(len(source))
            lines[rng.randint(0, len(lines)) : 0] = source[start : start + rng.randint(1, 8)]
        docs.append(list(dict.fromkeys(lines)))
    expected = {}
    for i, lines in enumerate(docs):
        words = [len(line.split()) for line in lines]
        needed, shared = min(20, sum(words)), set()
        for earlier in docs[:i]:
            shared |= in_common_pairs(lines, earlier) | {at for at, line in enumerate(lines) if words[at] >= needed and line in earlier}
        expected[i] = long_blocks({at: words[at] for at in shared}, needed)
    assert sum(map(bool, expected.values())) > 10
    rows = [(i, "\n\n".join(lines), "x") for i, lines in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lines string").repartition(4)
    assert {r.doc_id: r.removed for r in line_report(frame).collect()} == expected
