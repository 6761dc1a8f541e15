"""Removing blocks of lines that a document shares with earlier ones.

Single lines are common, but two in a row, or a long one, are rare: documents meet
through such units, each looked up in the first document that has it, so even a
unit found everywhere gives each document one partner.  Every pair is aligned by
patience diff: units that stand once in both documents are chained in the order
of both, and each grows to the whole block around it.  What is left over is aligned
again until nothing is, so moved blocks are found and copies go whole.  Aligned
blocks of some length go from the later document; a few common words, such as a
menu or a greeting, stay.  Only hashes and positions are shuffled, never texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import written

# A block needs this many words, or all words of a shorter document.
MIN_BLOCK_WORDS = 20
_LINES = "doc_id long, text_key long, lines array<long>, words array<int>, needed int, units array<long>"


def _rare_units(lines: list[int], words: list[int], needed: int, free: set[int]) -> dict[tuple[int, ...], list[int]]:
    """Places of each unit of free lines: two lines in a row, or one of ``needed`` words."""
    units: dict[tuple[int, ...], list[int]] = {}
    for at in sorted(free):
        if at + 1 in free:
            units.setdefault((lines[at], lines[at + 1]), []).append(at)
        if words[at] >= needed:
            units.setdefault((lines[at],), []).append(at)
    return units


def _chain(new: dict[tuple, list[int]], old: dict[tuple, list[int]]) -> list[tuple[int, int]]:
    """The longest chain of units, once in ``new`` and in ``old``, that rises in both.

    Where no common unit stands only once, the first ones of each kind are taken.
    """
    common = [(places, old[unit]) for unit, places in new.items() if unit in old]
    once = [(i[0], j[0]) for i, j in common if len(i) == len(j) == 1]
    ends: list[int] = []  # the lowest end in ``old`` of a chain of each length
    tops: list[tuple] = []
    for i, j in sorted(once or [(i[0], j[0]) for i, j in common]):
        length = bisect_left(ends, j)
        ends[length : length + 1] = [j]
        tops[length : length + 1] = [(i, j, tops[length - 1] if length else None)]
    chain, top = [], tops[-1] if tops else None
    while top:
        i, j, top = top
        chain.append((i, j))
    return chain[::-1]


def aligned_lines(new: list[int], old: list[int], words: list[int], needed: int) -> list[int]:
    """Positions of the lines of ``new`` in blocks that ``old`` has too, each of its lines used once.

    ``words`` counts the words of the lines of ``new``; a line of ``needed`` words is a block of its own.
    """
    counts = dict(zip(new, words))
    free = set(range(len(new))), set(range(len(old)))
    old_words = [counts.get(line, 0) for line in old]
    while chain := _chain(_rare_units(new, words, needed, free[0]), _rare_units(old, old_words, needed, free[1])):
        for i, j in chain:
            while i - 1 in free[0] and j - 1 in free[1] and new[i - 1] == old[j - 1]:
                i, j = i - 1, j - 1
            while i in free[0] and j in free[1] and new[i] == old[j]:
                free[0].discard(i)
                free[1].discard(j)
                i, j = i + 1, j + 1
    return sorted(set(range(len(new))) - free[0])


def long_blocks(lines: dict[int, int], needed: int) -> list[int]:
    """Positions of the lines in blocks of neighbouring ``lines`` with at least ``needed`` words."""
    out: list[int] = []
    block: list[int] = []
    for at in sorted(lines):
        if block and at != block[-1] + 1:
            out += block if sum(map(lines.get, block)) >= needed else []
            block = []
        block.append(at)
    return out + (block if sum(map(lines.get, block)) >= needed else [])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _hashed_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Hashes and word counts of each document's non-blank lines, and hashes of its units."""
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, mark, text in zip(*[c.to_pylist() for c in batch.columns]):
                kept = [line for line in text.split(b"\n") if line.strip()]
                words = [len(line.split()) for line in kept]
                needed = min(min_words, sum(words))
                lines = [xxhash.xxh64_intdigest(line) - (1 << 63) for line in kept]
                units = _rare_units(lines, words, needed, set(range(len(lines))))
                keys = {xxhash.xxh64_intdigest(repr(unit)) - (1 << 63) for unit in units}
                rows.append((doc_id, mark, lines, words, needed, list(keys)))
            names = [column.split()[0] for column in _LINES.split(", ")]
            yield _batch(rows, names, [pa.int64(), pa.int64(), longs, ints, pa.int32(), longs])

    texts = docs.where("doc_id is not null and text is not null")
    return texts.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(split, _LINES)


def shared_blocks(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """(doc_id, text_key, removed): the non-blank lines each document repeats, by position."""
    lines = written(_hashed_lines(docs, min_words), "hashed-lines")
    units = lines.select("doc_id", "text_key", F.explode("units").alias("unit"))
    firsts = (
        units.groupBy("unit")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("last_id > first_id")
        .select("unit", "first_id")
    )
    pairs = written(
        units.join(firsts, "unit").where("doc_id > first_id").select("doc_id", "text_key", "first_id").distinct(), "line-partners"
    )
    earlier = lines.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("old"))
    compared = pairs.join(earlier, "first_id").join(lines.drop("units"), ["doc_id", "text_key"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, mark, new, old, words, needed in zip(*[c.to_pylist() for c in batch.columns]):
                shared = aligned_lines(new, old, words, needed)
                rows.append((doc_id, mark, needed, shared, [words[at] for at in shared]))
            names, ints = ["doc_id", "text_key", "needed", "at", "words"], pa.list_(pa.int32())
            yield _batch(rows, names, [pa.int64(), pa.int64(), pa.int32(), ints, ints])

    aligned = compared.select("doc_id", "text_key", "lines", "old", "words", "needed").mapInArrow(
        align, "doc_id long, text_key long, needed int, at array<int>, words array<int>"
    )
    shared = aligned.groupBy("doc_id", "text_key", "needed").agg(
        F.flatten(F.collect_list("at")).alias("at"), F.flatten(F.collect_list("words")).alias("words")
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [long_blocks(dict(zip(at, words)), needed) for needed, at, words in zip(*[c.to_pylist() for c in batch.columns[2:]])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(removed, pa.list_(pa.int32()))], ["doc_id", "text_key", "removed"]
            )

    return shared.mapInArrow(choose, "doc_id long, text_key long, removed array<int>").where(F.size("removed") > 0)


def line_report(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """(doc_id, n_lines, n_removed, removed) per document.

    Null ids are never compared and null texts have no lines; rows that share an
    id are no copies of each other.  ``remove_lines`` applies ``removed``.
    """
    blocks = shared_blocks(docs, min_words).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "removed")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(lines).cast("long").alias("n_lines"))
    return counted.join(blocks, (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id",
        "n_lines",
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )


def remove_lines(text: str, removed: list[int]) -> str:
    """``text`` without the non-blank lines at the positions ``removed``."""
    gone, at, kept = set(removed), 0, []
    for line in text.split("\n"):
        if line.strip(" \t\n\r\x0b\x0c"):
            at += 1
            if at - 1 in gone:
                continue
        kept.append(line)
    return "\n".join(kept)
