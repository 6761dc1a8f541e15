"""Removing passages that already stand in an earlier document, byte for byte.

A byte goes when it lies in a string of MATCH bytes that also starts in a
document with a smaller id.  Sorting all suffixes of a corpus is out of reach,
so the work is cut down without losing a match:

1. Every window of MATCH bytes picks the smallest hash of its GRAM-byte strings
   as its anchor, so equal windows share an anchor.  Anchors are shuffled with a
   hash of their context, the text of all windows that contain them.
2. Where documents share an anchor and its context, all but the earliest repeat
   the context.  Contexts that differ, as at the ends of a passage, can still
   share a window if the bytes on one side of the anchor agree; only then is
   their text sent on.
3. Those contexts form shards.  Each shard gets a suffix array by induced
   sorting, in which equal windows are neighbours and name their earliest document.
   An anchor with more contexts than a shard holds, such as a short notice in very
   many documents, is spread by hashes of its windows instead.

Copies inside one task are settled before the shuffle, so a passage that a
large share of all documents repeats sends one anchor per task, not one per copy.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import map_buckets, written
from skein.llm.suffix_array import repeats_previous, suffix_array

MATCH = 50
GRAM = 25
# Texts are hashed in pieces that fit a processor's cache and settled in larger slices.
HASHED_BYTES, SLICE_BYTES = 128 << 10, 2 << 20
ANCHORS_PER_BUCKET = 1 << 19
CONTEXT_BYTES_PER_SHARD = 1 << 20
BROADCAST_BYTES = 32 << 20

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
# A window reaches at least this far beyond its anchor on one side.
SIDE = (MATCH - GRAM) // 2
# An anchor: who (document rank and text hash), where, and hashes of the anchor, its sides and its context.
_ANCHOR = np.dtype([("rank", "<i8"), ("key", "<i8"), ("at", "<u4"), ("gram", "<u4"), ("left", "<u2"), ("right", "<u2"), ("context", "<u8")])
_SPAN = np.dtype([("rank", "<i8"), ("key", "<i8"), ("start", "<u4"), ("end", "<u4")])
# An anchor whose context must be compared, and whether it is so frequent that its windows are spread.
_PLACE = np.dtype([("rank", "<i8"), ("key", "<i8"), ("at", "<u4"), ("frequent", "?")])
_CHECK = np.dtype([("at", "<u4"), ("frequent", "?")])
_WINDOW = np.dtype([("rank", "<i8"), ("key", "<i8"), ("start", "<u4"), ("window", "<u8")])
_MARKS = "rank long, key long, spans binary, checks binary"
_PACKED_MARKS = "home int, spans binary, checks binary"
# Texts are gathered again in as many groups as give each about this much text.
TEXT_BYTES_PER_HOME = 32 << 20


class _Hasher:
    """Polynomial hashes of any stretches of a buffer."""

    size = 0

    def load(self, raw: np.ndarray) -> None:
        if len(raw) > self.size:
            self.size = max(len(raw), 2 * HASHED_BYTES)
            powers = np.ones((2, self.size), np.uint64)
            powers[0, 1:], powers[1, 1:] = _BASE, _INVERSE
            self.up, self.down = np.multiply.accumulate(powers, axis=1)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * self.up[: len(raw)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(_BASE)
        return found ^ (found >> np.uint64(29))


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that are the first smallest of some ``width`` consecutive hashes (by their upper halves)."""
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        best = np.minimum(best[step:], best[:-step])
        covered += step
    at = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)  # never falls from window to window
    return at[np.r_[True, at[1:] != at[:-1]]]


def _spread(hashes: np.ndarray) -> np.ndarray:
    """32 even bits per anchor: anchors are the smallest hashes around, so their own bits are not even."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def _text_anchors(texts: list[bytes], ranks: np.ndarray, keys: np.ndarray, hasher: _Hasher) -> np.ndarray:
    """Anchors of some texts, each at least MATCH bytes long."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    hasher.load(raw)
    grams = hasher(np.arange(len(raw) - GRAM + 1), np.arange(GRAM, len(raw) + 1))
    bounds = np.cumsum([0, *map(len, texts)])
    found = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        at = _anchors(grams[a : b - GRAM + 1], MATCH - GRAM + 1) + a
        part = np.empty(len(at), _ANCHOR)
        part["rank"], part["key"], part["at"] = ranks[i], keys[i], at - a
        part["gram"] = _spread(grams[at])
        part["left"] = hasher(np.maximum(at - SIDE, a), at) >> np.uint64(48)
        part["right"] = hasher(at + GRAM, np.minimum(at + GRAM + SIDE, b)) >> np.uint64(48)
        part["context"] = hasher(np.maximum(at + GRAM - MATCH, a), np.minimum(at + MATCH, b))
        found.append(part)
    return np.concatenate(found)


def _context_spans(anchors: np.ndarray) -> np.ndarray:
    """The contexts of anchors as spans; ends may pass the end of the text."""
    spans = np.empty(len(anchors), _SPAN)
    spans["rank"], spans["key"] = anchors["rank"], anchors["key"]
    at = anchors["at"].astype(np.int64)
    spans["start"], spans["end"] = np.maximum(at + GRAM - MATCH, 0), at + MATCH
    return spans


def _merged(spans: np.ndarray) -> np.ndarray:
    """Touching and overlapping spans of the same text joined, in order."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["key"], spans["rank"]))]
    same = (spans["rank"][1:] == spans["rank"][:-1]) & (spans["key"][1:] == spans["key"][:-1])
    owner = np.cumsum(np.r_[0, ~same]).astype(np.int64) << 33
    reach = np.maximum.accumulate(owner + spans["end"])
    first = np.flatnonzero(np.r_[True, (owner + spans["start"])[1:] > reach[:-1]])
    out = spans[first]
    out["end"] = (reach - owner)[np.r_[first[1:], len(spans)] - 1]
    return out


def _repeats(rows: np.ndarray, name: str) -> np.ndarray:
    """Whether an earlier document has a row with the same value of ``name``."""
    order = np.argsort(rows[name])
    values, ranks = rows[name][order], rows["rank"][order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(order)])
    later = np.zeros(len(order), bool)
    if len(first):
        earliest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(order)]))
        later[order] = ranks > earliest
    return later


def _settle(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(anchors of the earliest document of each context, spans that repeat one)."""
    later = _repeats(anchors, "context")
    return anchors[~later], _merged(_context_spans(anchors[later]))


def _settle_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows of their earliest document, spans that repeat one)."""
    later = _repeats(windows, "window")
    spans = np.empty(later.sum(), _SPAN)
    for name in ("rank", "key", "start"):
        spans[name] = windows[name][later]
    spans["end"] = spans["start"] + MATCH
    return windows[~later], _merged(spans)


def _is_frequent(anchors: np.ndarray, most: int) -> np.ndarray:
    _, kind, counts = np.unique(anchors["gram"], return_inverse=True, return_counts=True)
    return counts[kind] > most


def _shares_side(anchors: np.ndarray, side: str) -> np.ndarray:
    """Whether another document has the same anchor and bytes on one side, in another context."""
    name = (anchors["gram"].astype(np.uint64) << np.uint64(16)) | anchors[side]
    order = np.argsort(name, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(name[order]) > 0][: len(order)])
    if not len(first):
        return np.zeros(0, bool)
    sizes = np.diff(np.r_[first, len(order)])
    mixed = np.ones(len(first), bool)
    for field in ("context", "rank"):
        values = anchors[field][order]
        mixed &= np.minimum.reduceat(values, first) != np.maximum.reduceat(values, first)
    out = np.empty(len(order), bool)
    out[order] = np.repeat(mixed, sizes)
    return out


def _pack(rows: np.ndarray) -> bytes:
    """Column by column and compressed: most columns repeat from row to row."""
    columns = b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in rows.dtype.names)
    return len(rows).to_bytes(8, "little") + pa.compress(columns, codec="zstd", asbytes=True)


def _unpack(data: bytes, dtype: np.dtype) -> np.ndarray:
    rows = np.empty(int.from_bytes(data[:8], "little"), dtype)
    columns = pa.decompress(data[8:], len(rows) * dtype.itemsize, codec="zstd", asbytes=True)
    at = 0
    for name in dtype.names:
        kind = dtype[name]
        rows[name] = np.frombuffer(columns, kind, len(rows), at)
        at += len(rows) * kind.itemsize
    return rows


def _gather(blobs: list[bytes | None], dtype: np.dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *[_unpack(b, dtype) for b in blobs if b]])


def _slices(sizes: list[int], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of at most ``most`` bytes, or of one larger text."""
    at = 0
    while at < len(sizes):
        end, held = at, 0
        while end < len(sizes) and (end == at or held + sizes[end] <= most):
            held += sizes[end]
            end += 1
        yield at, end
        at = end


def _texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").view(pa.binary()).to_pylist()


def _marks(rows: np.ndarray, spans: np.ndarray) -> pa.Table:
    """One row per text: its repeated spans and the anchors whose context must be compared."""
    spans = _merged(spans)
    rows = rows[np.lexsort((rows["at"], rows["key"], rows["rank"]))]
    rank, key = (np.concatenate([spans[c], rows[c]]) for c in ("rank", "key"))
    order = np.lexsort((key, rank))
    new = np.r_[True, (rank[order][1:] != rank[order][:-1]) | (key[order][1:] != key[order][:-1])][: len(order)]
    first = order[np.flatnonzero(new)]
    text = np.empty(len(order), np.int64)
    text[order] = np.cumsum(new) - 1
    pairs = np.stack([spans["start"], spans["end"]], axis=1).astype("<u4")
    places = np.empty(len(rows), _CHECK)
    places["at"], places["frequent"] = rows["at"], rows["frequent"]

    def cut(values: np.ndarray, owner: np.ndarray) -> pa.Array:
        ends = np.searchsorted(owner, np.arange(len(first) + 1))
        return pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return pa.table({
        "rank": pa.array(rank[first], pa.int64()), "key": pa.array(key[first], pa.int64()),
        "spans": cut(pairs, text[: len(spans)]), "checks": cut(places, text[len(spans) :]),
    })


def _packed_marks(places: np.ndarray, spans: np.ndarray, homes: int) -> pa.Table:
    """Spans and places of anchors packed by the group their text belongs to."""
    packed = []
    for part in (spans, places):
        home = _spread(part["key"].view(np.uint64)) * np.uint64(homes) >> np.uint64(32)
        order = np.argsort(home, kind="stable")
        ends = np.searchsorted(home[order], np.arange(homes + 1))
        packed.append([_pack(part[order[a:b]]) if b > a else None for a, b in zip(ends[:-1], ends[1:])])
    used = [i for i in range(homes) if packed[0][i] or packed[1][i]]
    columns = [pa.array([p[i] for i in used], pa.binary()) for p in packed]
    return pa.table([pa.array(used, pa.int32()), *columns], ["home", "spans", "checks"])


def _shared_anchors(texts: DataFrame, size: int, homes: int, most: int) -> DataFrame:
    """Packed marks of all texts that share an anchor with another."""
    buckets = max(1, math.ceil(2 * size / (MATCH - GRAM + 2) / ANCHORS_PER_BUCKET))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for batch in batches:
            whole = _texts_of(batch)
            ranks, keys = (batch.column(c).to_numpy() for c in ("rank", "key"))
            sizes = list(map(len, whole))
            for a, b in _slices(sizes):
                pieces = [(a + c, a + d) for c, d in _slices(sizes[a:b], HASHED_BYTES)]
                found = [_text_anchors(whole[c:d], ranks[c:d], keys[c:d], hasher) for c, d in pieces]
                rows, spans = _settle(np.concatenate(found))
                home = (rows["gram"].astype(np.uint64) * np.uint64(buckets)) >> np.uint64(32)
                order = np.argsort(home, kind="stable")
                home, rows = home[order], rows[order]
                cuts = np.flatnonzero(home[1:] != home[:-1]) + 1
                parts = np.split(rows, cuts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(home[np.r_[0, cuts]].astype(np.int64)),
                        pa.array([_pack(p) for p in parts], pa.binary()),
                        pa.array([_pack(spans), *[None] * (len(parts) - 1)], pa.binary()),
                    ],
                    ["bucket", "anchors", "spans"],
                )

    def compare(table: pa.Table) -> pa.Table:
        rows, spans = _settle(_gather(table["anchors"].to_pylist(), _ANCHOR))
        differ = _shares_side(rows, "left") | _shares_side(rows, "right")
        places = np.empty(differ.sum(), _PLACE)
        for name in ("rank", "key", "at"):
            places[name] = rows[name][differ]
        places["frequent"] = _is_frequent(rows[differ], most)
        return _packed_marks(places, np.concatenate([spans, _gather(table["spans"].to_pylist(), _SPAN)]), homes)

    blobs = texts.mapInArrow(scatter, "bucket long, anchors binary, spans binary")
    return map_buckets(blobs, buckets, compare, _PACKED_MARKS)


def _with_marks(texts: DataFrame, marks: DataFrame, column: str, how: str) -> DataFrame:
    """Texts joined with their marks, which are broadcast if their bytes allow it."""
    marks = marks.select(F.col("rank").alias("_rank"), F.col("key").alias("_key"), column)
    size = marks.agg(F.coalesce(F.sum(F.octet_length(column) + 16), F.lit(0))).first()[0]
    marks = F.broadcast(marks) if size <= BROADCAST_BYTES else marks
    return texts.join(marks, (F.col("rank") == F.col("_rank")) & (F.col("key") == F.col("_key")), how).drop("_rank", "_key")


def _sorted_repeats(text: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Windows of contexts, which lie one after the other in ``text``, that an earlier document has too."""
    sizes = (spans["end"] - spans["start"]).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(spans)), sizes)
    order = suffix_array(text, MATCH)
    order = order[order + MATCH <= (begins + sizes)[owner[order]]]  # windows inside one context
    run = np.cumsum(~repeats_previous(text, order, MATCH)) - 1
    ranks = spans["rank"][owner[order]]
    earliest = np.minimum.reduceat(ranks, np.flatnonzero(np.r_[True, run[1:] != run[:-1]]))
    window = order[ranks > earliest[run]]
    found = spans[owner[window]]
    found["start"] += (window - begins[owner[window]]).astype(np.uint32)
    found["end"] = found["start"] + MATCH
    return found


def _compared_contexts(texts: DataFrame, marks: DataFrame, homes: int) -> DataFrame:
    """Spans found by suffix arrays over the contexts that differ around shared anchors."""
    n_checks = marks.agg(F.coalesce(F.sum(F.octet_length("checks")), F.lit(0))).first()[0] // _CHECK.itemsize
    shards = max(1, math.ceil(n_checks * (2 * MATCH - GRAM) / CONTEXT_BYTES_PER_SHARD))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher()
        for batch in batches:
            whole = _texts_of(batch)
            checks = batch.column("checks").to_pylist()
            for a, b in _slices(list(map(len, whole))):
                data = b"".join(whole[a:b])
                hasher.load(np.frombuffer(data, np.uint8))
                begins = np.cumsum([0, *map(len, whole[a:b])])
                places = [np.frombuffer(c, _CHECK) for c in checks[a:b]]
                doc = np.repeat(np.arange(a, b), [len(p) for p in places])
                places = np.concatenate(places)
                at = places["at"].astype(np.int64) + begins[doc - a]
                owners = [batch.column(c).to_numpy()[doc] for c in ("rank", "key")]
                usual, frequent = np.flatnonzero(~places["frequent"]), np.flatnonzero(places["frequent"])
                if len(usual):
                    home = _spread(hasher(at[usual], at[usual] + GRAM)) * np.uint64(shards) >> np.uint64(32)
                    start = np.maximum(at + GRAM - MATCH, begins[doc - a])[usual]
                    end = np.minimum(at + MATCH, begins[doc - a + 1])[usual]
                    spans = np.empty(len(usual), _SPAN)
                    spans["rank"], spans["key"] = (o[usual] for o in owners)
                    spans["start"], spans["end"] = start - begins[doc - a][usual], end - begins[doc - a][usual]
                    parts = by_home(home)
                    yield packed(
                        home, parts, spans=[_pack(spans[p]) for p in parts],
                        contexts=[b"".join([data[i:j] for i, j in zip(start[p].tolist(), end[p].tolist())]) for p in parts],
                    )
                if len(frequent):
                    start = (at[frequent, None] + np.arange(GRAM - MATCH, 1)).ravel()
                    owner = np.repeat(frequent, MATCH - GRAM + 1)
                    inside = (start >= begins[doc - a][owner]) & (start + MATCH <= begins[doc - a + 1][owner])
                    start, owner = start[inside], owner[inside]
                    windows = np.empty(len(start), _WINDOW)
                    windows["rank"], windows["key"] = (o[owner] for o in owners)
                    windows["start"], windows["window"] = start - begins[doc - a][owner], hasher(start, start + MATCH)
                    windows, found = _settle_windows(windows)
                    home = _spread(windows["window"]) * np.uint64(shards) >> np.uint64(32)
                    parts = by_home(home)
                    yield packed(
                        home, parts, windows=[_pack(windows[p]) for p in parts], found=[_pack(found), *[None] * (len(parts) - 1)]
                    )

    def by_home(home: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(home, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(order) else []

    def packed(home: np.ndarray, parts: list[np.ndarray], **columns: list[bytes | None]) -> pa.RecordBatch:
        names = ["spans", "contexts", "windows", "found"]
        arrays = [pa.array(columns.get(name, [None] * len(parts))[: len(parts)], pa.binary()) for name in names]
        return pa.RecordBatch.from_arrays([pa.array([int(home[p[0]]) for p in parts], pa.int64()), *arrays], ["shard", *names])

    def sort(table: pa.Table) -> pa.Table:
        _, repeated = _settle_windows(_gather(table["windows"].to_pylist(), _WINDOW))
        found = [repeated, _gather(table["found"].to_pylist(), _SPAN)]
        spans = _gather(table["spans"].to_pylist(), _SPAN)
        if len(spans):
            text = np.frombuffer(b"".join(c for c in table["contexts"].to_pylist() if c), np.uint8)
            found.append(_sorted_repeats(text, spans))
        return _packed_marks(np.empty(0, _PLACE), _merged(np.concatenate(found)), homes)

    checked = _with_marks(texts, marks.where(F.octet_length("checks") > 0), "checks", "inner")
    contexts = checked.mapInArrow(cut, "shard long, spans binary, contexts binary, windows binary, found binary")
    return map_buckets(contexts, shards, sort, _PACKED_MARKS)


def _per_text(packed: DataFrame, homes: int) -> DataFrame:
    """One row per text from its packed marks."""

    def merge(table: pa.Table) -> pa.Table:
        return _marks(*[_gather(table[name].to_pylist(), kind) for name, kind in (("checks", _PLACE), ("spans", _SPAN))])

    return map_buckets(packed, homes, merge, _MARKS)


def repeated_spans(docs: DataFrame, contexts_per_shard: int = CONTEXT_BYTES_PER_SHARD // (2 * MATCH - GRAM)) -> DataFrame:
    """``docs`` with ``spans``: little-endian uint32 pairs (start, end) of repeated bytes.

    Ends may pass the end of the text.  A null text is empty; a document
    without an id comes after all others, and rows of one id never repeat each other.
    Anchors with more than ``contexts_per_shard`` contexts to compare are spread.
    """
    last = F.lit(2**63 - 1)
    texts = docs.withColumns({"rank": F.coalesce(F.col("doc_id").cast("long"), last), "key": F.xxhash64("text")})
    usable = texts.where(F.octet_length("text") >= MATCH).select("rank", "key", "text")
    size = usable.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    homes = max(1, math.ceil(size / TEXT_BYTES_PER_HOME))
    shared = written(_shared_anchors(usable, size, homes, contexts_per_shard), "anchor-marks")
    marks = written(_per_text(shared, homes), "text-marks")
    compared = written(_compared_contexts(usable, marks, homes), "context-marks")
    nothing = F.lit(None).cast("binary").alias("checks")
    found = shared.select("home", "spans", nothing).union(compared.select("home", "spans", nothing))
    spans = written(_per_text(found, homes), "repeated-spans")
    return _with_marks(texts, spans.where(F.octet_length("spans") > 0), "spans", "left").drop("rank", "key")


def remove_repeats(docs: DataFrame, **options: int) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the bytes ``kept``.

    ``options`` are those of ``repeated_spans``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(_texts_of(batch), batch.column("spans").to_pylist()):
                text, kept, at = text or b"", [], 0
                pairs = np.frombuffer(spans or b"", "<u4").reshape(-1, 2).tolist()
                for start, end in pairs:
                    kept.append(text[at:start])
                    at = end
                left = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(left), len(pairs), hashlib.sha256(left).hexdigest(), left))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    marked = repeated_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), **options)
    return marked.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
