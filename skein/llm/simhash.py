"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set when most hashes of the text's word shingles have
it set, so similar texts differ in few bits.  Pairs within the allowed distance
are found by meeting in the middle: one side moves half the way (the smaller
half of the allowed flips), the other side the rest, and both arrive at a
common word.

Shuffling a whole ball of variants would cost thousands of words for each
fingerprint.  Instead a third of the bits is blanked in turn and only variants
with at most one flip among the remaining bits are shuffled: of three differing
bits, some blanked third always leaves at most two, or all three lie in it.
Where different fingerprints collide, the task that received them expands the
missing flips of the blanked third.  Inside one word's group the links form a
star around one fingerprint, so a dense cluster yields a linear number of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.storage import map_buckets, without_rows, written

SEED = 42
MAX_DISTANCE = 3

_ONE = np.uint64(1)
_BITS = _ONE << np.arange(64, dtype=np.uint64)
_THIRDS = [range(0, 22), range(22, 43), range(43, 64)]
_KEPT = np.array([sum(1 << b for b in range(64) if b not in t) for t in _THIRDS], dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_NO_FLIP = 64
# Variant codes: third * 65 + flipped bit (64: none).
_CODES = np.array([t * 65 + b for t, own in enumerate(_THIRDS) for b in range(65) if b not in own], dtype=np.uint8)
_FLIPS = np.append(_BITS, np.uint64(0))

_FINGERPRINTS_PER_CHUNK = 1 << 15
_VARIANTS_PER_BUCKET = 1 << 20
_MEMBERS_PER_SLICE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's lower-cased (A-Z) word shingles; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    cuts = map(slice, starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)),
        np.dtype("<u8"),
        len(words) - shingle_words + 1,
    )
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 255):  # sums of at most 255 bits fit a byte
        bits = np.unpackbits(hashes[part : part + 255].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.bitwise_or.reduce(_BITS[2 * counts > len(hashes)], initial=0))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) per row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def _variant_keys(prints: np.ndarray, codes: np.ndarray) -> np.ndarray:
    thirds = codes // 65
    keys = (prints & _KEPT[thirds]) ^ _FLIPS[codes % 65]
    keys = (keys ^ (keys >> np.uint64(29))) * _MIX + thirds.astype(np.uint64)
    return (keys ^ (keys >> np.uint64(32))) * _MIX


def _meeting_words(prints: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words each variant reaches within its blanked third: (word, fingerprint, flips)."""
    words, owners, flips = [], [], []
    for third, own in enumerate(_THIRDS):
        single = _BITS[list(own)]
        double = np.array([_BITS[a] | _BITS[b] for a, b in combinations(own, 2)], dtype=np.uint64)
        for flipped in (0, 1):
            chosen = (codes // 65 == third) & ((codes % 65 != _NO_FLIP) == bool(flipped))
            base = prints[chosen] ^ _FLIPS[codes[chosen] % 65]
            masks = np.r_[np.zeros(1, np.uint64), single] if flipped else np.r_[np.zeros(1, np.uint64), single, double]
            words.append((base[:, None] ^ masks).ravel())
            owners.append(np.repeat(prints[chosen], len(masks)))
            flips.append(np.tile(np.bitwise_count(masks) + np.uint8(flipped), len(base)))
    return np.concatenate(words), np.concatenate(owners), np.concatenate(flips)


def _star_links(prints: np.ndarray, codes: np.ndarray, distance: int) -> np.ndarray:
    """Links among fingerprints that meet at a word, one star per word, verified."""
    word, owner, flips = _meeting_words(prints, codes)
    near = flips <= distance // 2
    usable = near | (flips <= distance - distance // 2)
    word, owner, near = word[usable], owner[usable], near[usable]
    order = np.argsort(word)
    word, owner, near = word[order], owner[order], near[order]
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    centre = np.minimum.reduceat(np.where(near, owner, np.uint64(2**64 - 1)), starts)
    has_centre = np.logical_or.reduceat(near, starts)
    sizes = np.diff(np.r_[starts, len(word)])
    pairs = np.stack([np.repeat(centre, sizes), owner], axis=1)
    pairs = pairs[np.repeat(has_centre, sizes) & (pairs[:, 0] != pairs[:, 1])]
    pairs = np.unique(pairs, axis=0)
    return pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= distance]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    Every link is within the distance, and any two fingerprints within it are
    connected by links.  ``prints`` has one distinct signed long per row.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be between 0 and {MAX_DISTANCE}")
    buckets = max(1, math.ceil(prints.count() * len(_CODES) / _VARIANTS_PER_BUCKET))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(column), _FINGERPRINTS_PER_CHUNK):
                part = column[at : at + _FINGERPRINTS_PER_CHUNK]
                values, codes = np.repeat(part, len(_CODES)), np.tile(_CODES, len(part))
                home = (_variant_keys(values, codes) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.argsort(home, kind="stable")
                values, codes, home = values[order], codes[order], home[order]
                starts = np.flatnonzero(np.r_[True, home[1:] != home[:-1]])
                ends = np.r_[starts[1:], len(home)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(home[starts].astype(np.int64)),
                        pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        pa.array([codes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["bucket", "prints", "codes"],
                )

    def link(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint64)
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8)
        keys = _variant_keys(values, codes)
        order = np.argsort(keys)
        values, codes, keys = values[order], codes[order], keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        collide = np.repeat(np.minimum.reduceat(values, starts) != np.maximum.reduceat(values, starts), sizes)
        values, codes, keys = values[collide], codes[collide], keys[collide]
        found = [np.empty((0, 2), np.uint64)]
        at = 0
        while at < len(keys):  # whole collision groups, a bounded number of variants at a time
            end = np.searchsorted(keys, keys[min(at + _MEMBERS_PER_SLICE, len(keys)) - 1], side="right")
            found.append(_star_links(values[at:end], codes[at:end], distance))
            at = end
        pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    blobs = prints.select(prints.columns[0]).mapInArrow(scatter, "bucket long, prints binary, codes binary")
    return map_buckets(blobs, buckets, link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``distance`` bits apart; equal texts always share it.  Null and blank texts
    have fingerprint zero and are linked like any other.  Rows that repeat a
    doc_id are kept as they are; null ids are returned but never name a
    component unless all members lack an id.  No rows in, no rows out.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    firsts = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(near_links(firsts.select("fingerprint"), distance))
    members = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "component").select(F.col("fingerprint").alias("_print"), "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group.

    Rows without an id come after all others and are told apart by their texts.
    Rows that share an id stay or go together.
    """
    by_text = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    row = F.coalesce(F.col("doc_id").cast("long"), by_text)
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words, distance)
    return without_rows(docs, written(groups.where("doc_id != component_id").select("doc_id"), "near-copies"), row)
