"""Finding and removing documents that quote benchmark texts word for word.

The documents of one task are the shards: their words become numbers in the
benchmark's vocabulary, and the word positions where a quotation can begin are
sorted into a suffix array.  Every benchmark suffix is then looked up by binary
search, which gives all places where at least a window of its words occurs.
Places that advance together in document and item join to the longest verbatim
passages.

Benchmarks are looked up in blocks of bounded size, so a task never holds more
than one block whatever the benchmark's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import written

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20

MATCHES = "array<struct<item_id:string,start:bigint,words:bigint,item_start:bigint>>"
_MATCH_TYPE = pa.list_(
    pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("item_start", pa.int64())])
)

# Letters (lower-cased), digits and every byte of a non-ASCII character belong to words.
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# An odd base has an inverse modulo 2**64, which moves a hash to the start of the text.
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = base & (2**64 - 1)
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes all words of a buffer at once; keeps the powers it needs between calls."""

    def __init__(self) -> None:
        self.size = 0

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(start offset, hash) of every word of ``data``, which must be lower-cased."""
        raw = np.frombuffer(data, np.uint8)
        if not self.size or len(raw) > self.size:
            self.size = max(len(raw), 1 << 20)
            self.up, self.down = _powers(_BASE, self.size), _powers(_INVERSE, self.size)
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = _WORD_BYTES[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.up[: len(raw)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.down[starts]
        return starts, hashes ^ (hashes >> np.uint64(31))


class BenchmarkBlock:
    """A block of benchmark items, numbered for lookups."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        hasher = WordHasher()
        hashed = [hasher(text.lower())[1] for _, text in items]
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashed]))
        self.window = window
        self.ids = [item for item, _ in items]
        sizes = np.array([len(words) for words in hashed], np.int64)
        # Zeros behind each item fill up the only window of a short one.
        ends = np.cumsum(sizes + window)
        numbered = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
        inside = np.arange(sizes.sum()) + np.repeat(np.arange(len(items)) * window, sizes)
        numbered[inside] = np.searchsorted(self.vocabulary, np.concatenate([np.empty(0, np.uint64), *hashed])) + 1
        windows = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        self.owners = np.repeat(np.arange(len(items)), windows)
        self.places = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (ends - sizes - window)[self.owners] + self.places
        views = np.lib.stride_tricks.sliding_window_view(np.r_[numbered, np.zeros(window, np.uint32)], window)
        self.suffixes = views[starts].reshape(-1, window)
        self.lengths = (self.suffixes > 0).sum(axis=1)
        self.openings = np.unique(self._opening(self.suffixes[:, 0], self.suffixes[:, min(1, window - 1)]))
        self.singles = np.unique(self.suffixes[self.lengths == 1, 0])

    @staticmethod
    def _opening(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first.astype(np.uint64) << np.uint64(32)) | second

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the benchmark's vocabulary, 0 for other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.uint32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word position, benchmark suffix) of every occurrence in one shard's words.

        Zeros end documents and stand for words no item has.
        """
        padded = np.r_[ranks, np.zeros(self.window, np.uint32)]
        # Only positions whose first two words open some benchmark suffix can begin a match.
        begins = np.flatnonzero(ranks)
        pairs = self._opening(padded[begins], padded[begins + min(1, self.window - 1)])
        at = np.minimum(np.searchsorted(self.openings, pairs), max(len(self.openings) - 1, 0))
        open_here = self.openings[at] == pairs if len(self.openings) else np.zeros(len(begins), bool)
        begins = begins[open_here | np.isin(padded[begins], self.singles)]
        # Big-endian bytes compare like the word numbers they hold.
        text = np.lib.stride_tricks.sliding_window_view(padded, self.window)[begins]
        key = np.dtype((np.void, 4 * self.window))
        view = np.ascontiguousarray(text.astype(">u4")).view(key).ravel()
        array = np.argsort(view, kind="stable")
        ordered = view[array]
        highest = np.where(self.suffixes > 0, self.suffixes, np.uint32(2**32 - 1))
        low = np.searchsorted(ordered, np.ascontiguousarray(self.suffixes.astype(">u4")).view(key).ravel(), "left")
        high = np.searchsorted(ordered, np.ascontiguousarray(highest.astype(">u4")).view(key).ravel(), "right")
        counts = high - low
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return begins[array[np.repeat(low, counts) + offsets]], np.repeat(np.arange(len(counts)), counts)


def _passages(starts: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """Longest verbatim matches with one item: (first word, words, first word in the item).

    Occurrences of its windows join where they advance by as many words in the
    document as in the item.  A match inside a longer one is left out.
    """
    shift = starts - places
    order = np.lexsort((starts, shift))
    starts, shift, ends = starts[order], shift[order], (starts + lengths)[order]
    first = np.flatnonzero(np.r_[True, (shift[1:] != shift[:-1]) | (starts[1:] > ends[:-1])])
    starts, shift, ends = starts[first], shift[first], ends[np.r_[first[1:], len(ends)] - 1]
    order = np.lexsort((-shift, -ends, starts))
    starts, shift, ends = starts[order], shift[order], ends[order]
    longest = np.r_[True, ends[1:] > np.maximum.accumulate(ends)[:-1]]
    return [(int(a), int(b - a), int(a - s)) for a, b, s in zip(starts[longest], ends[longest], shift[longest])]


def match_texts(texts: list[bytes], block: BenchmarkBlock, hasher: WordHasher) -> tuple[list[int], list[list[dict]]]:
    """Words and passages of each text: the number of words, and where it quotes which item."""
    joined = b"\0".join(texts).lower()
    offsets, hashes = hasher(joined)
    bounds = np.searchsorted(offsets, np.cumsum([0, *[len(t) + 1 for t in texts]]))
    counts = np.diff(bounds)
    # A zero after each document keeps matches inside it.
    owner = np.repeat(np.arange(len(texts)), counts)
    ranks = np.zeros(len(hashes) + len(texts), np.uint32)
    ranks[np.arange(len(hashes)) + owner] = block.rank(hashes)
    found: list[list[dict]] = [[] for _ in texts]
    at, suffix = block.find(ranks)
    if len(at):
        begins = bounds[:-1] + np.arange(len(texts))
        doc = np.searchsorted(begins, at, "right") - 1
        start, item = at - begins[doc], block.owners[suffix]
        order = np.lexsort((item, doc))
        cut = np.flatnonzero(np.diff(doc[order]) | np.diff(item[order])) + 1
        for group in np.split(order, cut):
            of_item, places, lengths = block.ids[item[group[0]]], block.places[suffix[group]], block.lengths[suffix[group]]
            for first, words, place in _passages(start[group], places, lengths):
                found[doc[group[0]]].append({"item_id": of_item, "start": first, "words": words, "item_start": place})
    return counts.tolist(), found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of about BLOCK_BYTES, one at a time on the driver."""
    items = written(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")),
        "benchmark-items",
    )
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = max(1, math.ceil(total / BLOCK_BYTES))
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i)
        yield [(r["item_id"], r["text"].encode()) for r in part.toLocalIterator()]


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the benchmark passages each text holds.

    A passage is a longest verbatim match of at least ``window`` words with one
    item, with its place in both (an item with fewer words must stand there whole).  Null
    texts have no words; items without id or words match nothing.
    """
    names = [c for c in docs.columns if c not in ("n_words", "matches")]
    docs = docs.select(*names, F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    schema = docs.schema
    for i, items in enumerate(_blocks(benchmark)):
        if i:  # keeps one block, not all, in the workers of a task
            docs = written(docs, "benchmark-matches")
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkBlock(items, window))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
                counts, found, at = [], [], 0
                while at < len(texts):  # shards of bounded size
                    end, size = at, 0
                    while end < len(texts) and (end == at or size + len(texts[end]) <= SHARD_BYTES):
                        size += len(texts[end])
                        end += 1
                    words, passages = match_texts(texts[at:end], shared.value, hasher)
                    counts += words
                    found += passages
                    at = end
                before = batch.column("matches").to_pylist()
                columns = [batch.column(c) for c in names]
                both = [a + b for a, b in zip(before, found)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(counts, pa.int64()), pa.array(both, _MATCH_TYPE)], [*names, "n_words", "matches"]
                )

        docs = docs.mapInArrow(match, schema)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns as they were."""
    # Only positions serve as names, so columns called like those of the matches keep their values.
    plain = docs.toDF(*["text" if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)])
    clean = find_matches(plain, benchmark, window).where(F.size("matches") == 0)
    return clean.select(*plain.columns).toDF(*docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, matches."""
    found = find_matches(docs.select("doc_id", "text"), benchmark, window).drop("text")
    hit = F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return (
        found.withColumn("_items", items)
        .withColumn("n_hit", F.size(F.array_distinct(F.flatten(hit))).cast("long"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("_items").cast("long").alias("n_items"),
            F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "matches",
        )
    )
