"""Alignment of two tokenizers on the same texts.

Tokens of a byte-level BPE and of a SentencePiece BPE are placed by the bytes they
cover.  Where a token of either ends at the same byte, the text is cut into
groups, and tokens whose bytes overlap are linked.  How often two ids are linked
in the whole corpus tells which ids stand for each other.

Both tokenizers cut a text before every single space between two words, so a word
with its space is tokenised once for each slice of the corpus, whatever the number
of times it occurs.  A slice is what one task reads until its words fill a
dictionary of bounded size; documents are kept as places in that dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.storage import written

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
BLANK = r"[\pZ\x{85}\x{1c}-\x{1f}\x09-\x0d]"
# Texts where a space is not always such a cut.
UNEVEN_SPACES = f"^ | $| {BLANK}|{BLANK} "
# A slice ends after so many different words or so many words in all.
SLICE_WORDS, SLICE_PLACES = 150_000, 4_000_000
DOCS_AT_ONCE = 2_000

ENCODED = (
    "slice string, doc_id long, n_a long, n_b long, n_groups long, groups string, places binary, "
    "pairs array<long>, uses array<long>"
)
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each number of ``short``, the first place in the sorted ``long`` from ``start`` on that holds no less.

    The steps double until one reaches far enough; halving finds the place within
    the last step.  All numbers move at once, and those that have arrived drop out.
    """
    low, high = start.copy(), start.copy()
    open_, step = np.arange(len(short)), 1
    while len(open_):
        behind = long[high[open_]] < short[open_]
        open_ = open_[behind]
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(start[open_] + step, len(long) - 1)
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        behind = long[middle] < short[open_]
        low[open_[behind]] = middle[behind] + 1
        high[open_[~behind]] = middle[~behind]
        open_ = open_[low[open_] < high[open_]]
    return low


def align(a: np.ndarray, b: np.ndarray, a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Last tokens of all groups in ``a`` and in ``b``, and all linked tokens in ``a`` and in ``b``.

    ``a`` and ``b`` hold the ends of the tokens in bytes, rising to the same last
    end.  ``a_start`` has for each token of ``b`` a token of ``a`` from which to
    seek, and ``b_start`` the other way round.  The ends of the shorter list are
    sought in the longer one: a common end closes a group, and between two ranks
    lie the tokens that one token overlaps.
    """
    if len(a) > len(b):
        b_last, a_last, b_linked, a_linked = align(b, a, b_start, a_start)
        return a_last, b_last, a_linked, b_linked
    last = gallop(a, b, b_start)
    together = b[last] == a if len(a) else np.zeros(0, bool)
    first = np.concatenate([[0], last[:-1] + together[:-1]])[: len(a)]
    overlaps = last - first + 1
    linked = np.repeat(np.arange(len(a)), overlaps)
    offset = np.arange(len(linked)) - np.repeat(np.cumsum(overlaps) - overlaps, overlaps)
    return np.flatnonzero(together), last[together], linked, first[linked] + offset


def packed(numbers: np.ndarray) -> bytes:
    """Small numbers as bytes that compress well: all lowest bytes first, the highest last."""
    return np.ascontiguousarray(numbers, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


class TokenPair:
    """Both tokenizers, made from the contents of their vocabulary files."""

    def __init__(self, byte_ranks: bytes, piece_model: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
        self.bytes = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.pieces.get_piece_size())
        names = [self.pieces.id_to_piece(i) for i in ids]
        self.piece_token = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(ids, names)
        ]
        self.a_size, self.b_size = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(t) for t in self.piece_token])
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]
        # Ids as text with what follows them inside a group, at its end and, for pieces, at the end of a word.
        self.a_text = np.array([[f"{i}{mark}" for i in range(len(self.a_size))] for mark in ",|"], object)
        self.b_text = np.array([[f"{i}{mark}" for i in ids] for mark in (",", ";", ";\n")], object)

    def describe(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
        """What the tokens of each word and the space before it look like.

        Returns whether both tokenizers give back its bytes; its numbers of tokens
        in each, groups and links; its groups as text; and the linked ids of all
        words, one after the other, as b * 2**32 + a.
        """
        spaced = [" " + word for word in words]
        a_ids, b_ids = list(map(self.bytes.encode_ordinary, spaced)), self.pieces.encode(words, num_threads=1)
        token = self.piece_token.__getitem__
        sound = np.array([b"".join(map(token, b)) == s.encode() for b, s in zip(b_ids, spaced)], bool)
        kept = np.flatnonzero(sound)
        a_count, b_count = (np.array([len(ids[w]) for w in kept], np.int64) for ids in (a_ids, b_ids))
        a, b = (np.array([i for w in kept for i in ids[w]], np.int64) for ids in (a_ids, b_ids))
        a_first, b_first = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
        a_last, b_last, a_linked, b_linked = align(
            np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]), np.repeat(a_first, b_count), np.repeat(b_first, a_count)
        )
        of_a, of_b = np.repeat(np.arange(len(kept)), a_count), np.repeat(np.arange(len(kept)), b_count)
        counts = np.zeros((len(words), 4), np.int64)
        counts[kept] = np.column_stack([a_count, b_count, np.bincount(of_a[a_last], minlength=len(kept)), np.bincount(of_a[a_linked], minlength=len(kept))])
        # Groups are written one after the other, the tokens of a before those of b.
        marks = np.empty(len(a) + len(b), object)
        a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_ends[a_last], b_ends[b_last] = 1, 1
        a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        b_ends[b_first + b_count - 1] = 2
        marks[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = self.a_text[a_ends, a]
        marks[np.arange(len(b)) + (a_last + 1)[b_group]] = self.b_text[b_ends, b]
        groups = np.full(len(words), "", object)
        groups[kept] = "".join(marks.tolist()).split("\n")[:-1]
        return sound, counts, groups.tolist(), (b[b_linked] << 32) + a[a_linked]


@lru_cache(maxsize=2)
def token_pair(byte_ranks: bytes, piece_model: bytes) -> TokenPair:
    """The tokenizers of two vocabulary files, made once per process."""
    return TokenPair(byte_ranks, piece_model)


class Slice:
    """Words met so far in one part of the corpus, each with its place and figures."""

    def __init__(self, name: str, tokens: TokenPair, digest: bool):
        self.name, self.tokens, self.digest = name, tokens, digest
        self.place: dict[str, int] = {}
        self.sound, self.counts, self.groups, self.pairs = np.zeros(0, bool), np.zeros((0, 4), np.int64), [], []
        self.uses, self.places = np.zeros(0, np.int64), 0

    def add(self, ids: pa.Array, texts: pa.ListArray) -> pa.RecordBatch:
        """Rows for documents given as lists of words."""
        coded = texts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.place]
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            sound, counts, groups, pairs = self.tokens.describe(new)
            self.sound, self.counts = np.concatenate([self.sound, sound]), np.concatenate([self.counts, counts])
            self.groups += groups
            self.pairs.append(pairs)
        places = np.array([self.place[w] for w in words], np.int32)[coded.indices.to_numpy()]
        ends = np.cumsum(texts.value_lengths().to_numpy())
        starts = ends - texts.value_lengths().to_numpy()
        sound = np.logical_and.reduceat(self.sound[places], starts)
        counts = np.add.reduceat(self.counts[places], starts) * sound[:, None]
        used = np.bincount(places[np.repeat(sound, ends - starts)], minlength=len(self.place))
        self.uses = used + np.pad(self.uses, (0, len(new)))
        self.places += len(places)
        groups, blobs = [], []
        for ok, start, end in zip(sound, starts, ends):
            text = "".join(map(self.groups.__getitem__, places[start:end].tolist()))[:-1] if ok else ""
            groups.append(hashlib.sha256(text.encode()).hexdigest() if self.digest and ok else text)
            blobs.append(packed(places[start:end]) if ok else b"")
        return rows(self.name, doc_id=ids, n_a=counts[:, 0], n_b=counts[:, 1], n_groups=counts[:, 2], groups=groups, places=blobs)

    def dictionary(self) -> pa.RecordBatch:
        """One row: all id pairs with their number of links, and the pairs of each word."""
        pairs, of_word = np.unique(np.concatenate(self.pairs), return_inverse=True)
        links = np.bincount(of_word, np.repeat(self.uses, self.counts[:, 3]), len(pairs)).astype(np.int64)
        # The numbers of links of all words, then their pairs.
        places = packed(np.concatenate([[len(self.place)], self.counts[:, 3], of_word]))
        return rows(self.name, pairs=[pairs], uses=[links], places=[places])


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def rows(part: str, **columns) -> pa.RecordBatch:
    """A batch of the encoded table; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    kinds = [field.split() for field in ENCODED.split(", ")]
    columns["slice"] = [part] * n
    arrays = [pa.array(columns[c], _ARROW[kind]) if c in columns else pa.nulls(n, _ARROW[kind]) for c, kind in kinds]
    return pa.record_batch(arrays, names=[c for c, _ in kinds])


def _encode(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes], digest: bool) -> Iterator[pa.RecordBatch]:
    tokens, task, part, n = token_pair(*files), TaskContext.get().partitionId(), None, 0
    for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
        ids, texts = batch.column("doc_id"), batch.column("text")
        filled = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0)
        uneven = pc.fill_null(pc.match_substring_regex(texts, UNEVEN_SPACES), False)
        for chosen, cut in (
            (pc.and_(filled, pc.invert(uneven)), lambda t: pc.split_pattern(t, " ")),
            (pc.and_(filled, uneven), lambda t: pa.array([BETWEEN_WORDS.split(x) for x in t.to_pylist()])),
        ):
            if chosen.true_count:
                if part is None:
                    part, n = Slice(f"{task}-{n}", tokens, digest), n + 1
                yield part.add(ids.filter(chosen), cut(texts.filter(chosen)))
                if len(part.place) > SLICE_WORDS or part.places > SLICE_PLACES:
                    yield part.dictionary()
                    part = None
        if without := pc.invert(filled).true_count:
            zeros = dict.fromkeys(("n_a", "n_b", "n_groups"), np.zeros(without, np.int64))
            yield rows("", doc_id=ids.filter(pc.invert(filled)), **zeros, groups=[""] * without)
    if part is not None:
        yield part.dictionary()


def _count_links(encoded: pa.Table, known: pa.Table) -> pa.Table:
    """Adds up the figures of all words of each document of a slice."""
    is_doc = pc.is_valid(encoded.column("n_a"))
    docs, dictionary = encoded.filter(is_doc), unpacked(encoded.filter(pc.invert(is_doc)).column("places")[0].as_py())
    links, of_word = np.split(dictionary[1:], [dictionary[0]])
    figures = np.zeros((2, known.num_rows), np.int64)
    figures[:, known.column("at").to_numpy()] = [known.column("best").to_numpy(), known.column("links").to_numpy()]
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(figures[:, of_word], axis=1)], axis=1)
    ends = np.cumsum(links, dtype=np.int64)
    of_place = sums[:, ends] - sums[:, ends - links]
    best, total = np.array([of_place[:, unpacked(p)].sum(axis=1) for p in docs.column("places").to_pylist()]).T
    n_a, n_b, n_groups = (docs.column(c).to_numpy() for c in ("n_a", "n_b", "n_groups"))
    return pa.table({
        "doc_id": docs.column("doc_id"), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
        # Each token of a group but the first starts one more overlap.
        "n_links": n_a + n_b - n_groups, "n_best": best, "count_sum": total, "groups": docs.column("groups"),
    })


def align_tokens(docs: DataFrame, byte_ranks: bytes, piece_model: bytes, digest: bool = False) -> DataFrame:
    """How the tokens of two vocabularies lie on each text of ``docs`` (doc_id, text).

    ``byte_ranks`` and ``piece_model`` are the contents of a tiktoken rank file and
    of a SentencePiece model.  Texts are encoded with a space before them and
    without special tokens.  One row per document: doc_id; the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links; ``n_best``, links whose id pair is
    linked as often in the corpus as any pair with that piece id; ``count_sum``,
    those frequencies added over all links; and ``groups``, such as ``12,7|301;9|44``,
    or its SHA-256 in hex if ``digest``.

    Texts that are null, empty or not given back byte for byte by both tokenizers
    have no tokens: all zeros and empty ``groups``.  Repeated rows stay and count
    each time; an empty table gives no rows; other columns are ignored.
    """
    files = (byte_ranks, piece_model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = written(texts.mapInArrow(lambda batches: _encode(batches, files, digest), ENCODED), "encoded-texts")
    in_slice = encoded.where("pairs is not null").select(
        F.col("slice").alias("of_slice"), F.posexplode(F.arrays_zip("pairs", "uses")).alias("at", "pair")
    ).select("of_slice", "at", "pair.*")
    # A piece id has at most as many pairs as the other vocabulary has ids.
    of_piece = Window.partitionBy(F.shiftright("pair", 32))
    counts = (
        in_slice.groupBy(F.col("pairs").alias("pair")).agg(F.sum("uses").alias("links"))
        .withColumn("best", (F.col("links") == F.max("links").over(of_piece)).cast("long"))
    )
    known = in_slice.join(counts, F.col("pairs") == F.col("pair")).select("of_slice", "at", "links", "best")
    rows_of = encoded.where("slice != ''").select("slice", "doc_id", "n_a", "n_b", "n_groups", "groups", "places")
    with_words = rows_of.groupBy("slice").cogroup(known.groupBy("of_slice")).applyInArrow(_count_links, COUNTED)
    zeros = {c: F.lit(0).cast("long") for c in ("n_links", "n_best", "count_sum")}
    return with_words.union(encoded.where("slice = ''").withColumns(zeros).select(with_words.columns))
