"""Suffix arrays by induced sorting, in numpy.

A suffix is *smaller* (S) or *larger* (L) than the one after it.  The leftmost
S suffix of every run of S suffixes is sorted first, and from those the order
of all L and then all S suffixes follows in two linear sweeps over the
alphabet.  Each sweep handles one character at a time and moves all suffixes it
induces at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x5851F42D4C957F2D)


def _classify(text: np.ndarray) -> np.ndarray:
    """True for S suffixes; the last suffix is L, since the end sorts before everything."""
    n = len(text)
    rises = np.zeros(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    decided = np.ones(n, bool)
    decided[:-1] = text[:-1] != text[1:]
    # Equal neighbours share the class of the next suffix that is decided.
    at = np.where(decided, np.arange(n), n)
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


class _Buckets:
    """Suffixes gathered by first character, in the order they were added."""

    def __init__(self, text: np.ndarray, letters: int) -> None:
        self.text = text
        self.parts: list[list[np.ndarray]] = [[] for _ in range(letters)]

    def add(self, suffixes: np.ndarray) -> None:
        if not len(suffixes):
            return
        first = self.text[suffixes]
        order = np.argsort(first, kind="stable")
        first, suffixes = first[order], suffixes[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part, letter in zip(np.split(suffixes, cuts), first[np.r_[0, cuts]]):
            self.parts[letter].append(part)

    def take(self, letter: int) -> Iterator[np.ndarray]:
        """Everything under ``letter``, in batches while more is being added."""
        parts, done = self.parts[letter], 0
        while done < len(parts):
            batch = np.concatenate(parts[done:])
            parts[done:] = [batch]
            done += 1
            yield batch


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order."""
    seeds, larger, small = (_Buckets(text, letters) for _ in range(3))
    seeds.add(leftmost)

    def before(suffixes: np.ndarray, wanted: bool) -> np.ndarray:
        previous = suffixes[suffixes > 0] - 1
        return previous[smaller[previous] == wanted]

    larger.add(np.array([len(text) - 1]))
    for letter in range(letters):
        for part in larger.take(letter):  # more follow while a run of one letter unrolls
            larger.add(before(part, False))
        for part in seeds.take(letter):
            larger.add(before(part, False))
    for letter in reversed(range(letters)):
        for part in small.take(letter):
            small.add(before(part, True))
        for part in reversed(larger.parts[letter]):
            small.add(before(part[::-1], True))
    order = []
    for letter in range(letters):
        order += larger.parts[letter]
        order += [part[::-1] for part in reversed(small.parts[letter])]
    return np.concatenate(order)


def _name(text: np.ndarray, order: np.ndarray, is_leftmost: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Rank of the piece from each leftmost S suffix to the next, equal for equal pieces."""
    ranked = order[is_leftmost[order]]
    ends = np.append(leftmost[1:] + 1, len(text) + 1)
    at = np.searchsorted(leftmost, ranked)
    powers = np.multiply.accumulate(np.full(len(text) + 1, _BASE))
    sums = np.zeros(len(text) + 2, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[1:], out=sums[1:-1])
    sums[-1] = sums[-2]
    sizes = ends[at] - ranked
    # Hashes are compared after shifting both pieces to a common power.
    content = (sums[ends[at]] - sums[ranked]) * powers[len(text) - ranked]
    changed = np.r_[False, (content[1:] != content[:-1]) | (sizes[1:] != sizes[:-1])]
    names = np.empty(len(leftmost), np.int64)
    names[at] = np.cumsum(changed)
    return names


def _order_runs(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``depth`` names at least."""
    covered = 1
    while covered < depth and names.max() + 1 < len(names):
        following = np.zeros(len(names), np.int64)
        following[:-covered] = names[covered:] + 1
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        covered *= 2
    return names


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in order.

    ``text`` holds small non-negative integers.  With ``depth`` the suffixes are
    sorted by at least their first ``depth`` characters, which saves work when
    longer comparisons do not matter.
    """
    if not len(text):
        return np.empty(0, np.int64)
    letters = int(text.max()) + 1
    smaller = _classify(text)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[1:] = smaller[1:] & ~smaller[:-1]
    leftmost = np.flatnonzero(is_leftmost)
    order = _induce(text, smaller, leftmost, letters)
    if len(leftmost) < 2:
        return order
    names = _name(text, order, is_leftmost, leftmost)
    # Leftmost S suffixes are at least two characters apart.
    ranks = _order_runs(names, len(names) if depth is None else depth // 2 + 1)
    return _induce(text, smaller, leftmost[np.argsort(ranks, kind="stable")], letters)


def repeats_previous(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each suffix in ``order``, whether it shares ``size`` characters (8 or more) with the one before.

    The common prefixes are computed permuted, in text order: neighbouring
    suffixes compare neighbouring text, which keeps memory access local.
    Every suffix must have ``size`` characters, and ``text`` holds bytes.
    """
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, 8)).view(np.uint64).ravel()
    by_text = np.argsort(order[1:], kind="stable")
    here, there = order[1:][by_text], order[:-1][by_text]
    same = np.ones(len(here), bool)
    for at in [*range(0, size - 8, 8), size - 8]:
        same &= words[here + at] == words[there + at]
    out = np.zeros(len(order), bool)
    out[1:][by_text] = same
    return out
