"""Approximate nearest neighbours by inner product.

Rows are dealt to shards by a hash of their id, so copies of one vector spread
out.  Each shard's task grows a forest of random-projection trees over all its
vectors; every query searches every shard and the best finds are merged.  A
query walks down all trees with one shared priority queue: it opens the branch
next that lies least far behind a splitting plane, in whichever tree, until it
has met enough rows, whose inner products are then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, LEAF_ROWS = 10, 80
# Rows met by a query among n: EFFORT * n ** GROWTH, rows found in several trees counted each time.
EFFORT, GROWTH = 6.0, 0.78
# A shard has at least this many rows, if all fit into fewer tasks, and at most this many numbers.
SHARD_ROWS, SHARD_NUMBERS = 1024, 16_000_000
FOUND = "query_id long, vec_id long, score double"


class Forest:
    """Random-projection trees over the distinct vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int = 0):
        self.k = k
        vectors = vectors + 0.0  # -0.0 and 0.0 are one number
        self.vectors, copy_of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, copy_of.ravel()))
        self.ids, self.starts = ids[order], np.searchsorted(copy_of.ravel()[order], np.arange(len(self.vectors) + 1))
        # One more coordinate makes all vectors equally long, so the largest product is the smallest angle.
        size = np.linalg.norm(self.vectors, axis=1)
        longest = size.max()
        size = size / longest
        rest = np.sqrt(np.maximum(0, 1 - size**2))
        places = np.column_stack([self.vectors / np.linalg.norm(self.vectors, axis=1)[:, None] * size[:, None], rest])
        rng = np.random.default_rng(seed)
        self.planes, self.cuts, self.branches, self.leaves = [], [], [], []
        self.roots = [self._grow(places, np.arange(len(places)), rng) for _ in range(TREES)]
        self.planes = np.array(self.planes).reshape(-1, places.shape[1])
        # At most 1 long, in single precision: half the memory to read for a first comparison.
        self.rough = np.empty(self.vectors.shape, np.float32)
        np.divide(self.vectors, longest, out=self.rough, casting="same_kind")

    def _grow(self, places: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> int:
        """The number of a new node over ``rows``; leaves count down from -1."""
        if len(rows) <= LEAF_ROWS:
            self.leaves.append(rows)
            return -len(self.leaves)
        one, other = places[rng.choice(rows, 2, replace=False)]
        plane = (one - other) / np.linalg.norm(one - other)
        along = places[rows] @ plane
        order = np.argpartition(along, len(rows) // 2)
        node = len(self.planes)
        self.planes.append(plane)
        self.cuts.append(along[order[len(rows) // 2]])
        self.branches.append(None)
        self.branches[node] = tuple(self._grow(places, rows[half], rng) for half in np.split(order, [len(rows) // 2]))
        return node

    def _met(self, beyond: list[float]) -> np.ndarray:
        """Rows of the leaves nearest to a query, which lies ``beyond`` each node's plane."""
        wanted = EFFORT * len(self.vectors) ** GROWTH
        branches, leaves = self.branches, self.leaves
        queue, met, n = [(0.0, root) for root in self.roots], [], 0
        while queue and n < wanted:
            behind, node = heappop(queue)
            while node >= 0:
                low, high = branches[node]
                gap = beyond[node]
                if gap > 0:
                    node, far = high, low
                else:
                    node, far, gap = low, high, -gap
                heappush(queue, (gap if gap > behind else behind, far))
            leaf = leaves[-node - 1]
            met.append(leaf)
            n += len(leaf)
        found = np.zeros(len(self.vectors), bool)
        found[np.concatenate(met)] = True
        return np.flatnonzero(found)

    def _nearest(self, scores: np.ndarray, error: float) -> np.ndarray:
        """Which scores can be among the k + 1 largest if they are off by up to half of ``error``."""
        if len(scores) <= self.k:
            return np.ones(len(scores), bool)
        return scores >= np.partition(scores, -self.k - 1)[-self.k - 1] - error

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of each query's nearest rows found, without its own id."""
        directions = queries / np.linalg.norm(queries, axis=1)[:, None]
        beyond = directions @ self.planes[:, :-1].T - np.array(self.cuts)
        # Twice the largest error of a product of two rows at most 1 long in single precision.
        error = (queries.shape[1] + 4) * np.finfo(np.float32).eps
        for own, query, direction, distances in zip(query_ids, queries, directions.astype(np.float32), beyond):
            rows = self._met(distances.tolist())
            rows = rows[self._nearest(self.rough.take(rows, axis=0) @ direction, error)]
            # Row-wise sums give equal vectors equal products, whatever their place.
            scores = (self.vectors[rows] * query).sum(axis=1)
            nearest = self._nearest(scores, 1e-9 * np.abs(scores).max())
            rows, scores = rows[nearest], scores[nearest]
            # Of equal vectors, only those with the smallest ids can be among the nearest.
            copies = np.minimum(self.starts[rows + 1] - self.starts[rows], self.k + 1)
            before = np.cumsum(copies) - copies
            ids = self.ids[np.repeat(self.starts[rows] - before, copies) + np.arange(copies.sum())]
            scores = np.repeat(scores, copies)
            scores, ids = scores[ids != own], ids[ids != own]
            best = np.lexsort((ids, -scores))[: self.k]
            yield ids[best], scores[best]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, for each length of vectors."""
    ids, vectors = batch.column("id").to_numpy(), batch.column("vector")
    numbers, ends = vectors.flatten().to_numpy().astype(float), np.cumsum(vectors.value_lengths().to_numpy())
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], numbers[(ends[rows] - length)[:, None] + np.arange(length)]


def _search_shard(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Grows a forest from the first rows and answers the queries behind them."""
    rows: dict[int, list] = {}
    forests: dict[int, Forest] = {}
    for batch in batches:
        asked = batch.column("asked").to_numpy(zero_copy_only=False)
        for ids, vectors in _by_length(batch.filter(pa.array(~asked))):
            rows.setdefault(vectors.shape[1], []).append((ids, vectors))
        for ids, vectors in _by_length(batch.filter(pa.array(asked))):
            length = vectors.shape[1]
            if length in rows:
                forests[length] = Forest(*map(np.concatenate, zip(*rows.pop(length))), k)
            if length not in forests:
                continue
            found = list(forests[length].search(ids, vectors))
            yield pa.record_batch(
                [np.repeat(ids, [len(f[0]) for f in found]), *(np.concatenate(part) for part in zip(*found))],
                names=["query_id", "vec_id", "score"],
            )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found in ``vectors`` for each row of ``queries``, as (query_id, rank, vec_id, score).

    Both have vec_id and embedding.  ``score`` is the inner product in double
    precision; equal ones go to the smaller vec_id.  A row is no neighbour of its
    own vec_id.  Rows that share a vec_id count as one with several vectors: its
    best product counts.  Only vectors of the same length are compared.  Null
    ids and vectors that are null, zero or hold a null or non-finite number take
    no part.  Fewer than ``k`` candidates are all returned, and empty tables give
    no rows.  Recall falls if a few vectors are much longer than all others.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
        )

    spark, rows = vectors.sparkSession, usable(vectors)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("vector")), F.lit(0)).alias("numbers")).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, min(tasks, size["rows"] // SHARD_ROWS), -(-size["numbers"] // SHARD_NUMBERS))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asked"), "*")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asked"), "*")
    found = (
        dealt.union(asked)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("asked")
        .mapInArrow(lambda batches: _search_shard(batches, k), FOUND)
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
