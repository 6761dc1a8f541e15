"""Dealing documents to shards balanced in bytes, tokens and rows at once.

Documents are first gathered into a bounded number of items: equal texts share an
item unless they outgrow a shard, and most items hold many small groups.  The items are then
placed one after another, largest first, each into the shard where the dot
product of its size vector with the shard's residual capacity is highest.  Only
the item totals reach the driver, a few thousand rows whatever the table holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.mixing import count_tokens
from skein.llm.storage import written
from skein.operators.numbering import number_within

BUNDLES = 8192
# A group of equal texts above 1/HEAVY of all bytes, tokens or rows is an item
# of its own (at most 3 * HEAVY of them).
HEAVY = 1024
SWAPS = 200


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``items`` has one row of sizes per item."""
    shares = items / np.maximum(items.sum(axis=0), 1)
    residual = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.zeros(len(items), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        placed[i] = np.argmax(residual @ shares[i])
        residual[placed[i]] -= shares[i]
    return _swap_even(shares, placed, shards)


def _swap_even(shares: np.ndarray, placed: np.ndarray, shards: int) -> np.ndarray:
    """Swap single items between the fullest and the emptiest shard while that evens out bytes."""
    size = shares[:, 0]
    for _ in range(SWAPS):
        filled = np.bincount(placed, size, shards)
        full, empty = filled.argmax(), filled.argmin()
        gap = filled[full] - filled[empty]
        give, take = np.flatnonzero(placed == full), np.flatnonzero(placed == empty)
        if not len(give) or not len(take):
            break
        take = take[np.argsort(size[take])]
        # For each item to give, the one to take that leaves the two shards closest.
        at = np.clip(np.searchsorted(size[take], size[give] - gap / 2), 0, len(take) - 1)
        left = np.abs(gap - 2 * (size[give] - size[take[at]]))
        best = left.argmin()
        if left[best] >= gap * 0.999:
            break
        placed[give[best]], placed[take[at[best]]] = empty, full
    return placed


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with a ``shard`` from 0 to ``shards`` - 1.

    Equal texts stay together unless their group outgrows a shard; then its copies
    are numbered and cut into as few even pieces as fit.  Null texts are equal to
    each other and to empty ones and count one byte.  An empty table gives no rows.
    """
    group = F.xxhash64(F.coalesce("text", F.lit("")))
    sizes = [F.sum(c).alias(c) for c in ("bytes", "tokens", "rows")]
    groups = written(
        docs.select(
            group.alias("group"), document_bytes(F.col("text")).alias("bytes"),
            count_tokens(F.col("text")).alias("tokens"), F.lit(1).alias("rows"),
        ).groupBy("group").agg(*sizes),
        "text-groups",
    )
    total = groups.agg(*sizes).first()
    if not total["rows"]:
        return docs.withColumn("shard", F.lit(0))
    share = F.greatest(*[F.col(c) / max(total[c], 1) for c in ("bytes", "tokens", "rows")])
    # One row cannot be cut, so a group has at most as many pieces as rows.
    pieces = F.least(F.ceil(share * shards), F.col("rows")).cast("int")
    heavy = groups.where(share > 1 / HEAVY).select("group", "bytes", "tokens", "rows", pieces.alias("pieces")).collect()
    light = groups.where(share <= 1 / HEAVY).groupBy(F.pmod("group", F.lit(BUNDLES)).alias("item")).agg(*sizes).collect()
    keys = [r["item"] for r in light]
    vectors = [[r["bytes"], r["tokens"], r["rows"]] for r in light]
    cut, first = [], BUNDLES
    for r in heavy:
        # Copy c of n goes to piece c * pieces // n, and all copies are equally large.
        ends = -(-np.arange(r["pieces"] + 1) * r["rows"] // r["pieces"])
        keys += range(first, first + r["pieces"])
        vectors += [[r[c] * part / r["rows"] for c in ("bytes", "tokens", "rows")] for part in np.diff(ends)]
        cut.append((r["group"], first, r["pieces"], r["rows"]))
        first += r["pieces"]
    placed = pack(np.array(vectors, float), shards)

    spark = docs.sparkSession
    homes = spark.createDataFrame([(int(k), int(s)) for k, s in zip(keys, placed)], "_item long, shard int")
    known = spark.createDataFrame(cut, "_group long, _from long, _pieces int, _rows long")
    dealt = docs.drop("shard").withColumn("_key", group).join(F.broadcast(known), F.col("_key") == F.col("_group"), "left")
    split = F.coalesce("_pieces", F.lit(1)) > 1
    copies = dealt.where(~split).withColumn("_copy", F.lit(0).cast("long"))
    if any(pieces > 1 for _, _, pieces, _ in cut):
        copies = copies.unionByName(number_within(dealt.where(split), ["_key"], "doc_id", "_copy"))
    piece = F.col("_from") + F.floor(F.col("_copy") * F.col("_pieces") / F.col("_rows"))
    homed = copies.withColumn("_home", F.coalesce(piece, F.pmod("_key", F.lit(BUNDLES))))
    return homed.join(F.broadcast(homes), F.col("_home") == F.col("_item")).drop(
        "_key", "_group", "_from", "_pieces", "_rows", "_copy", "_home", "_item"
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the gapless row number within its shard.

    They come last, in place of columns of these names.
    """
    docs = docs.drop("shard", "slot")
    return number_within(assign_shards(docs, shards), ["shard"], "doc_id", "slot").select(*docs.columns, "shard", "slot")
