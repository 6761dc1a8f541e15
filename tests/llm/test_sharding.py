"""Shards of equal size that keep equal texts together.  The texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from skein.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string, rank int"


def texts(hot_copies: int) -> list[str | None]:
    rng = random.Random(6)
    prose = [" ".join(rng.choices(["one", "three", "seven", "eleven"], k=rng.randint(1, 300))) for _ in range(1500)]
    long = ["long " * 4000] * 2 + ["text " * 3000] * 3
    return prose + long + [None, ""] * 8 + ["copied again and again " * 40] * hot_copies


@pytest.mark.parametrize("hot_copies", [0, 2, 700])
def test_groups_stay_whole_unless_they_outgrow_a_shard(spark, hot_copies):
    docs = list(enumerate(texts(hot_copies)))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA).repartition(4)
    rows = shard_documents(table, 8).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows if r["text"]) == sorted((i, t) for i, t in docs if t)
    size, homes, copies = defaultdict(int), defaultdict(set), defaultdict(int)
    for r in rows:
        text = r["text"] or ""
        size[r["shard"]] += len(text) + 1
        homes[text].add(r["shard"])
        copies[text] += 1
    total = sum(size.values())
    assert max(size.values()) - min(size.values()) < total / 8 / 100
    for text, shards in homes.items():
        share = max(copies[text] * (len(text) + 1) / total, copies[text] / len(docs), copies[text] * len(text.split()) / total * 4)
        assert len(shards) == 1 or share > 1 / 8, (text[:20], shards)
    for shard in size:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
