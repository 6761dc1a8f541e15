"""The pipeline's stages on odd rows and on columns named like those the operators use inside."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

NAMES = [
    "epoch", "position", "passes", "cut_block", "whole_passes", "weight", "tokens", "block", "n_words", "matches", "kept",
    "fingerprint", "component_id", "bytes", "rows", "group", "item", "bucket", "rank", "key", "spans",
]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in NAMES)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random prose with a junk text, near copies, a benchmark passage, and null and repeated ids."""
    rng = random.Random(7)

    def prose() -> str:
        common = ["the", "of", "and", "to", "in", "is"]
        return " ".join(rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices("aeilnorst", k=6)) for _ in range(120))

    texts = [(i, prose()) for i in range(120)]
    texts += [(None, texts[0][1]), (None, texts[1][1] + "x"), (None, prose()), (None, None), (200, ""), (201, "bad " * 90)]
    texts += [(5, "bad junk " * 60), (300, f"{prose()} {' '.join(f'quiz{i}' for i in range(12))} {prose()}")]
    return [(i, t, "en" if (i or 1) % 9 else None, f"s{(i or 0) % 3}", *[f"{n} {i}" for n in NAMES]) for i, t in texts]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    items = [("q1", " ".join(f"quiz{i}" for i in range(12)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_keeps_columns_and_decides_by_row(spark, rows, root):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    given = {tuple(r) for r in rows}
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, root)
        assert docs.columns[: len(before)] == before, name
        left[name] = [tuple(r)[: len(SCHEMA.split(", "))] for r in docs.collect()]
        assert set(left[name]) <= given, name
    good = left["quality rules"]
    assert {r[1] for r in rows} - {r[1] for r in good} == {None, "", "bad " * 90, "bad junk " * 60}
    assert sum(r[0] == 5 for r in good) == 1
    assert len(good) - len(left["near duplicates"]) == 2 and sum(r[0] is None for r in left["near duplicates"]) == 1
    assert {r[0] for r in left["near duplicates"]} - {r[0] for r in left["benchmark decontamination"]} == {300}
    assert set(left["shards"]) == set(left["source mixing"]) == set(left["benchmark decontamination"])


def test_an_empty_table_stays_empty(spark, rows, root):
    docs = spark.createDataFrame(rows[:1], SCHEMA).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0 and docs.columns[-2:] == ["shard", "slot"]
