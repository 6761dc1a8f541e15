"""Mixtures of sources of very different sizes.  The documents are made for the tests."""

from __future__ import annotations

import math

import pytest

from skein.llm.mixing import mix, solve_exponent, source_plan

SCHEMA = "doc_id long, text string, source string, epoch string, passes int"


def sources(spark, sizes: dict[str | None, int]):
    names = [s for s, n in sizes.items() for _ in range(n)]
    return spark.createDataFrame([(i, "one two three four", s, "own", 1) for i, s in enumerate(names)], SCHEMA).repartition(3)


def test_a_tiny_source_does_not_set_the_exponent(spark):
    plans = [
        {r["source"]: (r["weight"], r["passes"]) for r in source_plan(sources(spark, sizes), max_repeats=2.0).collect()}
        for sizes in ({"a": 800, "b": 400, None: 200}, {"a": 800, "b": 400, None: 200, "tiny": 2})
    ]
    for name in ("a", "b", None):
        assert plans[0][name][1] == pytest.approx(plans[1][name][1], abs=0.02)
    assert plans[1]["tiny"][1] == pytest.approx(2.0) and max(p for _, p in plans[1].values()) <= 2.0
    assert plans[0][None][1] == pytest.approx(2.0, abs=0.01) and plans[0]["a"][1] == pytest.approx(1.0)


@pytest.mark.parametrize("target", [0.9, 1.05])
def test_the_mixture_meets_a_target_entropy(spark, target):
    sizes = {"a": 900, "b": 90, "c": 10}
    totals = spark.createDataFrame([(4 * n,) for n in sizes.values()], "tokens long")
    exponent = solve_exponent(totals, target_entropy=target, max_repeats=None)
    powers = [n**exponent for n in sizes.values()]
    assert -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers) == pytest.approx(target, abs=1e-3)


def test_uses_follow_the_plan(spark):
    docs = sources(spark, {"a": 900, "b": 300})
    plan = {r["source"]: r["passes"] for r in source_plan(docs).collect()}
    uses = {r["source"]: r["count"] for r in mix(docs).groupBy("source").count().collect()}
    assert uses["a"] == 900 and uses["b"] == pytest.approx(300 * plan["b"], rel=0.02)
