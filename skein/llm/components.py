"""Connected components of a link table, by alternating star contractions.

Every round hangs the neighbours of each node on their smallest member, first
the larger neighbours, then the smaller ones.  Links stay linear in number, no
task ever needs all links of one node together, and the table shrinks to one
link per node after a number of rounds logarithmic in the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import written


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.bit_xor(F.xxhash64("high", "low")), F.lit(0)).alias("sign"),
    ).first()
    return row["n"], row["sign"]


def _contract(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    larger = (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )
    smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
    hung = larger.join(smallest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return hung.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node except each component's smallest.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter.  ``component`` is the smallest node reachable.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    links = written(links.distinct(), "links")
    state = _state(links)
    while state[0]:
        links = written(_contract(links), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
