"""Mixing sources with temperature weights, each source dealt out in permuted blocks.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they come).  The exponent is bisected to the
flattest mixture that stays within a target entropy and a limit on how often a
document may repeat; tiny sources do not hold back the others but are capped.  Weights then become token budgets: whole passes over a
source, and for the rest as many of its hashed blocks as fill the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_if_small
from skein.llm.storage import written

BLOCKS = 4096
SEED = 17
MAX_REPEATS = 2.0
# Sources with this share of all tokens together may hit the limit without stopping the others.
TINY_SHARE = 0.01
# Each pass over the source totals settles this many levels of the bisection.
LEVELS_PER_PASS, PASSES = 4, 5


def count_tokens(text: Column) -> Column:
    """Words between blanks, tabs and line breaks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _block() -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(BLOCKS))


def solve_exponent(
    totals: DataFrame, target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS
) -> float:
    """The smallest exponent whose mixture is no flatter than allowed.

    ``totals`` has ``tokens`` (positive) per source.  ``target_entropy`` is in
    nats; ``max_repeats`` limits how often a source is passed over while the most
    plentiful one is passed over once, but for the scarcest sources that hold
    TINY_SHARE of all tokens.
    """
    row = totals.agg(F.sum("tokens"), F.max("tokens")).first()
    if not row[0]:
        return 1.0
    all_tokens, most = row
    share = F.col("tokens") / F.lit(float(all_tokens))
    low, high, cuts = 0.0, 1.0, 2**LEVELS_PER_PASS

    def repeated(exponent: float) -> Column:
        """The share of tokens in sources that would be passed over too often."""
        passes = F.pow(F.lit(float(most)) / F.col("tokens"), F.lit(1 - exponent))
        return F.sum(F.when(passes > (math.inf if max_repeats is None else max_repeats * (1 + 1e-9)), share).otherwise(0.0))

    def too_flat(exponent: float, mass: float, log_mass: float, over: float) -> bool:
        entropy = math.log(mass) - exponent * log_mass / mass
        return (target_entropy is not None and entropy > target_entropy) or over > TINY_SHARE

    for _ in range(PASSES):
        tries = [low + (high - low) * i / cuts for i in range(cuts)]
        sums = totals.agg(
            *[F.sum(F.pow(share, F.lit(a))) for a in tries],
            *[F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in tries],
            *[repeated(a) for a in tries],
        ).first()
        flat = [a for i, a in enumerate(tries) if too_flat(a, *sums[i::cuts])]
        if not flat:  # the flattest mixture tried is allowed
            return low
        low, high = max(flat), max(flat) + (high - low) / cuts
    return high


def source_plan(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = MAX_REPEATS,
    budget_tokens: int | None = None,
) -> DataFrame:
    """(source, weight, passes, whole_passes, cut_block) per source.

    Without ``budget_tokens`` the mixture is as large as it takes to use every
    document at least once, and no source is passed over more than ``max_repeats``
    times.  Sources without tokens get weight 0 and one pass.
    """
    blocks = written(
        docs.select("source", _block().alias("block"), count_tokens(F.col("text")).alias("tokens"))
        .groupBy("source", "block")
        .agg(F.sum("tokens").alias("tokens")),
        "source-blocks",
    )
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = solve_exponent(totals.where("tokens > 0"), target_entropy, max_repeats)
    row = totals.where("tokens > 0").agg(
        F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent))).alias("mass"),
        F.max(F.pow(F.col("tokens").cast("double"), F.lit(1 - exponent))).alias("scale"),
    ).first()
    mass, scale = row["mass"] or 1.0, row["scale"] or 1.0
    budget = scale * mass if budget_tokens is None else float(budget_tokens)
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / mass).otherwise(0.0)
    weighted = totals.withColumn("weight", weight).withColumn(
        "passes", F.when(F.col("tokens") > 0, F.round(F.col("weight") * budget / F.col("tokens"), 9)).otherwise(1.0)
    )
    if budget_tokens is None and max_repeats is not None:
        weighted = weighted.withColumn("passes", F.least("passes", F.lit(float(max_repeats))))
    sofar = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    filled = blocks.select(
        F.col("source").alias("_source"), "block", F.coalesce(F.sum("tokens").over(sofar), F.lit(0)).alias("before")
    )
    rest = (F.col("passes") - F.floor("passes")) * F.col("tokens")
    cuts = (
        filled.join(broadcast_if_small(weighted), F.col("_source").eqNullSafe(F.col("source")))
        .groupBy("source")
        .agg(F.max(F.when(F.col("before") < rest, F.col("block") + 1)).alias("cut_block"))
        .withColumnRenamed("source", "_source")
    )
    return weighted.join(cuts, F.col("_source").eqNullSafe(F.col("source"))).select(
        "source", "weight", "passes", F.floor("passes").alias("whole_passes"), F.coalesce("cut_block", F.lit(0)).alias("cut_block")
    )


def mix(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` repeated or thinned to the mixture's budgets.

    Adds ``epoch`` (0 for a document's first use) and ``position`` (0 to 1), in
    place of columns of these names: reading the rows by position runs through
    every source at its weight, in a new order in each pass.  Budgets are met to
    within one block, 1/4096 of a source.  A null source is a source of its own;
    rows that repeat a doc_id are used alike.  ``limits`` are those of ``source_plan``.
    """
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("epoch", "position")]
    return _uses(docs, **limits).select(*kept, "epoch", "position")


def repeat_documents(docs: DataFrame, **limits) -> DataFrame:
    """The same rows as ``mix`` with the columns of ``docs`` only, all as they were."""
    return _uses(docs, **limits).select("_doc.*")


def _uses(docs: DataFrame, **limits) -> DataFrame:
    """Each use of a document, held whole in ``_doc``, with ``epoch`` and ``position``."""
    plan = broadcast_if_small(written(source_plan(docs, **limits).withColumnRenamed("source", "_source"), "source-plan"))
    uses = F.col("whole_passes") + F.when(F.col("_block") < F.col("cut_block"), 1).otherwise(0)
    dealt = docs.select(F.struct("*").alias("_doc"), "doc_id", "source", _block().alias("_block"))
    dealt = dealt.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_uses", uses.cast("int"))
    dealt = dealt.where("_uses > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)))
    order = F.pmod(F.xxhash64("doc_id", "epoch", F.lit(SEED)), F.lit(1 << 30)) / float(1 << 30)
    length = F.least(F.lit(1.0), F.col("passes") - F.col("epoch"))
    return dealt.withColumn("position", (F.col("epoch") + order * length) / F.col("passes"))
