"""Repair of conversation structure: the cheapest edits that make roles alternate.

A conversation is sound if an optional system turn is followed by pairs of a user
and an assistant turn.  Each turn may be kept, given another role or deleted, and
empty turns may be inserted.  A shortest path over (turn, last role) finds the
edits.  Its weights are single integers: the high digits carry the cost, and the
low digits spell the edits, one digit a letter in alphabetical order with zeros
behind the last one.  So the smallest integer is the cheapest repair, and among
equally cheap ones the first in the alphabet, prefixes before longer ones.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDITS = " DIKR"  # delete, insert, keep, rerole; an edit's place is its digit
BITS = 3  # a digit's width
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns end with so far
ALLOWED = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The role an inserted or reroled turn takes after each of them.
EXPECTED = ["user", "user", "assistant", "user"]
BLANKS = r"[^\x20\x09-\x0D]"
RESULT = "cost long, audit string, turns array<int>, roles array<string>"


def _forced(state: int) -> int:
    return ALLOWED[state, EXPECTED[state][0]]


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair.

    ``initials`` has a character per turn, the first of its role; ``faults`` has
    'x' for turns that must go, 't' for truncated ones and '-' for the others.
    """
    # At most one insertion pays off before each turn, and two at the end.
    width = BITS * (2 * len(initials) + 4)

    def first(edit: str, cost: int, rest: int) -> int:
        """The weight of an edit followed by ``rest``, whose letters move down one digit."""
        letters = (EDITS.index(edit) << width - BITS) + ((rest & (1 << width) - 1) >> BITS)
        return ((rest >> width) + cost << width) + letters

    def with_insertions(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(b, first("I", 2, best[_forced(s)])) for s, b in enumerate(best)]
        return best

    never = 10 * (len(initials) + 1) << width
    best = with_insertions([0, never, never, 0])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        weights = []
        for state in range(4):
            options = [first("D", 3, best[state])]
            if fault != "x":
                late = int(fault == "t")
                options.append(first("R", 2 + late, best[_forced(state)]))
                if (state, initial) in ALLOWED:
                    options.append(first("K", late, best[ALLOWED[state, initial]]))
            weights.append(min(options))
        best = with_insertions(weights)
    digits = [best[START] >> at & (1 << BITS) - 1 for at in range(width - BITS, -1, -BITS)]
    return best[START] >> width, "".join(EDITS[d] for d in digits if d)


def _remaining(initials: str, audit: str) -> tuple[list[int], list[str | None]]:
    """For each turn of the repaired conversation, its place in the old one (-1: new) and new role."""
    turns, roles, at, state = [], [], 0, START
    for edit in audit:
        if edit != "D":
            turns.append(-1 if edit == "I" else at)
            roles.append(None if edit == "K" else EXPECTED[state])
            state = ALLOWED[state, initials[at]] if edit == "K" else _forced(state)
        at += edit != "I"
    return turns, roles


def _repair(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    edits = [(i, *cheapest_edits(i, f)) for i, f in zip(initials, faults)]
    return pd.DataFrame(
        [(cost, audit, *_remaining(i, audit)) for i, cost, audit in edits], columns=["cost", "audit", "turns", "roles"]
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and repair.

    Returns conv_id; ``gaps``, the turn numbers missing between the first and the
    last; the turns that are ``blank``, ``duplicate`` (role and text seen earlier)
    or ``truncated`` (not ending in a full stop, question or exclamation mark),
    each counted under the first that holds; ``illegal``, the neighbours whose
    roles may not follow each other; ``cost`` and ``audit`` of the repair; and
    ``repaired``, its turns as (role, text).

    Blank and duplicate turns are always deleted (3); a new role or an inserted
    turn costs 2, and a truncated turn that stays costs 1.  Turns go by number,
    nulls first, then by role and text.  A null role or text counts as one blank;
    a role other than system, user and assistant never stays.  An empty table
    gives no rows; other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    # All turns of a conversation end up in one row, so one shuffle serves the window and the groups.
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", "b").when(F.row_number().over(seen) > 1, "d").when(~last.isin(".", "!", "?"), "t").otherwise("-")
    )
    initial = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    grouped = (
        rows.withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text", F.col("fault") == "d", "fault", initial.alias("initial")))).alias("turns"),
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
        )
        .withColumn("initials", F.concat_ws("", "turns.initial"))
        .withColumn("faults", F.translate(F.concat_ws("", "turns.fault"), "bd", "xx"))
    )
    follows = F.transform(
        F.sequence(F.lit(1), F.length("initials") - 1), lambda i: F.col("initials").substr(i, F.lit(2)).isin("su", "ua", "au")
    )
    illegal = F.when(F.length("initials") > 1, F.size(F.filter(follows, lambda legal: ~legal))).otherwise(0)
    repaired = F.transform(
        F.arrays_zip("edits.turns", "edits.roles"),
        lambda e: F.struct(
            F.coalesce(e["roles"], F.get("turns.role", e["turns"])).alias("role"),
            F.coalesce(F.get("turns.text", e["turns"]), F.lit("")).alias("text"),
        ),
    )
    return grouped.withColumn("edits", F.pandas_udf(_repair, RESULT)("initials", "faults")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"),
        "edits.cost", "edits.audit", repaired.alias("repaired"),
    )
