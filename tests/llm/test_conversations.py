"""Conversation repair against a search through all edits.  The turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from skein.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost long, turns string"


def all_repairs(initials: str, faults: str):
    """(cost, letters) of every repair with at most two insertions in a row."""
    gaps = ["", "u", "a", "ua", "au"]
    choices = [["D"] if f == "x" else ["D", "Ru", "Ra", "K"] for f in faults]
    for edits in product(*choices):
        for added in product(gaps, repeat=len(initials) + 1):
            roles, letters, cost = added[0], "I" * len(added[0]), 2 * len(added[0])
            for initial, fault, edit, more in zip(initials, faults, edits, added[1:]):
                roles += {"D": "", "K": initial}.get(edit, edit[-1]) + more
                letters += edit[0] + "I" * len(more)
                cost += {"D": 3, "R": 2, "K": 0}[edit[0]] + (fault == "t" and edit != "D") + 2 * len(more)
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, letters


def test_the_cheapest_edits_equal_a_search_through_all():
    rng = random.Random(1)
    for length in (0, 1, 2, 3, 3, 3, 3, 3, 3):
        initials = "".join(rng.choices("suax", k=length))
        faults = "".join(rng.choices("--tx", k=length))
        assert cheapest_edits(initials, faults) == min(all_repairs(initials, faults)), (initials, faults)


def test_a_long_conversation_is_repaired_whole():
    assert cheapest_edits("s" + "ua" * 3000 + "a", "-" * 6002) == (2, "K" * 6001 + "IK")


@pytest.fixture(scope="module")
def repaired(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),  # sound
        (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "No end"),  # repeated, gaps, truncated
        (3, None, None, None), (3, None, "user", " \t"),  # nothing but blanks
        (4, 0, "assistant", "First!"), (4, 1, "tool", "x."), (5, 0, "", "No role."),
        (6, 2, "assistant", "Second. \n"), (6, 1, "user", "First."),
    ]
    rows = spark.createDataFrame([(*t, 1, "k") for t in turns], SCHEMA).repartition(3)
    return {r["conv_id"]: r for r in repair_conversations(rows).collect()}


def test_faults_are_counted_once_each(repaired):
    counts = {i: tuple(r)[1:8] for i, r in repaired.items()}
    assert counts[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts[2] == (2, 0, 1, 1, 1, 4, "KDK")
    assert counts[3] == (0, 2, 0, 0, 1, 6, "DD")
    assert counts[4] == (0, 0, 0, 0, 1, 4, "RR")
    assert counts[5] == (0, 0, 0, 0, 0, 3, "D")
    assert counts[6] == (0, 0, 0, 0, 0, 0, "KK")


def test_repaired_turns_follow_the_edits(repaired):
    assert [tuple(t) for t in repaired[2]["repaired"]] == [("user", "Why?"), ("assistant", "No end")]
    assert repaired[3]["repaired"] == []
    assert [t["role"] for t in repaired[4]["repaired"]] == ["user", "assistant"]
    assert [tuple(t) for t in repaired[6]["repaired"]] == [("user", "First."), ("assistant", "Second. \n")]


def test_an_empty_table_has_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
