"""Repair of conversations against a search of all edits. All turns here are made up for the test."""

import itertools
import random
import re

import pytest

from parkcast.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def every_repair(codes: str):
    """Cost and letters of every repair that costs no more than deleting all turns."""
    most = 2 * len(codes)

    def go(at, roles, cost, audit):
        if cost > most:
            return
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        for role in "ua":
            yield from go(at, roles + role, cost + 5, audit + "I")
        if at < len(codes):
            code = codes[at]
            yield from go(at + 1, roles, cost + 2, audit + "D")
            if code != "-":
                extra = 5 if code.isupper() else 0
                yield from go(at + 1, roles + code.lower(), cost + extra, audit + "K")
                for role in "ua":
                    yield from go(at + 1, roles + role, cost + 1 + extra, audit + "R")

    return go(0, "", 0, "")


@pytest.mark.parametrize("length", range(6))
def test_cheapest_and_first_of_all_repairs(length):
    rng = random.Random(length)
    patterns = list(itertools.product("suaSUAxX-", repeat=length))
    for codes in map("".join, patterns if len(patterns) < 800 else rng.sample(patterns, 150)):
        assert cheapest_edits(codes) == min(every_repair(codes)), codes


def test_long_conversation():
    assert cheapest_edits("s" + "ua" * 50_000 + "u") == (2, "K" * 100_001 + "D")


def test_faults_and_repaired_turns(spark):
    rows = [
        # A gap, a blank turn, an unfinished one, a repeated one.
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 3, "assistant", " \t"), (1, 4, "assistant", "Hello!"),
        (1, 5, "user", "And"), (1, 6, "assistant", "Hello!"),
        # Wrong roles; a null turn comes first.
        (2, None, "user", "One."), (2, 4, "user", "Two."), (2, None, None, None),
        (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS nth", "2 AS cost")
    listed = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, listed).collect()}
    assert set(found) == {1, 2, 3, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDKDD")
    assert [tuple(x) for x in one.repaired] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello!")]
    assert (found[2].gaps, found[2].blank, found[2].illegal, found[2].cost, found[2].audit) == (0, 1, 2, 3, "DKR")
    assert [x.role for x in found[2].repaired] == ["user", "assistant"]
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(turns.limit(0)).count() == 0
