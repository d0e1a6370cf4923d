"""The cheapest repairs of short conversations, against every possible list of edits."""

from __future__ import annotations

import itertools
import re

from tickhouse.llm.conversation_repair import SYMBOLS, repair, repaired_conversations


def _cheapest(signature):
    """Over all lists of kept, renamed and deleted messages with up to three new ones between any two."""
    best = None
    for edits in itertools.product("KRD", repeat=len(signature)):
        if any(s in "bd" and e != "D" for s, e in zip(signature, edits)):
            continue
        for inserts in itertools.product(range(3), repeat=len(signature) + 1):
            audit = "".join("I" * n + e for n, e in itertools.zip_longest(inserts, edits, fillvalue=""))
            cost = sum({"K": 0, "R": 2, "D": 3}[e] + (s.isupper() and e != "D") for s, e in zip(signature, edits)) + 2 * sum(inserts)
            if best is not None and (cost, audit) >= best:
                continue
            # Renamed and new messages may have either role.
            roles = "".join("I" * n + (s.lower() if e == "K" else "I" if e == "R" else "")
                            for n, e, s in itertools.zip_longest(inserts, edits, signature, fillvalue=""))
            if re.fullmatch("(s?([uI][aI])+)?", roles):
                best = cost, audit
    return best


def test_repairs_are_the_cheapest():
    for length in range(4):
        for signature in map("".join, itertools.product(SYMBOLS if length < 3 else "suaUb", repeat=length)):
            found = repair(signature)
            assert (found.cost, found.audit) == _cheapest(signature), signature


def test_long_conversations_take_one_walk():
    found = repair("s" + "ua" * 100_000 + "u")
    assert (found.cost, found.audit[-2:], len(found.rows)) == (2, "KI", 200_003)


def test_messages_after_the_repair(spark):
    # Messages made up for the test.
    rows = [(1, 4, "user", "And now?"), (1, None, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello"),
            (2, 1, "tool", None), (3, 1, None, "Who?"), (3, 5, "assistant", "Me.\t")]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in repaired_conversations(messages).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (0, 0, 1, 1, 1, 6, "KKDKKI")
    assert [tuple(m) for m in one.repaired] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello"), ("user", "And now?"), ("assistant", "")]
    assert (got[2].blank, got[2].cost, got[2].audit, got[2].repaired) == (1, 3, "D", [])
    assert (got[3].gaps, got[3].illegal, got[3].audit) == (3, 1, "RK") and got[3].repaired[0].role == "user"
