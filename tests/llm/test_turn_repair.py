"""Conversation repair against a search over all edit sequences, on short conversations made up here."""

import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import turn_repair

GRAMMAR = re.compile(r"(s?(ua)+)?")


def search(speakers, faults):
    """Least (cost, audit) over all edits, by trying them in order of cost."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, made = heapq.heappop(queue)
        if at == len(speakers) and GRAMMAR.fullmatch(made):
            return cost, audit
        nexts = [("I", 3, at, made + s) for s in "ua"]
        if at < len(speakers):
            extra = 3 if faults[at] == "truncated" else 0
            nexts.append(("D", 4, at + 1, made))
            if faults[at] not in ("blank", "duplicate"):
                nexts += [("R", 3 + extra, at + 1, made + s) for s in "ua"]
                if speakers[at]:
                    nexts.append(("K", extra, at + 1, made + speakers[at]))
        for kind, price, then, result in nexts:
            # only beginnings of the grammar lead on
            if re.fullmatch(r"s?(ua)*u?", result):
                heapq.heappush(queue, (cost + price, audit + kind, then, result))


@pytest.mark.parametrize("seed", range(6))
def test_repair_is_the_cheapest_and_first(seed):
    pick = random.Random(seed)
    for _ in range(60):
        n = pick.randrange(0, 6)
        speakers = [pick.choice(["u", "a", "u", "a", "s", "t", ""]) for _ in range(n)]
        faults = [pick.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        cost, edits = turn_repair.cheapest_edits(speakers, faults)
        assert (cost, "".join(e[0] for e in edits)) == search(speakers, faults), (speakers, faults)


def test_faults():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", " \n"), ("assistant", "so"), ("assistant", "Yes! \n"), ("assistant", " \n"), ("tool", "so")]
    assert turn_repair.turn_faults(turns) == [None, "duplicate", "blank", "truncated", None, "blank", "truncated"]


def test_conversations_with_odd_rows(spark):
    # made-up chat turns
    rows = [
        (1, 2, "user", "And then?"), (1, 0, "user", "What is it?"), (1, 1, "assistant", "A lamp."), (1, 5, "assistant", "Nothing."),
        (2, 0, "assistant", None), (3, None, None, "Who?"), (3, None, "assistant", "Me."), (None, 0, "user", "Alone."),
    ]
    df = spark.createDataFrame(rows, "conversation long, turn long, role string, text string").withColumns({c: F.lit(1) for c in ("rows", "made", "cost", "audit")})
    got = {r.conversation: r for r in turn_repair.repair_conversations(df).collect()}
    assert (got[1].gaps, got[1].cost, got[1].audit) == (2, 0, "KKKK")
    assert (got[2].blank, got[2].cost, got[2].audit, got[2].repaired) == (1, 4, "D", [])
    assert (got[3].gaps, got[3].illegal, got[3].audit) == (0, 1, "RK")
    assert [tuple(m) for m in got[3].repaired] == [("user", "Who?"), ("assistant", "Me.")]
    assert (got[None].cost, got[None].audit, [m.text for m in got[None].repaired]) == (3, "KI", ["Alone.", ""])
    assert turn_repair.repair_conversations(df.limit(0)).count() == 0


def test_long_conversation():
    turns = [(i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(4000)]
    del turns[501], turns[1500]
    got = turn_repair.repair(turns)
    assert got["gaps"] == 2 and got["cost"] == 6 and len(got["repaired"]) == 4000
