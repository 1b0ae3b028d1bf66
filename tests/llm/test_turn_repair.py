"""Repair of conversations against a search over all edits.  All turns are made up for the tests."""

import heapq
import random

import pytest

from tabsight.llm.turn_repair import PART_TURNS, repaired_parts

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Dijkstra's search for the smallest (cost, audit) over (role, text, fault) rows."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, top, kept = heapq.heappop(queue)
        if at == len(rows) and top in ("", "a"):
            return cost, audit, list(kept)
        if (at, top) in done:
            continue
        done.add((at, top))
        new = NEXT[top][-1]
        heapq.heappush(queue, (cost + 2, audit + "I", at, new, (*kept, (NAMES[new], ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, top, kept))
            if fault in ("none", "truncated"):
                cost += fault == "truncated"
                heapq.heappush(queue, (cost + 2, audit + "R", at + 1, new, (*kept, (NAMES[new], text))))
                if role[:1] and role[:1] in NEXT[top]:
                    heapq.heappush(queue, (cost, audit + "K", at + 1, role[0], (*kept, (role, text))))


def repair(spark, rows, schema="conv_id long, turn long, role string, text string"):
    """Per conversation: cost, audit, what came in and what is left."""
    out = {}
    for r in sorted(repaired_parts(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r["part"]):
        cost, audit, turns, left = out.get(r["conv_id"], (0, "", [], []))
        out[r["conv_id"]] = (r["cost"], audit + r["audit"], turns + [(t["role"], t["text"], t["fault"]) for t in r["turns"]],
                             left + [(t["role"], t["text"]) for t in r["repaired"]])
    return out


def test_equals_a_search_over_all_edits(spark):
    draw = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", None], ["", " \n", "Yes.", "No", "Why? ", None]
    rows = [(i, draw.choice([None, *range(6)]), draw.choices(roles, (1, 4, 4, 1, 1))[0],
             draw.choice([*texts, f"Text {draw.random()}.", f"Open {draw.random()}"]))
            for i in range(150) for _ in range(draw.randrange(1, 9))]
    found = repair(spark, rows)
    assert len(found) == 150
    for cost, audit, turns, left in found.values():
        assert (cost, audit, left) == cheapest(turns)


def test_one_long_conversation_spans_several_parts(spark):
    draw = random.Random(4)
    last = PART_TURNS + 100
    rows = [(1, i, draw.choices(("user", "assistant"), (1 + i % 2 * 4, 5 - i % 2 * 4))[0], f"Turn {i % 900}" + "." * (i % 7 > 0))
            for i in range(last)]
    assert len(repaired_parts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()) == 2
    cost, audit, turns, left = repair(spark, rows)[1]
    assert len(turns) == last and sum(t[2] == "duplicate" for t in turns) > 100
    assert (cost, audit, left) == cheapest(turns)


@pytest.mark.parametrize("turns, audit, left", [
    ([("user", "Hi."), ("assistant", "Hello.")], "KK", [("user", "Hi."), ("assistant", "Hello.")]),
    ([("assistant", "Hello.")], "IK", [("user", ""), ("assistant", "Hello.")]),
    ([("user", "Hi."), ("user", "Hi."), ("assistant", "Hello.")], "KDK", [("user", "Hi."), ("assistant", "Hello.")]),
    ([("system", "Be kind."), ("user", "Hi.")], "KKI", [("system", "Be kind."), ("user", "Hi."), ("assistant", "")]),
])
def test_single_faults(spark, turns, audit, left):
    found = repair(spark, [(1, i, *t) for i, t in enumerate(turns)])[1]
    assert (found[1], found[3]) == (audit, left)


def test_odd_tables(spark):
    schema = "part string, conv_id string, copy int, turn int, role string, text string, audit int"
    rows = [("p", None, 1, None, "user", "x" * 300_000 + ".", 7), ("p", None, 1, 2, "assistant", "Yes.", 7)]
    assert repair(spark, rows, schema)[None][1] == "KK"
    assert repair(spark, [], schema) == {}
