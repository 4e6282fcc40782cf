"""Conversation repair against an exhaustive search; all conversations are made up for the test."""

import heapq

import numpy as np

from immolake.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, mark string, conversation int, place int"


def cheapest(marks):
    """Cost and edits by trying states in order of cost, then edits (Dijkstra)."""
    heap, done = [(0, "", 0, "")], set()
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(marks) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(heap, (cost + 5, audit + "I", i, after[last]))
        if i < len(marks):
            fault, role = divmod(turns.MARKS.index(marks[i]), 4)
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
            if fault < 2:
                role = "suax"[role]
                heapq.heappush(heap, (cost + 5 * fault + 1, audit + "R", i + 1, after[last]))
                if role == after[last] or (role == "s" and not last):
                    heapq.heappush(heap, (cost + 5 * fault, audit + "K", i + 1, role))


def test_edits_are_the_cheapest_and_first_in_order():
    random = np.random.default_rng(5)
    for n in [*range(12)] * 20 + [40, 70, 100, 150]:
        marks = "".join(random.choice(list(turns.MARKS), n, p=[0.1, 0.3, 0.3, 0.02] + [0.28 / 12] * 12))
        assert turns.plan(marks) == cheapest(marks), marks


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One?"), (2, 1, "user", "Two."), (2, 1, "user", "Two."), (2, 3, "assistant", "no end"),
        (3, None, None, None), (None, 0, "assistant", "Alone."), (None, 1, "assistant", "é."),
    ]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    plans, repaired = turns.repair(table)
    found = {r.conversation.conv_id: r for r in plans.collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 0, 1, 1, 2, 5, "KRDD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "RK"),
    }
    texts = sorted((r.conversation.conv_id or 0, r.at, r.role, r.text) for r in repaired.collect())
    assert texts == [
        (0, 0, "user", "Alone."), (0, 1, "assistant", "é."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One?"), (2, 1, "assistant", "Two."),
    ]


def test_a_long_conversation_keeps_its_order(spark):
    n = turns.RUN + 100
    table = spark.range(n).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('turn ', id, '.') text")
    plans, repaired = turns.repair(table)
    assert [(r.cost, r.audit) for r in plans.collect()] == [(0, "K" * n)]
    assert [r.text for r in repaired.orderBy("at").collect()] == [f"turn {i}." for i in range(n)]


def test_no_turns(spark):
    plans, repaired = turns.repair(spark.createDataFrame([], SCHEMA))
    assert plans.count() == repaired.count() == 0
    assert turns.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
