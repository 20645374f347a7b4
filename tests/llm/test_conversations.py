"""Cheapest repairs against a search over all edits."""

import heapq
from itertools import product as choices

import numpy as np

from parcelwatch.llm import conversations
from parcelwatch.llm.conversations import FAULTS, apply_edits, cheapest_edits, compress, repair

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def searched(messages):
    """Cost and edits of the best repair of (role initial, fault) pairs, cheapest and ASCII-least first."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(messages) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        ways = [(3, "I", at, AFTER[last, r]) for r in "ua" if (last, r) in AFTER]
        if at < len(messages):
            role, fault = messages[at]
            ways.append((4, "D", at + 1, last))
            if fault in ("none", "truncated"):
                more = 3 * (fault == "truncated")
                ways += [(more, "K", at + 1, AFTER[last, role])] if (last, role) in AFTER else []
                ways += [(more + 3, "R", at + 1, AFTER[last, r]) for r in "ua" if (last, r) in AFTER]
        for more, edit, *to in ways:
            heapq.heappush(heap, (cost + more, edits + edit, *to))


def symbols(messages):
    return "".join(chr(ord("A") + 4 * "sua-".index(role) + FAULTS.index(fault)) for role, fault in messages)


def test_edits_equal_a_search():
    kinds, rng = list(choices("sua-", FAULTS)), np.random.default_rng(4)
    made = [[kinds[k] for k in rng.integers(0, 16, n)] for n in [*range(12)] * 12] + [[kinds[4], kinds[8]] * 60 + [kinds[4]] * 41]
    assert cheapest_edits([symbols(m) for m in made]) == [searched(m) for m in made]


def test_grammar_can_be_expanded():
    rng = np.random.default_rng(6)
    lines = [rng.integers(0, 3, n) for n in (0, 1, 2, 50, 400)] + [np.zeros(99, np.int64)]
    rules, short = compress(lines, 3)
    spell = lambda s: [s] if s < 3 else [*spell(rules[s - 3][0]), *spell(rules[s - 3][1])]
    assert rules and [[x for s in line for x in spell(s)] for line in short] == [line.tolist() for line in lines]


def test_repaired_messages(spark, monkeypatch):
    """Made-up messages: nulls, gaps, a repeated one, one without an end, and a conversation in several pieces."""
    monkeypatch.setattr(conversations, "_PIECE", 2)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"), (1, 5, "user", "So"), (1, 6, "assistant", "Yes."),
        (2, None, "user", "What?"), (2, None, None, None), (None, 3, "assistant", "Here."), (3, 9, "tool", " "),
    ]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, symbols string, place int")
    report, messages = repair(table.repartition(3))
    got = {row.conv_id: tuple(row)[1:] for row in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (2, 0, 1, 1, 1, 7, "KKDKKK"), 2: (0, 1, 0, 0, 1, 7, "DKI"), None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D")}
    mended = sorted((tuple(row) for row in messages.collect()), key=lambda row: (row[0] or 0, row[1]))
    assert mended == [
        (None, 0, "user", ""), (None, 1, "assistant", "Here."),
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"), (1, 3, "user", "So"), (1, 4, "assistant", "Yes."),
        (2, 0, "user", "What?"), (2, 1, "assistant", ""),
    ]
    assert all(table.count() == 0 for table in repair(table.limit(0)))
