"""Conversation repair against a search over all edits. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np

from ingot.llm import conversations
from ingot.llm.conversations import repair

SCHEMA = "conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _by_hand(rows):
    """The result for one conversation by trying every edit of every row."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    turns = [t for t, *_ in rows if t is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, spoken, inserts):
        """Cheapest (cost, edits, lines) from row ``i`` on, after ``spoken``, with so many inserts before the next row."""
        ways = [(0, "", ())] if i == len(rows) and spoken in ("", "a") else []
        for who in FOLLOWS[spoken].replace("s", "") if inserts else "":
            cost, edits, lines = best(i, who, inserts - 1)
            ways.append((cost + 2, "I" + edits, (f"{NAMES[who]}:", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, lines = best(i + 1, spoken, 3)
            ways.append((cost + 3, "D" + edits, lines))
            for who in FOLLOWS[spoken] if faults[i] in ("", "truncated") else "":
                cost, edits, lines = best(i + 1, who, 3)
                cost += faults[i] == "truncated"
                if who == role[:1]:
                    ways.append((cost, "K" + edits, (f"{role}:{text}", *lines)))
                elif who != "s":
                    ways.append((cost + 2, "R" + edits, (f"{NAMES[who]}:{text}", *lines)))
        return min(ways, key=lambda w: w[:2]) if ways else (10**9, "", ())

    for i in range(len(rows), 0, -1):  # from the end, so that no call goes deep
        for spoken in FOLLOWS:
            best(i, spoken, 3)
    cost, edits, lines = best(0, "", 3)
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *[faults.count(x) for x in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _made_up(n, most, seed=1):
    """Rows of ``n`` conversations with every fault, repeated turns and odd roles among them."""
    r = random.Random(seed)
    texts = ["Yes.", "No.", "And then", " \n", None, "", "Stop! ", "é…", "Why?\t", "1.", "2.", "3.", "4.", "5.", "6"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [(conv, r.choice([None, *range(12)]), r.choice(roles), r.choice(texts))
            for conv in range(n) for _ in range(r.randint(1, most))]


def _repaired(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    said = _made_up(400, 9) + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello.")]
    rows = _repaired(repair(spark.createDataFrame(said, SCHEMA).selectExpr("*", "1 as kind", "'x' as late")))
    assert rows == {conv: _by_hand([x for x in said if x[0] == conv]) for conv in {x[0] for x in said}}


def test_a_long_conversation_beside_short_ones(spark):
    long = [(-1, turn, role, text) for turn, (_, _, role, text) in enumerate(_made_up(90, 9, seed=2))]
    said = long + _made_up(20, 5, seed=3)
    rows = _repaired(repair(spark.createDataFrame(said, SCHEMA)))
    assert rows == {conv: _by_hand([x for x in said if x[0] == conv]) for conv in {x[0] for x in said}}


def test_conversations_without_rows(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    said = spark.createDataFrame([(2, 0, "user", "Hi.")], SCHEMA)
    nothing = hashlib.sha256(b"").hexdigest()
    rows = _repaired(repair(said, ids))
    assert rows[1] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert rows[2] == (0, 0, 0, 0, 0, 2, "KI", hashlib.sha256(b"user:Hi.\nassistant:").hexdigest())
    assert _repaired(repair(said.where("false"))) == {}
    assert _repaired(repair(said.where("false"), ids))[2] == rows[1]


def test_rules_do_not_change_the_repair():
    r = np.random.default_rng(1)
    kinds, of = r.integers(0, 9, 3000), np.sort(r.integers(0, 40, 3000))
    together = conversations.plan(kinds, of, 40)
    for conv in range(40):
        mine = of == conv
        alone = conversations.plan(kinds[mine], np.zeros(mine.sum(), np.int64), 1)
        assert alone[0] == together[0][conv]
        assert (alone[2] == together[2][mine]).all() and (alone[3] == together[3][mine]).all()
