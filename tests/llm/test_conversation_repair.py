"""Repairs against a search over all edits; all turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from barcast.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def plain(rows):
    """Columns after conv_id for one conversation's (turn, role, text), by trying edits from the cheapest on."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    todo, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, turns = heapq.heappop(todo)
        shape = "".join(role[:1] or "-" for role, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            break
        if (at, shape) in done or not re.fullmatch("s?(ua)*u?", shape):
            continue
        done.add((at, shape))
        if at < len(rows):
            (_, role, text), fault = rows[at], faults[at]
            heapq.heappush(todo, (cost + 2, audit + "D", at + 1, turns))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                heapq.heappush(todo, (cost + extra, audit + "K", at + 1, (*turns, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(todo, (cost + extra + 1, audit + "R", at + 1, (*turns, (other, text))))
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 5, audit + "I", at, (*turns, (role, ""))))
    numbers = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_search_over_all_edits(spark, seed):
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?\n ", "cut of", "cut", "", " \t", None, "é.", *(f"Text {i}." for i in range(9))]
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", None]
    conversations = {
        i: [(pick.choice([None, *range(9)]) if pick.random() < 0.3 else n, pick.choice(roles), pick.choice(texts)) for n in range(pick.randrange(8))]
        for i in range(250)
    }
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns] + [(None, 0, "user", "Lost.")]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "2 as fault")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in repair_conversations(frame, ids).collect()}
    assert got == {c: plain(turns) for c, turns in conversations.items()}


def test_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 1 and found[0]["cost"] == 0 and found[0]["audit"] == "K" * 30_000


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
