"""Conversation repair against an exhaustive search over edits.  All turns here are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from medledger.llm import conversations

SHAPE = "conv_id long, turn long, role string, text string"
GOOD = re.compile(r"(s?(ua)+)?\Z")
SPACE = " \t\n\v\f\r"


def faults(turns):
    seen = set()
    for role, text in turns:
        rest = text.rstrip(SPACE)
        yield "blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else ""
        seen.add((role, text))


def plain(turns):
    """Cost, audit letters and result of the cheapest repair, by trying edits in order of cost and letters."""
    told = list(faults(turns))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, made = heapq.heappop(heap)
        if at == len(turns) and GOOD.match(roles):
            return cost, audit, "\n".join(made)
        state = (at, roles[-1:], bool(roles))
        if state in done or len(audit) > len(turns) + 3:
            continue
        done.add(state)
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new[0], (*made, f"{new}:")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, made))
            if told[at] not in ("blank", "duplicate"):
                more = cost + 3 * (told[at] == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (role[:1] or "?"), (*made, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 3, audit + "R", at + 1, roles + new[0], (*made, f"{new}:{text}")))
        heap = [x for x in heap if re.match(r"s?(ua)*u?\Z", x[3])]
        heapq.heapify(heap)


def expected(rows):
    groups = {}
    for conv, turn, role, text in rows:
        role, text = (" " if v is None else v for v in (role, text))
        groups.setdefault(conv, []).append((turn is not None, turn or 0, role, text))
    for conv, turns in groups.items():
        turns.sort()
        numbers = {n for known, n, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        turns = [t[2:] for t in turns]
        told = list(faults(turns))
        initials = [role[:1] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        cost, audit, text = plain(turns)
        counts = [told.count(k) for k in ("blank", "duplicate", "truncated")]
        yield conv, gaps, *counts, illegal, cost, audit, sha256(text.encode()).hexdigest()


def found(spark, rows):
    reports, turns = conversations.repair(spark.createDataFrame(rows, SHAPE).repartition(3))
    digests = {r["conversation"]: r["sha256"] for r in conversations.digests(turns).collect()}
    return [(*r, digests.get(r["conversation"], sha256(b"").hexdigest())) for r in reports.collect()]


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0]))


@pytest.mark.parametrize("block", [1, 2, 3, 1000])
def test_cheapest_repair(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "And then", " ", "", None, "Really? \n", "One.\ntwo", "é."]
    rows = [
        (conv or None, rng.choice([None, turn, turn, turn + 1]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{turn} said.")
        for conv in range(60)
        for turn in range(rng.randrange(1, 9))
    ]
    assert by_id(found(spark, rows)) == by_id(expected(rows))


def test_good_conversations_stay(spark):
    rows = [(1, i, r, f"{i}.") for i, r in enumerate(["system", "user", "assistant", "user", "assistant"])]
    assert [r[1:8] for r in found(spark, rows)] == [(0, 0, 0, 0, 0, 0, "KKKKK")]
    assert found(spark, rows[:0]) == []


def test_long_conversation(spark):
    rows = [(7, i, ["user", "assistant"][i % 2], f"{i}." if i % 11 else "same.") for i in range(4500)]
    (row,) = found(spark, rows)
    assert row[3] == 4500 // 11 + 1 - 2 and len(row[7].replace("I", "")) == 4500
