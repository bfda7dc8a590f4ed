"""Repairing the structure of chat conversations at the least cost.

A well-formed conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, an assistant's last.  Four edits lead there: Keep a turn,
give it another role (Rerole), Delete it, or Insert an empty one.  Blank and repeated turns
must go; a turn that breaks off costs more to keep.

The cheapest edits are a shortest path through a small graph whose weights are plain
integers: the high digits carry the cost, the low ones spell the edits, one fixed-width
place for each turn, filled up with zeros at its end.  The least integer thus has the lowest
cost and, among equals, the edits that come first in the alphabet; nothing else decides.

A long conversation is cut into blocks.  Each block works out its cheapest edits for every
role that may stand before and after it, and the same search then runs over blocks instead of
turns.  A task holds one block's turns, or a few numbers for each block of a conversation.

Results for unusual rows: a NULL role or text counts as one space, so such a text is blank;
turns without a number come first; turns that share a number are ordered by role and text,
copies side by side; turns of a NULL conversation form one conversation; an empty table gives
empty results.  Columns other than the four named ones are not carried over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.ranks import group_key, ranked
from medledger.sources.storage import new_work_dir

#: Turns of a conversation that one task looks at together.
BLOCK = 1000
#: What edits cost, and what keeping a turn that breaks off adds.
REROLE, DELETE, INSERT, BROKEN = 3, 4, 3, 3

#: What precedes a turn: nothing, a system, user or assistant turn; or the conversation is over.
NOTHING, SYSTEM, USER, ASSISTANT, OVER = range(5)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Edits in alphabetical order, after the zero that fills up places.
_LETTERS = " DIKR"
#: Edits per turn: up to two insertions, then one for the turn itself.
_PLACES, _LETTER_BITS = 3, 3
_TURN_BITS = _PLACES * _LETTER_BITS
#: Bits that tell the ways through a block apart.
_WAY_BITS = 5


class Edge(NamedTuple):
    enter: int
    leave: int
    cost: int
    digits: int


def _number(letters: str) -> int:
    value = 0
    for letter in letters.ljust(_PLACES):
        value = value << _LETTER_BITS | _LETTERS.index(letter)
    return value


def _edges(turn: str, fault: str) -> list[Edge]:
    """Ways past a turn with this initial and fault: ``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none; no turn is the end."""
    found = []
    for enter in _NEXT:
        state = enter
        for added in range(_PLACES):
            before, cost = "I" * added, added * INSERT
            if not turn:
                if state in (NOTHING, ASSISTANT):
                    found.append(Edge(enter, OVER, cost, _number(before)))
            else:
                found.append(Edge(enter, state, cost + DELETE, _number(f"{before}D")))
                if fault not in "bd":
                    cost += BROKEN * (fault == "t")
                    found.append(Edge(enter, _NEXT[state], cost + REROLE, _number(f"{before}R")))
                    role = _INITIALS.get(turn)
                    if role == _NEXT[state] or (role == SYSTEM and state == NOTHING):
                        found.append(Edge(enter, role, cost, _number(f"{before}K")))
            state = _NEXT[state]
    return found


EDGES = {(turn, fault): _edges(turn, fault) for turn in "sua?" for fault in "bdt-"} | {("", ""): _edges("", "")}


def cheapest(steps: list[Iterable[Edge]], bits: int, start: int) -> dict[int, int]:
    """The least weight of a path through all steps from ``start``, by where it ends."""
    total = at = bits * len(steps)
    best = {start: 0}
    for edges in steps:
        at -= bits
        reached: dict[int, int] = {}
        for enter, leave, cost, digits in edges:
            if enter in best:
                weight = best[enter] + (cost << total) + (digits << at)
                if leave not in reached or weight < reached[leave]:
                    reached[leave] = weight
        best = reached
    return best


def _digits(weight: int, bits: int, n: int) -> list[int]:
    return [weight >> bits * i & (1 << bits) - 1 for i in reversed(range(n))]


def _spelled(weight: int, n: int) -> str:
    """The edits of ``n`` turns, ``_PLACES`` characters each."""
    return "".join(_LETTERS[d] for d in _digits(weight, _LETTER_BITS, n * _PLACES))


def _ways(initials: str, faults: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a block for every role before and after it, numbered in alphabetical order."""
    steps = [EDGES[turn] for turn in zip(initials, faults, strict=True)] + [EDGES["", ""]] * last
    found, total = [], _TURN_BITS * len(steps)
    for enter in [NOTHING] if first else _NEXT:
        for leave, weight in cheapest(steps, _TURN_BITS, enter).items():
            found.append({"enter": enter, "leave": leave, "cost": weight >> total, "edits": _spelled(weight, len(steps))})
    order = {edits: i for i, edits in enumerate(sorted({way["edits"] for way in found}))}
    return [way | {"way": order[way["edits"]]} for way in found]


def _illegal(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


_WAYS = "array<struct<enter: int, leave: int, cost: bigint, edits: string, way: int>>"


def _blocks(placed: DataFrame) -> DataFrame:
    """One row per block: the initials and faults of its turns, and the cheapest ways through it."""
    turns = placed.select(
        "key",
        "conversation",
        "size",
        "rank",
        F.expr(f"rank div {BLOCK}").alias("block"),
        F.xxhash64("role", "text").alias("seen"),
        F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("broken"),
    )
    # A text may recur in every block, so blocks first agree on where it stands first.
    texts = turns.groupBy("key", "seen", "block").agg(F.min("rank").alias("first"))
    texts = texts.selectExpr("key", "seen", "block", "min(first) over (partition by key, seen) as earliest")
    fault = F.when(F.col("blank"), "b").when(F.col("rank") > F.col("earliest"), "d").when(F.col("broken"), "t").otherwise("-")
    initial = F.when(F.col("initial").isin(*_INITIALS), F.col("initial")).otherwise("?")
    told = turns.join(texts, ["key", "seen", "block"]).withColumn("turn", F.struct("rank", initial.alias("initial"), fault.alias("fault")))
    blocks = told.groupBy("key", "conversation", "size", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return blocks.select(
        "key",
        "conversation",
        "block",
        F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.fault", "").alias("faults"),
        (F.col("block") == 0).alias("first"),
        ((F.col("block") + 1) * BLOCK >= F.col("size")).alias("last"),
    ).withColumn("ways", F.udf(_ways, _WAYS, useArrow=True)("initials", "faults", "first", "last"))


def _route(blocks: list[dict]) -> dict:
    """The cheapest way through each block of a conversation, its cost, and the illegal pairs of neighbours."""
    weight = cheapest([[Edge(*way) for way in b["ways"]] for b in blocks], _WAY_BITS, NOTHING)[OVER]
    state, route = NOTHING, []
    for b, number in zip(blocks, _digits(weight, _WAY_BITS, len(blocks)), strict=True):
        route.append({"block": b["block"], "enter": state, "way": number})
        state = next(way["leave"] for way in b["ways"] if way["enter"] == state and way["way"] == number)
    ends = "".join(b["ends"] for b in blocks)
    illegal = sum(b["illegal"] for b in blocks) + sum(_illegal(ends[i : i + 2]) for i in range(1, len(ends) - 1, 2))
    return {"cost": weight >> _WAY_BITS * len(blocks), "illegal": illegal, "route": route}


_ROUTE = "struct<cost: bigint, illegal: bigint, route: array<struct<block: bigint, enter: int, way: int>>>"


def _made(enter: int, edits: str, initials: str) -> list[dict]:
    """For every turn of a block: roles of the turns inserted before it, the edit, and the new role if it changes."""
    state, found = enter, []
    for at in range(0, len(edits), _PLACES):
        letters, added, role = edits[at : at + _PLACES].strip(), [], None
        for letter in letters:
            if letter == "K":
                state = _INITIALS[initials[at // _PLACES]]
            elif letter != "D":
                state = _NEXT[state]
                if letter == "I":
                    added.append(_ROLES[state])
                else:
                    role = _ROLES[state]
        found.append({"added": added, "kept": bool(letters) and letters[-1] in "KR", "role": role})
    return found


_MADE = "array<struct<added: array<string>, kept: boolean, role: string>>"


class Repair(NamedTuple):
    """``reports``: ``conversation, gaps, blank, duplicate, truncated, illegal, cost, audit``, one row each.

    ``turns``: ``conversation, place, role, text`` of the repaired conversations; ``place`` sorts them.
    """

    reports: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repair:
    """Find the faults of every conversation and the cheapest edits that mend its structure.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles cannot
    follow each other, and ``audit`` has the edits' initials in order.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "conversations")
    rows = turns.select(
        group_key(conversation).alias("key"),
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    )
    placed = ranked(rows, "key", [F.col("turn"), F.col("role"), F.col("text")], "rank", "size")
    _blocks(placed).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def faults(kind: str) -> Column:
        return F.sum(F.length(F.regexp_replace("faults", f"[^{kind}]", ""))).alias("_" + kind)

    # Edits stay with their blocks; what meets for a conversation is a few numbers a block.
    short = F.struct(
        "block",
        F.transform("ways", lambda w: F.struct(w["enter"], w["leave"], w["cost"], w["way"])).alias("ways"),
        F.concat(F.substring("initials", 1, 1), F.expr("right(initials, 1)")).alias("ends"),
        F.udf(_illegal, "bigint", useArrow=True)("initials").alias("illegal"),
    )
    found = blocks.groupBy("key", "conversation").agg(*map(faults, "bdt"), F.sort_array(F.collect_list(short)).alias("blocks"))
    found.withColumn("found", F.udf(_route, _ROUTE, useArrow=True)("blocks")).drop("blocks").write.parquet(f"{folder}/routes")
    routes = spark.read.parquet(f"{folder}/routes")

    taken = routes.select("key", F.inline("found.route")).join(blocks, ["key", "block"])
    way = F.filter("ways", lambda w: (w["enter"] == F.col("enter")) & (w["way"] == F.col("way")))[0]
    taken = taken.select("key", "conversation", "block", "enter", "initials", way["edits"].alias("edits"))

    letters = F.sort_array(F.collect_list(F.struct("block", F.replace("edits", F.lit(" "), F.lit("")).alias("edits"))))
    audits = taken.groupBy("key").agg(F.array_join(letters["edits"], "").alias("audit"))
    numbers = placed.groupBy("key", "turn").agg(F.lit(1)).groupBy("key")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    reports = routes.join(audits, "key").join(gaps, "key")
    reports = reports.selectExpr(
        "conversation", "gaps", "_b as blank", "_d as duplicate", "_t as truncated", "found.illegal", "found.cost", "audit"
    )

    made = F.udf(_made, _MADE, useArrow=True)("enter", "edits", "initials")
    edits = taken.select("key", "conversation", "block", F.posexplode(made).alias("at", "made"))
    edits = edits.select("key", "conversation", F.expr(f"block * {BLOCK} + at").alias("rank"), "made.*", F.col("made.role").alias("new"))
    joined = edits.drop("role").join(placed.select("key", "rank", "role", "text"), ["key", "rank"], "left")
    added = F.transform("added", lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    own = F.when(F.col("kept"), F.array(F.struct(F.coalesce("new", "role").alias("role"), "text"))).otherwise(F.array())
    repaired = joined.select("conversation", "rank", F.posexplode(F.concat(added, own)).alias("at", "turn"))
    return Repair(reports, repaired.select("conversation", F.struct("rank", "at").alias("place"), "turn.role", "turn.text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conversation, sha256`` of each repaired conversation, written as lines of ``role:text``.

    A digest takes its text in order, so a conversation streams through one task, which holds
    no more than a batch of it.
    """
    kind = turns.schema["conversation"].dataType
    lines = turns.select(group_key("conversation").alias("key"), "conversation", "place", F.concat_ws(":", "role", "text").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: str, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": [key], "sha256": [digest.hexdigest()]})

        current, digest = None, None
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for key, line in zip(keys, batch.column("line").to_pylist(), strict=True):
                if key != current:
                    if digest:
                        yield row(current, digest)
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
        if digest:
            yield row(current, digest)

    found = lines.repartition("key").sortWithinPartitions("key", "place").select("key", "line").mapInArrow(run, "key string, sha256 string")
    # The key is "=" and the id, or "-" for none.
    return found.select(F.when(F.col("key") != "-", F.expr("substring(key, 2)")).cast(kind).alias("conversation"), "sha256")
