"""Two time axes against timelines rebuilt after every load."""

from __future__ import annotations

import datetime as dt
import random

from medledger.operators import bitemporal

SHAPE = "id string, value string, day date"


def d(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def plain(loads):
    """Rows that any load's timeline holds, with the loads between which it did."""
    known, held, found = {}, {}, []
    for loaded, rows in loads:
        for key, value, day in rows:
            if key is not None and day is not None:
                days = known.setdefault(key, {})
                days[day] = max(days.get(day) or "", value or "") or None
        now = set()
        for key, days in known.items():
            order = sorted(days)
            now |= {(key, days[a], a, b) for a, b in zip(order, [*order[1:], None], strict=True)}
        found += [(*row, since, loaded) for row, since in held.items() if row not in now]
        held = {row: held.get(row, loaded) for row in now}
    return found + [(*row, since, None) for row, since in held.items()]


def apply(spark, loads, folder, again=False):
    history = None
    for i, (loaded, rows) in enumerate(loads):
        records = spark.createDataFrame(rows, SHAPE)
        if history is None:
            history = bitemporal.empty_history(records, "id", "value")
        for turn in range(1 + again):
            bitemporal.learn(history, records, "id", "value", "day", loaded).write.parquet(f"{folder}/{i}-{turn}")
            history = spark.read.parquet(f"{folder}/{i}-{turn}")
    return history


def test_late_record_shortens_but_does_not_replace(spark, tmp_path):
    loads = [(d(100), [("p", "Elm St", d(0)), ("p", "Oak St", d(30))]), (d(200), [("p", "Ash St", d(10))])]
    history = apply(spark, loads, tmp_path)

    def held(day, known):
        return [r["value"] for r in bitemporal.held_true(history, d(day), d(known)).collect()]

    assert held(20, 150) == ["Elm St"] and held(20, 200) == ["Ash St"]
    assert held(5, 250) == ["Elm St"] and held(40, 250) == ["Oak St"] and held(40, 99) == []


def test_many_late_records(spark, tmp_path):
    rng = random.Random(3)
    loads = [
        (d(1000 + i), [(rng.choice(["a", "b", None]), rng.choice(["x", "y", "é", None]), rng.choice([None, d(rng.randrange(9))])) for _ in range(n)])
        for i, n in enumerate([4, 9, 1, 6])
    ]
    history = apply(spark, loads, tmp_path, again=True)
    assert sorted(map(str, map(tuple, history.collect()))) == sorted(map(str, plain(loads)))
