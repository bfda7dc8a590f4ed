"""Benchmark passages in documents against a plain search for every window."""

import re

import numpy as np

from medledger.llm import decontaminate
from medledger.llm.decontaminate import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def windows(text, size=10):
    w = words(text)
    return {tuple(w[i : i + min(size, len(w))]) for i in range(max(1, len(w) - size + 1))} if w else set()


def plain(text, items):
    """Hit words and items of one text by comparing every window at every place."""
    w, hit, found = words(text), set(), set()
    by_size = {}
    for item, item_text in items:
        for window in windows(item_text):
            by_size.setdefault(len(window), {}).setdefault(window, set()).add(item)
    for size, own in by_size.items():
        for i in range(len(w) - size + 1):
            for item in own.get(tuple(w[i : i + size]), ()):
                hit.update(range(i, i + size))
                found.add(item)
    return len(w), len(hit), sorted(str(x) for x in found if x is not None)


def check(documents, benchmark):
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    rows = decontaminate.find_passages(documents, benchmark).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert (r["leaks"]["n_words"], r["leaks"]["n_hit"], r["leaks"]["items"]) == plain(r["text"], items)
    return rows


def test_real_tables(spark, odd_dir):
    read = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet")
    rows = check(read("documents"), read("benchmark"))
    assert any(r["leaks"]["n_hit"] for r in rows)


# Made-up texts: short items, repeated and nameless items, overlaps, gaps and ties.
ITEMS = [
    (1, "One two three four five six seven eight nine ten eleven twelve"),
    (2, "lone"),
    (3, "été À-b"),
    (3, "two three four"),
    (None, "ghost words"),
    (4, None),
    (5, " .,! "),
    (6, "a a a a a a a a a a a a"),
]
TEXTS = [
    None,
    "",
    "!?",
    "one TWO three, four five six seven eight nine ten eleven twelve thirteen",
    "zero one two three four five six seven eight nine",
    "alone lone\nlone",
    "été a b Été À b",
    "ghost words, ghost word",
    "a " * 30 + "b " + "a " * 9,
    "two three four " * 400,
]


def test_odd_rows_and_blocks(spark, monkeypatch):
    benchmark = spark.createDataFrame(ITEMS, "item_id int, text string")
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * 2, "doc_id int, text string, items string")
    whole = sorted(str(r) for r in check(documents, benchmark))
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 40)
    assert sorted(str(r) for r in check(documents, benchmark)) == whole
    plan = decontaminate.find_passages(documents, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1  # earlier blocks are done with
    check(documents.limit(0), benchmark)
    check(documents, benchmark.limit(0))


def test_passages_are_cut_out_and_rows_stay(spark):
    benchmark = spark.createDataFrame([(1, "benchmark question with secret answer")], "item_id int, text string")
    documents = spark.createDataFrame(
        [(1, "Before. Benchmark question, with secret answer! After.", "a"), (2, None, "b"), (3, "clean", "c")],
        "doc_id int, text string, leaks string",
    )
    left = decontaminate.remove_passages(documents, benchmark)
    assert left.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: "Before. ! After.", 2: None, 3: "clean"}


def test_index_finds_all_places():
    rng = np.random.default_rng(7)
    for size, n in ((2, 50), (3, 300), (9, 1000)):
        text = rng.integers(0, size, n)
        phrases = np.array([text[i : i + 4] for i in range(0, n - 4, 5)])
        which, at = FmIndex(text, size).search(phrases)
        expected = {(p, i) for p, x in enumerate(phrases) for i in range(n - 3) if (text[i : i + 4] == x).all()}
        assert set(zip(which.tolist(), at.tolist(), strict=True)) >= expected
        assert len(which) == len(set(zip(which.tolist(), at.tolist(), strict=True)))
