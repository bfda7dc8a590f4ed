"""SimHash groups against a comparison of all pairs."""

import numpy as np
import xxhash

from medledger.llm import simhash
from medledger.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id of every row's group, by flooding over all pairs."""
    ids, values = [i for i, _ in prints], np.array([p for _, p in prints], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    group = np.arange(len(ids))
    while True:
        new = np.array([group[row].min() for row in near])
        if (new == group).all():
            break
        group = new
    return [min((ids[j] for j in np.flatnonzero(group == g) if ids[j] is not None), default=None) for g in group]


def check(documents):
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    expected = sorted(map(str, zip(*zip(*prints, strict=True), plain_groups(prints), strict=True))) if rows else []
    found = simhash.near_duplicates(documents).collect()
    assert sorted(str((r[0], r[1] % 2**64, r[2])) for r in found) == expected
    return found


def test_real_tables(spark, odd_dir):
    found = check(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    assert len({r["component_id"] for r in found}) < len(found)


def test_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [None, "", " \n", "one", "One", "one two three", base, base + " end", base.upper(), "x\x85y z\x0bq r s", base * 9]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "one", "x"), (None, base, "y"), (None, "alone here", "y")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, fingerprint string")
    check(documents)
    check(documents.limit(0))


def test_tiles_lose_no_link(monkeypatch, spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40)
    prints = {int(c) for c in centres}
    for c in centres[:20]:  # chains of steps of up to four bits
        for _ in range(30):
            c ^= int(np.bitwise_or.reduce(1 << rng.integers(0, 63, 4)))
            prints.add(int(c))
    monkeypatch.setattr(simhash, "TILE", 32)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "p bigint"), 4)
    roots = dict(map(tuple, connected_components(links).collect()))
    order = sorted(prints)
    expected = plain_groups([(p, p) for p in order])
    assert [roots.get(p, p) for p in order] == expected


def test_components_of_a_long_path(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(500, 400), (7, 7)], "a long, b long"))
    roots = dict(map(tuple, connected_components(links).collect()))
    assert roots == {i: 0 for i in range(201)} | {400: 400, 500: 400}
