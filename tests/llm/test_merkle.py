"""Proofs of membership against a tree built in plain Python."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from medledger.llm import merkle


def manifest(documents):
    """Proofs, checked against documents half of which are made to lose their line breaks."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    half = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(half, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    received = {"received": merkle.digest_of([*fields, text])}
    found = merkle.prove(documents, merkle.digest_of([*fields, F.col("text")]), "source", "doc_id", received)
    found = found.withColumn("folded", merkle.fold(F.col("received"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")), "folded", F.col("folded") == F.col("root")
    ).collect()


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and each node's siblings as (before, after) from the bottom up."""
    steps = [[] for _ in nodes]
    level = [(n, [i]) for i, n in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    steps[i].append(("".join(n for n, _ in run[:at]), "".join(n for n, _ in run[at + 1 :])))
        level = [(h(*(n for n, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], steps


def plain(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(r, r["text"]) for r in groups[s]]) for s in names]
    root, above = climb([subroot for subroot, _ in trees])
    for name, (subroot, steps), top in zip(names, trees, above, strict=True):
        for r, path in zip(groups[name], steps, strict=True):
            path, text = path + top, r["text"]
            if text is not None and crc32(str(r["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf(r, text)
            for before, after in path:
                node = h(before, node, after)
            proof = h(*(b + a for b, a in path))
            yield r["doc_id"], leaf(r, r["text"]), subroot, root, proof, node, node == root


SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 28, "é": 9, None: 4, "": 1, "Z": 3}, {f"s{i}": 2 for i in range(11)}])
def test_small_trees(spark, sizes):
    rows, at = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            at += 1
            rows.append((at * 37 % 1009, [None, "", "two\nlines", "plain é"][at % 4], "en" if at % 3 else None, source, at % 5 or None))
    documents = spark.createDataFrame(rows, SHAPE)
    assert sorted(map(tuple, manifest(documents.repartition(4)))) == sorted(plain(documents.collect()))


def test_real_documents(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = manifest(documents)
    assert sorted(map(tuple, found)) == sorted(plain(documents.collect()))
    assert {r[-1] for r in found} == {True, False}


def test_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "x", 0), (1, "x", 0), (1, "y", 0), (None, None, 0)], "id long, text string, path int")
    digest = merkle.digest_of([rows.id, rows.text])
    found = merkle.prove(rows, digest, "text", "id").withColumn("again", merkle.fold("leaf", "path")).collect()
    assert len(found) == 4 and all(r["again"] == r["root"] for r in found)
    assert merkle.prove(rows.limit(0), digest, "text", "id").count() == 0
