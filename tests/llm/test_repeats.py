"""Removal of repeated strings against a count of all strings."""

from collections import Counter

from medledger.llm import repeats


def plain(texts, length=200):
    """Removed bytes, runs and rest of every text, by counting every string of the corpus."""
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                covered[i : i + length] = b"\x01" * length
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        yield len(t), sum(covered), runs, bytes(b for b, c in zip(t, covered, strict=True) if not c)


def check(documents):
    texts = [(r["text"] or "").encode() for r in documents.select("text").collect()]
    found = [tuple(r["repeats"]) for r in repeats.remove_repeats(documents).collect()]
    assert sorted(found) == sorted((n, m, k, bytearray(x)) for n, m, k, x in plain(texts))
    return found


def test_real_tables(spark, odd_dir):
    found = check(spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id % 4 = 0"))
    assert any(m for _, m, _, _ in found)


def test_odd_rows_and_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)
    line = "".join(chr(97 + i * i * 7 % 26) for i in range(260)) + "é"
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, line, f"one {line[:200]} two", f"{line[:199]}! and {line[50:249]}"]
    texts += [f"{i} {line[20:235]} {i * i} {'pq' * 90}" for i in range(30)] + [f"copy {line[::-1]}"] * 3
    documents = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id int, text string, text_spans string")
    check(documents.repartition(5))
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_line_shared_by_most_texts(spark, monkeypatch):
    """More pieces under one part than a bucket may hold: its strings are compared one by one."""
    monkeypatch.setattr(repeats, "MOST_ALIKE", 3)
    monkeypatch.setattr(repeats, "LEAVING", 2)
    line = "".join(chr(97 + i * i * 11 % 26) for i in range(70))
    around = ["".join(chr(97 + (i * i * k + i) % 26) for i in range(180)) for k in range(1, 41)]
    texts = [f"{a}{line}{b}" for a, b in zip(around, around[1:] + around[:1], strict=True)]
    texts += [texts[5], texts[6][40:300], f"{texts[7][:290]}!", line * 5]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = check(documents.repartition(12))
    assert sum(m > 0 for _, m, _, _ in found) >= 7
