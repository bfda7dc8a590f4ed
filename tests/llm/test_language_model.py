"""Language-model scores: exact word counts, seating by its expectation, and held-out probability."""

import math
import re
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from medledger.llm import language_model, queries


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check_counts(found, rows, learn):
    """``n_tokens, n_known, train_tokens`` and ``base_score`` of all ``rows`` (id, text) by plain counting."""
    count = Counter(t for i, text in rows if learn(i) for t in tokens(text))
    n, v = sum(count.values()), len(count)
    expected = {}
    for i, text in rows:
        base = sum(math.log10((count[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens(text))
        expected.setdefault(i, []).append((len(tokens(text)), sum(count[t] > 0 for t in tokens(text)), n, pytest.approx(base)))
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) in expected[r["doc_id"]]
        assert r["score"] < 0


@pytest.mark.parametrize("bucket", [50, 1 << 22])
def test_odd_rows(spark, monkeypatch, bucket):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket)
    texts = [None, "", " \t\n", "One two ONE x", "É é one\x0bTWO", "two " * 300, "x" * 5000, "one two three " * 40]
    rows = [(i % 11, t) for i, t in enumerate(texts * 4)] + [(None, "one two")]
    documents = spark.createDataFrame([(i, t, "?") for i, t in rows], "doc_id int, text string, slice string")
    found = language_model.score(documents.repartition(5), F.col("doc_id") % 3 != 0).collect()
    check_counts(found, rows, lambda i: i is not None and i % 3 != 0)


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    found = language_model.score(documents, F.lit(False)).collect()
    assert {r["doc_id"]: r["score"] for r in found} == {1: 0.0, 2: 0.0} and not any(r["train_tokens"] for r in found)
    assert language_model.score(documents.limit(0), F.lit(True)).count() == 0


def test_buckets_do_not_share_a_task(spark):
    met = language_model._met(spark.range(640).selectExpr("id % 64 as bucket"), 64)
    assert met.groupBy(F.spark_partition_id()).agg(F.count_distinct("bucket").alias("n")).where("n = 1").count() == 64


def test_repeated_numbers_take_little_room():
    values = np.random.default_rng(1).choice(np.float32([0.2, 1.7333, 5.0667, 91.4]), 50_000)
    packed = language_model._pack_repeated(values)
    assert np.array_equal(language_model._unpack_repeated(packed, "<f4"), values)
    assert len(packed) < 0.5 * len(language_model._pack(values))


def test_long_text_in_pieces():
    text = b"word " * 900_000 + b"end"
    pieces = list(language_model._pieces(text))
    assert len(pieces) > 3 and b"".join(p for p, _ in pieces) == text and [last for _, last in pieces].index(True) == len(pieces) - 1
    whole, split = language_model.word_hashes([text])[0], language_model.word_hashes([p for p, _ in pieces])[0]
    assert np.array_equal(whole, split)


def test_tables_follow_their_expectation(monkeypatch):
    """With one word in each restaurant, which the parent is sure of, seats only follow the prior."""

    @cache
    def expected(n):
        if n == 1:
            return 1.0
        before = expected(n - 1)
        return before + (language_model.STRENGTH + language_model.DISCOUNT * before) / (language_model.STRENGTH + n - 1)

    monkeypatch.setattr(language_model, "SWEEPS", 80)
    monkeypatch.setattr(language_model, "UNSETTLED", 40)
    many = 20_000
    for n in (1, 2, 3, 6):
        customers, ones = np.full(many, n), np.ones(many)
        average, tables = language_model.seat(customers, np.arange(many), ones, np.ones(many, int), np.random.default_rng(n))
        assert tables.min() >= 1 and tables.max() <= n
        assert average.mean() == pytest.approx(expected(n), rel=0.02)


def test_a_sweep_moves_every_customer(monkeypatch):
    """The customers of a frequent word spread over as many tables as expected within a few sweeps."""
    monkeypatch.setattr(language_model, "SWEEPS", 12)
    many, n = 200, 1000
    customers, ones = np.full(many, n), np.ones(many)
    average, _ = language_model.seat(customers, np.arange(many), ones, np.ones(many, int), np.random.default_rng(1))
    expected = 1.0
    for seated in range(1, n):
        expected += (language_model.STRENGTH + language_model.DISCOUNT * expected) / (language_model.STRENGTH + seated)
    assert average.mean() == pytest.approx(expected, rel=0.15)


def test_seating_takes_room_for_its_customers_only():
    """Words that are done in a turn leave nothing behind but their own tables."""
    customers = np.arange(20_000) % 64 + 1
    many, ones = np.arange(len(customers)), np.ones(len(customers))
    tracemalloc.start()
    try:
        language_model.seat(customers, many, ones, np.ones(len(customers), int), np.random.default_rng(1))
        assert tracemalloc.get_traced_memory()[1] < 5 * 8 * customers.sum()
    finally:
        tracemalloc.stop()


def test_real_documents(spark, medium_dir):
    found = queries.language_model_scores(spark, medium_dir).collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()]
    held_out = {r["doc_id"] for r in found if r["held_out"]}
    check_counts(found, rows, lambda i: i not in held_out)
    own = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in own) > 0.85 * sum(r["base_score"] for r in own)
