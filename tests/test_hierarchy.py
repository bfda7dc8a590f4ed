"""Descent of deep and circular hierarchies."""

from __future__ import annotations

from medledger.operators.hierarchy import descend


def test_seventy_levels_and_a_way_back(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(70, 0)], "parent int, child int").coalesce(1)
    starts = spark.createDataFrame([(0, 0)], "start int, node int").coalesce(1)
    assert sorted(tuple(r) for r in descend(links, starts).collect()) == [(0, i, i) for i in range(71)]
