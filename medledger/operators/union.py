"""Combining per-hospital extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_sources(frames: DataFrame | Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """Stack extracts, keeping duplicates.

    By default columns bind by name, and a column missing from one extract is an
    error; ``by_name=False`` binds by position, which silently swaps reordered
    columns and exists only for extracts known to share a layout.
    """
    if isinstance(frames, DataFrame):
        return frames
    frames = list(frames)
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), frames)
    return reduce(lambda a, b: a.union(b), frames)
