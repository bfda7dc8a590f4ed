"""Reusable DataFrame operators."""

from medledger.operators.history import (
    HistorySpec,
    apply_batch,
    as_of,
    change_log,
    current_rows,
    first_load,
    upsert,
)
from medledger.operators.reduce import latest_per_key
from medledger.operators.union import union_sources

__all__ = [
    "HistorySpec",
    "apply_batch",
    "as_of",
    "change_log",
    "current_rows",
    "first_load",
    "latest_per_key",
    "union_sources",
    "upsert",
]
