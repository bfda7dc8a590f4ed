"""Readers, writers and storage locations."""

from medledger.sources.tables import read_table, table_exists
from medledger.sources.storage import new_work_dir, work_root

__all__ = ["read_table", "table_exists", "new_work_dir", "work_root"]
