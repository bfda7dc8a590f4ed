"""CSV drops on hand-written files."""

from __future__ import annotations

import pytest
from medledger.sources.landing import read_drops


def drop(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def claim(columns, **values):
    return ",".join(values.get(c, "") for c in columns)


def test_a_file_with_other_columns_fails(spark, tmp_path):
    drop(tmp_path / "in/a.csv", "x,z", "1,2")
    with pytest.raises(Exception, match="no header with the expected columns"):
        read_drops(spark, str(tmp_path), "in", ["x", "y"]).collect()
