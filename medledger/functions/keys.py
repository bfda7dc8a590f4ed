"""Hospital-qualified keys.

Raw ids such as ``TRN000001234`` repeat across hospitals, so every id that leaves its
hospital's extract is qualified with the source tag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qualified_key(raw, source, sep: str = "-") -> Column:
    """``raw + '-' + source``; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) is used on purpose: it propagates NULL, so a row
    with a missing id never gets a key that looks valid.
    """
    return F.concat(_col(raw), F.lit(sep), _col(source))


def prefixed_key(raw, source, prefixes: Mapping[str, str], default: str) -> Column:
    """Provider-style key: a per-hospital prefix in front of the raw id.

    ``prefixes`` maps a source tag to its prefix; any other tag, NULL included, takes
    ``default``.  NULL when the raw id is NULL.
    """
    src = _col(source)
    prefix = F.lit(default)
    for tag, value in reversed(list(prefixes.items())):
        prefix = F.when(src == F.lit(tag), F.lit(value)).otherwise(prefix)
    return F.concat(prefix, _col(raw))


def row_digest(columns: Sequence[str]) -> Column:
    """Hex SHA-256 of all values of a row; rows have the same one only if they are equal."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256)
