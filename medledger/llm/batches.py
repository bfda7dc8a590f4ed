"""Helpers for operators that work on Arrow batches of text.

Spark bounds the batches it hands to Python by rows and bytes; Python's own objects for
words and tokens take far more room than the text, so operators walk a batch in slices
of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices with about ``max_bytes`` of text each.

    A single longer text is a slice of its own; an empty batch gives no slice.
    """
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths.astype(np.int64)) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    start = 0
    for end in [*cuts.tolist(), batch.num_rows]:
        yield batch.slice(start, end - start)
        start = end


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, NULL as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def utf8_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8, NULL as the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(
    rows: DataFrame, text_col: str, name: str, kind: str, make: Callable[[], Callable[[list[str]], pa.Array]]
) -> DataFrame:
    """``rows`` with a last column ``name`` of SQL type ``kind``, computed from the texts.

    ``make`` runs on the executors, once a task; the function it returns turns texts
    (NULL as empty) into values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = make()
        for batch in batches:
            for part in text_slices(batch, text_col):
                yield part.append_column(name, values_of(texts_of(part, text_col)))

    nullable = StructType([StructField(f.name, f.dataType) for f in rows.schema])
    return rows.mapInArrow(run, StructType([*nullable, *StructType.fromDDL(f"`{name}` {kind}")]))
