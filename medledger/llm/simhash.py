"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the
text's word shingles.  Documents whose fingerprints differ in few bits are near-duplicates,
and groups are connected components of such pairs.

Every pair of distinct fingerprints is compared, without candidates that could miss one.
Fingerprints are sorted by their number of set bits, in all and per 16-bit part, and cut
into tiles of a few thousand.  Two fingerprints differ in at least as many bits as their
set bits differ in number, summed over the parts; so a pair of tiles whose ranges lie
further apart than the radius is skipped, and the more documents there are, the narrower
the tiles and the more pairs are skipped.  The other pairs are compared by exclusive-or
and bit counts in numpy.  A pair of tiles yields at most one link per fingerprint, however
many copies it holds, because links within it are first reduced to their components.

The number of comparisons grows with the square of the number of distinct fingerprints, at
about a billion a second on one core.

Results for unusual rows: a NULL or blank text has fingerprint zero, which links like any
other; a text of fewer words than a shingle is one shingle; repeated ids give repeated
rows; a NULL id is ignored when a group's smallest id is sought, and a group without any
other id has a NULL one; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import annotate, free_name
from medledger.llm.components import connected_components

#: Seed of the shingles' XXH64 hashes.
SEED = 42
#: Fingerprints of a tile, and rows of it that are compared with another tile at once.
TILE = 4096
STRIPE = 64
#: Parts in which joined tiles with one number of set bits are dealt to tasks.
DEALT = 8

_PARTS = [(16 * i, 0xFFFF) for i in range(3)]  # the fourth follows from the total


def simhash(text: str, shingle_words: int = 4) -> int:
    """The fingerprint of a text, as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    else:
        shingles = [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprint(
    documents: DataFrame, shingle_words: int = 4, text_col: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """``documents`` with a last column ``output``, the SimHash of the text as a bigint."""

    def make() -> Callable[[list[str]], pa.Array]:
        return lambda texts: pa.array([simhash(t, shingle_words) for t in texts], pa.int64())

    return annotate(documents, text_col, output, "bigint", make)


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots by node after joining the nodes ``a`` and ``b`` pairwise."""
    while True:
        x, y = parent[a], parent[b]
        if np.array_equal(x, y):
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def close_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between all fingerprints of two tiles (as unsigned integers) within ``distance`` bits.

    At most one link a fingerprint is returned; they connect what all links connect.
    """
    parent = np.arange(len(left) + len(right))
    for start in range(0, len(left), STRIPE):
        near = np.bitwise_count(left[start : start + STRIPE, None] ^ right[None, :]) <= distance
        if near.any():
            rows, columns = np.nonzero(near)
            parent = _merge(parent, rows + start, columns + len(left))
    nodes = np.flatnonzero(parent != np.arange(len(parent)))
    both = np.concatenate([left, right])
    return both[nodes], both[parent[nodes]]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted fingerprints in tiles, with the ranges of their set bits."""
    number, held = 0, []

    def tile(columns: list[np.ndarray]) -> pa.RecordBatch:
        nonlocal number
        number += 1
        counts = columns[1:]
        return pa.RecordBatch.from_pydict(
            {
                "tile": pa.array([(TaskContext.get().partitionId() << 32) + number]),
                "low": pa.array([[int(c.min()) for c in counts]], pa.list_(pa.int32())),
                "high": pa.array([[int(c.max()) for c in counts]], pa.list_(pa.int32())),
                "prints": pa.array([columns[0].tobytes()], pa.binary()),
            }
        )

    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = [np.concatenate(c) for c in zip(held, new, strict=True)] if held else new
        while len(held[0]) >= TILE:
            yield tile([c[:TILE] for c in held])
            held = [c[TILE:] for c in held]
    if held and len(held[0]):
        yield tile(held)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct numbers of the one column of ``prints``."""
    name = prints.columns[0]
    parts = [F.bit_count(F.shiftrightunsigned(name, shift).bitwiseAND(F.lit(mask))) for shift, mask in _PARTS]
    counts = [F.bit_count(name), *parts, F.bit_count(name) - sum(parts[1:], parts[0])]
    counted = prints.select(F.col(name), *(c.cast("int").alias(f"n{i}") for i, c in enumerate(counts)))
    order = [f"n{i}" for i in range(len(counts))]
    tiles = (
        counted.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_tiles, "tile bigint, low array<int>, high array<int>, prints binary")
        .checkpoint()
    )
    # A tile meets those that start at its own lowest number of set bits or up to `distance` above its highest.
    left = tiles.select(
        *(F.col(c).alias(f"a_{c}") for c in tiles.columns),
        F.explode(F.sequence(F.col("low")[0], F.col("high")[0] + distance)).alias("set_bits"),
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))))
    right = tiles.withColumns({"set_bits": F.col("low")[0], "part": F.pmod(F.xxhash64("tile"), F.lit(DEALT)).cast("int")})
    gaps = [
        F.greatest(F.col("low")[i] - F.col("a_high")[i], F.col("a_low")[i] - F.col("high")[i], F.lit(0))
        for i in range(1, len(counts))
    ]
    once = F.struct(F.col("a_low")[0], "a_tile") <= F.struct(F.col("low")[0], "tile")
    pairs = left.join(right, ["set_bits", "part"]).where(once & (sum(gaps[1:], gaps[0]) <= distance))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                links = close_pairs(np.frombuffer(a.as_py(), "<u8"), np.frombuffer(b.as_py(), "<u8"), distance)
                if len(links[0]):
                    yield pa.RecordBatch.from_pydict({k: pa.array(x.view("<i8")) for k, x in zip("ab", links, strict=True)})

    return pairs.select("a_prints", "prints").mapInArrow(compare, "a bigint, b bigint")


def _grouped(
    documents: DataFrame, distance: int, shingle_words: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Every document's ``id, version, fingerprint``, and the ``root`` of every fingerprint's group."""
    ids = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")
    )
    marked = fingerprint(ids, shingle_words).drop("text").checkpoint()
    prints = marked.select("fingerprint").distinct().checkpoint()
    roots = connected_components(near_links(prints, distance))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return marked, rooted.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(
    documents: DataFrame, distance: int = 4, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id_col, fingerprint, component_id``, the smallest id of its group."""
    marked, rooted = _grouped(documents, distance, shingle_words, id_col, text_col)
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first")).join(rooted, "fingerprint").checkpoint()
    groups = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    found = firsts.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(
    documents: DataFrame, distance: int = 4, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that with the smallest id."""
    marked, rooted = _grouped(documents, distance, shingle_words, id_col, text_col)
    row = F.struct(F.col("id").isNull().alias("nameless"), "id", "version")
    firsts = marked.groupBy("fingerprint").agg(F.min(row).alias("row")).join(rooted, "fingerprint")
    kept = firsts.groupBy("root").agg(F.min("row").alias("row"))
    id_name, version = free_name(documents, "kept_id"), free_name(documents, "kept_version")
    kept = kept.select(F.col("row.id").alias(id_name), F.col("row.version").alias(version))
    same = F.col(id_col).eqNullSafe(F.col(id_name)) & (F.xxhash64(text_col) == F.col(version))
    return documents.join(kept, same).dropDuplicates([id_name, version]).select(*documents.columns)
