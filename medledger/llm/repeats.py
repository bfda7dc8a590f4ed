"""Removing long byte strings that occur more than once anywhere in the corpus.

Every string of ``LENGTH`` bytes is filed under its rarest part: the smallest hash among
the shorter strings in it.  Equal strings have equal parts, so they meet, wherever they
stand; neighbouring strings mostly share theirs, so a stretch of text travels as one
piece.  Pieces are dealt to buckets by that hash, compressed a batch at a time.

Each bucket keeps a logarithmic family of levels, which hold pieces sorted by the part they
are filed under.  A new batch is searched for repeats within itself, then matched by hash
against every existing level for strings that occur in both.  Levels of
similar size are merged, so their number grows with the logarithm of the batches.  A piece
whose strings are all known already isn't stored, so copies take no room.

Strings are compared by 64-bit hashes of all their bytes, among those filed alike.

A line that very many texts share sends a piece of each, in ever new surroundings, to one
bucket.  Once a part has more than ``MOST_ALIKE`` pieces, the bucket lets go of them: their
strings leave one by one, and Spark counts them by hash, with partial sums before the
shuffle.  A bucket thus never holds more than a few times that many pieces of one part.

Results for unusual rows: NULL and shorter texts lose nothing; matches never cross texts;
repeated rows repeat each other and lose all that is long enough; an empty table gives an
empty one; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from medledger.llm.batches import free_name, text_slices, utf8_of
from medledger.sources.storage import new_work_dir

#: Bytes of a string that counts as repeated.
LENGTH = 200
#: Bytes of the part that strings are filed under.
PART = 50
#: Bytes of text that a bucket is meant for.
BUCKET_BYTES = 16 << 20
#: Bytes of pieces that a bucket files as one batch.
BATCH_BYTES = 2 << 20
#: Bytes of text whose pieces are held together before they go to their buckets.
SLICE_BYTES = 8 << 20
#: Pieces filed under one part that a level of a bucket may hold.
MOST_ALIKE = 50_000
#: Pieces whose strings leave a bucket in one batch of rows.
LEAVING = 2000

_RANDOM = np.random.default_rng(20)
_VALUES = _RANDOM.integers(1, 1 << 64, 256, np.uint64, endpoint=False)
_BASE = int(_RANDOM.integers(1 << 62, 1 << 63)) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: What a piece is made of, as stored.
_COLUMNS = {"keys": "<u8", "owners": "<i8", "starts": "<i4", "sizes": "<i4", "again": "?", "data": "u1"}


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` bytes of ``data``, by their start."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    found = (sums[length:] - sums[:-length]) * _powers(_INVERSE, len(data) - length + 1)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    return found


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each stretch, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _slide(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """``combine`` over every ``width`` neighbours, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach += step
    return values


def pieces(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of strings filed alike: hash, first start, number of strings, and ``again``.

    ``again`` says that the part they are filed under occurs twice in the stretch, without
    which no string can occur twice in it.
    """
    parts, width = _hashes(text, PART), LENGTH - PART + 1
    smallest = _slide(parts, width, np.minimum)
    cuts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    keys = smallest[cuts]
    # A part is the smallest of some string if none of the strings around it has a larger smallest one.
    used = parts[parts == _slide(np.pad(smallest, width - 1), width, np.maximum)]
    again = np.isin(keys, used[1:][used[1:] == used[:-1]])
    return keys, cuts, np.diff(np.concatenate([cuts, [len(smallest)]])), again


class Level:
    """Pieces, their order by filing hash, and a mark for each string that occurs elsewhere."""

    def __init__(self, keys, owners, starts, sizes, again, data, marks=None) -> None:
        self.keys, self.owners, self.starts, self.sizes, self.again, self.data = keys, owners, starts, sizes, again, data
        self.marks = np.zeros(int(sizes.sum()), bool) if marks is None else marks
        self.order = np.argsort(keys, kind="stable")
        self.first_mark = np.cumsum(sizes) - sizes
        self.first_byte = self.first_mark + np.arange(len(sizes)) * (LENGTH - 1)

    def take(self, which: np.ndarray) -> Level:
        marks = self.marks[_places(self.first_mark[which], self.sizes[which])]
        data = self.data[_places(self.first_byte[which], self.sizes[which] + LENGTH - 1)]
        return Level(self.keys[which], self.owners[which], self.starts[which], self.sizes[which], self.again[which], data, marks)

    def split(self, apart: np.ndarray) -> tuple[Level, Level]:
        """The other pieces, and those that ``apart`` marks."""
        return self.take(np.flatnonzero(~apart)), self.take(np.flatnonzero(apart))

    def frequent(self, limit: int) -> np.ndarray:
        """Parts that more than ``limit`` pieces are filed under."""
        keys = self.keys[self.order]
        return np.unique(keys[limit:][keys[limit:] == keys[:-limit]])

    @staticmethod
    def merged(levels: list[Level]) -> Level:
        return Level(*(np.concatenate([getattr(x, c) for x in levels]) for c in (*_COLUMNS, "marks")))

    def strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the strings of some pieces, and where their marks are."""
        sizes = self.sizes[which]
        data = self.data[_places(self.first_byte[which], sizes + LENGTH - 1)]
        starts = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
        return _hashes(data, LENGTH)[_places(starts, sizes)], _places(self.first_mark[which], sizes)

    def mark_own(self) -> np.ndarray:
        """Mark strings that repeat within the level; returns pieces of which an earlier one knows all strings."""
        if not len(self.keys):
            return np.zeros(0, np.int64)
        keys = self.keys[self.order]
        same = keys[1:] == keys[:-1]
        which = self.order[self.again[self.order] | np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        if not len(which):
            return which
        hashes, marks = self.strings(which)
        order = np.argsort(hashes, kind="stable")
        equal = hashes[order[1:]] == hashes[order[:-1]]
        self.marks[marks[order[1:][equal]]] = True
        self.marks[marks[order[:-1][equal]]] = True
        later = np.zeros(len(hashes), bool)
        later[order[1:][equal]] = True
        return which[np.logical_and.reduceat(later, np.cumsum(self.sizes[which]) - self.sizes[which])]

    def mark_shared(self, other: Level) -> np.ndarray:
        """Mark strings that both levels hold; returns own pieces of which ``other`` knows all strings."""
        mine, its = np.flatnonzero(np.isin(self.keys, other.keys)), np.flatnonzero(np.isin(other.keys, self.keys))
        if not len(mine):
            return mine
        (hashes, marks), (its_hashes, its_marks) = self.strings(mine), other.strings(its)
        known = np.isin(hashes, its_hashes)
        self.marks[marks[known]] = True
        other.marks[its_marks[np.isin(its_hashes, hashes)]] = True
        return mine[np.logical_and.reduceat(known, np.cumsum(self.sizes[mine]) - self.sizes[mine])]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, start and end of the marked stretches of bytes."""
        piece = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.arange(len(self.marks)) - self.first_mark[piece] + self.starts[piece]
        new = np.concatenate([[True], piece[1:] != piece[:-1]]) if len(piece) else np.zeros(0, bool)
        before = np.concatenate([[False], self.marks[:-1]])[: len(piece)]
        after = np.concatenate([self.marks[1:], [False]])[: len(piece)]
        last = np.concatenate([new[1:], [True]])[: len(piece)]
        first, end = self.marks & (new | ~before), self.marks & (last | ~after)
        return self.owners[piece[first]], place[first], place[end] + LENGTH


class Family:
    """Levels of one bucket, each at least twice as large as the next."""

    def __init__(self, most_alike: int = MOST_ALIKE) -> None:
        self.levels: list[Level] = []
        self.most_alike = most_alike
        self.frequent = np.zeros(0, np.uint64)

    def add(self, batch: Level) -> tuple[Level, list[Level]]:
        """File a batch; returns pieces that are known and needn't be kept, and those of too frequent parts."""
        batch, apart = batch.split(np.isin(batch.keys, self.frequent))
        leaving = [apart]
        known = [batch.mark_own(), *(batch.mark_shared(level) for level in self.levels)]
        gone = np.zeros(len(batch.keys), bool)
        gone[np.concatenate(known)] = True
        kept, done = batch.split(gone)
        self.levels.append(kept)
        while len(self.levels) > 1 and 2 * len(self.levels[-1].data) >= len(self.levels[-2].data):
            self.levels[-2:] = [Level.merged(self.levels[-2:])]
        frequent = self.levels[-1].frequent(self.most_alike)
        if len(frequent):
            self.frequent = np.concatenate([self.frequent, frequent])
            parted = [level.split(np.isin(level.keys, frequent)) for level in self.levels]
            self.levels = [kept for kept, _ in parted]
            leaving += [apart for _, apart in parted]
        return done, leaving


def _dealt(buckets: int):
    """Texts to compressed pieces: a row for each slice of texts and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for part in (part for batch in batches for part in text_slices(batch, "text", SLICE_BYTES)):
            found: list[tuple] = []
            for owner, text in zip(part.column("version").to_pylist(), utf8_of(part, "text"), strict=True):
                if len(text) >= LENGTH:
                    data = np.frombuffer(text, np.uint8)
                    keys, starts, sizes, again = pieces(data)
                    found.append((keys, np.full(len(keys), owner), starts, sizes, again, data))
            if not found:
                continue
            keys, owners, starts, sizes, again, texts = (np.concatenate(c) for c in zip(*found, strict=True))
            offsets = np.repeat(np.cumsum([len(f[5]) for f in found]) - [len(f[5]) for f in found], [len(f[0]) for f in found])
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")  # pieces stay in the order of the text, which compresses best
            edges = np.flatnonzero(np.diff(bucket[order])) + 1
            for which in np.split(order, edges):
                data = texts[_places(offsets[which] + starts[which], sizes[which] + LENGTH - 1)]
                columns = zip(_COLUMNS.items(), (keys[which], owners[which], starts[which], sizes[which], again[which], data), strict=True)
                row = {name: pa.array([packer.compress(c.astype(kind).tobytes())], pa.binary()) for (name, kind), c in columns}
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([int(bucket[which[0]])]), **row})

    return run


def _filed(most_alike: int):
    """Batches of pieces sorted by bucket to spans.

    A span is to be removed if ``string`` is NULL, else if another one has the same ``string``.
    """

    def rows(owners, starts, ends, strings=None) -> pa.RecordBatch:
        strings = pa.nulls(len(owners), pa.int64()) if strings is None else pa.array(strings.view(np.int64))
        columns = {"version": pa.array(owners, pa.int64()), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())}
        return pa.RecordBatch.from_pydict({**columns, "string": strings})

    def one_by_one(level: Level) -> Iterator[pa.RecordBatch]:
        yield rows(*level.spans())
        for first in range(0, len(level.keys), LEAVING):
            which = np.arange(first, min(first + LEAVING, len(level.keys)))
            sizes = level.sizes[which]
            starts = _places(level.starts[which], sizes)
            yield rows(np.repeat(level.owners[which], sizes), starts, starts + LENGTH, level.strings(which)[0])

    def added(family: Family, waiting: list[Level]) -> Iterator[pa.RecordBatch]:
        if waiting:
            done, leaving = family.add(Level.merged(waiting))
            waiting.clear()
            yield rows(*done.spans())
            for level in leaving:
                yield from one_by_one(level)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker, bucket, family, waiting = zstandard.ZstdDecompressor(), None, Family(most_alike), []
        for batch in batches:
            for row in range(batch.num_rows):
                number = batch.column("bucket")[row].as_py()
                if number != bucket:
                    yield from added(family, waiting)
                    yield from (rows(*level.spans()) for level in family.levels)
                    bucket, family = number, Family(most_alike)
                columns = [
                    np.frombuffer(unpacker.decompress(batch.column(name)[row].as_py()), kind) for name, kind in _COLUMNS.items()
                ]
                waiting.append(Level(*columns[:3], columns[3].astype(np.int64), *columns[4:]))
                if sum(len(level.data) for level in waiting) >= BATCH_BYTES:
                    yield from added(family, waiting)
        yield from added(family, waiting)
        yield from (rows(*level.spans()) for level in family.levels)

    return run


def repeated_spans(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Per distinct text with repeats: ``version`` (a hash of the text) and ``spans`` of bytes, unmerged.

    The search runs at once and writes what it finds to a new folder below the session's shared one.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    texts = documents.select(F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    columns = ", ".join(f"{name} binary" for name in _COLUMNS)
    folder = new_work_dir(spark, "repeats")
    (
        texts.mapInArrow(_dealt(buckets), f"bucket bigint, {columns}")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_filed(MOST_ALIKE), "version bigint, start int, end int, string bigint")
        .write.parquet(folder)
    )
    found, span = spark.read.parquet(folder), ["version", "start", "end"]
    single = found.where(F.col("string").isNotNull())
    twice = single.groupBy("string").count().where("count > 1").select("string")
    return (
        found.where(F.col("string").isNull())
        .select(span)
        .union(single.join(twice, "string", "left_semi").select(span))
        .distinct()
        .groupBy("version")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def remove_repeats(documents: DataFrame, text_col: str = "text", output: str = "repeats") -> DataFrame:
    """``documents`` with a last column ``output``: ``n_bytes, n_removed, n_spans, kept``.

    ``kept`` is binary: what is left may start or end within a character.
    """
    version, spans = free_name(documents, "text_version"), free_name(documents, "text_spans")
    found = repeated_spans(documents, text_col).select(F.col("version").alias(version), F.col("spans").alias(spans))
    joined = documents.join(found, F.xxhash64(text_col) == F.col(version), "left").drop(version)
    shape = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(text: bytes, places: list | None) -> dict:
        kept, at, runs, end = [], 0, 0, -1
        for span in places or ():
            if span["start"] > end:
                runs += 1
                kept.append(text[at : span["start"]])
            end = at = max(end, span["end"])
        kept = b"".join([*kept, text[at:]])
        return {"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": runs, "kept": kept}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                places = part.column(spans).to_pylist()
                values = [cut(t, p) for t, p in zip(utf8_of(part, text_col), places, strict=True)]
                yield part.drop_columns([spans]).append_column(output, pa.array(values, shape))

    kind = StructType.fromDDL(f"`{output}` struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    return joined.mapInArrow(run, StructType([*(StructField(f.name, f.dataType) for f in documents.schema), *kind]))
