"""Scoring texts with a hierarchical Pitman-Yor language model learnt from the corpus.

Every word that precedes others is a restaurant.  The words that follow it are its customers,
seated at tables that each serve one word.  All restaurants share one parent, where every table
of theirs counts as a customer, and whose own base gives all words the same chance.  Gibbs
sampling moves customers between tables; probabilities are averaged over its later sweeps.

The model grows with the corpus, so it never stands in one place.  Texts are coded in slices of
a few million tokens.  A slice asks for its distinct pairs of words at the buckets that own
them; a bucket seats the customers of its restaurants and answers every slice in kind.  The
tables then go on to buckets that own words, which run the parent and count words.  What
travels are packed arrays of hashes and numbers, never a row for each token.  Restaurants with
a large share of all customers are spread over several buckets.

Words are told apart by 64-bit hashes.  Tokens are words, ``A-Z`` in lower case, and one end of
each text, after which the next text begins.

Results for unusual rows: a NULL text is empty and has one token, its end; repeated rows are
learnt from and scored each; words that were not learnt share one chance; with nothing to
learn from, every token has the same chance; an empty table gives an empty result.  A text of over
``PIECE_BYTES`` is cut between words; where parts lie in two slices, the later one starts as a text does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import utf8_of
from medledger.sources.storage import new_work_dir

#: Bytes of text that are coded together, and that are hashed at once.
SLICE_BYTES, PIECE_BYTES = 8 << 20, 1 << 20
#: Tokens whose pairs a bucket is meant for.
BUCKET_TOKENS = 2 << 20
#: A slice reports words that it has so often, so that large restaurants are known.
OFTEN = 100
#: Share of a customer that each table gives to the parent, and weight of the parent in an empty restaurant.
DISCOUNT, STRENGTH = 0.8, 1.0
#: Sweeps over all customers; the first ones are not averaged.
SWEEPS, UNSETTLED = 12, 6
#: Turns of a sweep, in which words with more customers move several at once.
TURNS = 64
#: What the plain word counts that scores are compared with add to every count.
ADDED = 0.1

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_RANDOM = np.random.default_rng(12)
_VALUES = _RANDOM.integers(1, 1 << 64, 256, np.uint64, endpoint=False)
_VALUES[65:91] = _VALUES[97:123]  # letters A-Z count as a-z
_BASE = int(_RANDOM.integers(1 << 62, 1 << 63)) | 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the end of a text; the hash of no bytes is zero.
END = np.uint64(0)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many each text has."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    found ^= found >> np.uint64(32)
    found *= _MIX
    found ^= found >> np.uint64(29)
    bounds = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return found, np.diff(bounds, prepend=0)


def _pieces(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """A text in parts of about ``PIECE_BYTES``, cut between words; the last one is marked."""
    start = 0
    while len(text) - start > PIECE_BYTES and (space := _SPACE.search(text, start + PIECE_BYTES)):
        yield text[start : space.start()], False
        start = space.start()
    yield text[start:], True


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, first the lowest byte of every number, then the next."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_repeated(values: np.ndarray) -> bytes:
    """Compressed bytes of an array with few different values: these once, and the place of each in that list."""
    different = np.unique(values)
    listed = _pack(different)
    return len(listed).to_bytes(4, "little") + listed + _pack(np.searchsorted(different, values).astype(np.uint32))


def _unpack_repeated(packed: bytes, kind: str) -> np.ndarray:
    end = 4 + int.from_bytes(packed[:4], "little")
    return _unpack(packed[4:end], kind)[_unpack(packed[end:], "<u4")]


# Slices


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of texts: distinct words by hash, their places in that list, the most frequent first, and all tokens as ranks."""
    first = TaskContext.get().partitionId() << 33
    row, number = first, first
    held: list[tuple] = []

    def coded(ids: pa.Array) -> pa.RecordBatch:
        hashes, lengths, group = [], [], []
        for at, (_, _, piece, _) in enumerate(held):
            group.append(piece)
            if at + 1 == len(held) or sum(map(len, group[-64:])) > PIECE_BYTES or len(group) == 64:
                found, count = word_hashes(group)
                hashes.append(found)
                lengths.append(count)
                group = []
        lengths, last = np.concatenate(lengths), np.array([last for *_, last in held])
        tokens = np.insert(np.concatenate(hashes), np.cumsum(lengths)[last], END)
        words, places, counts = np.unique(np.concatenate([[END], tokens]), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable").astype(np.uint32)
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        often = order[counts[order] >= OFTEN]
        columns = {
            "slice": pa.array([number], pa.int64()),
            "rows": [[r for r, *_ in held]],
            "learn": [[learn for _, learn, *_ in held]],
            "lengths": [(lengths + last).tolist()],
            "words": pa.array([_pack(words)], pa.binary()),
            "places": pa.array([_pack(order)], pa.binary()),
            "tokens": pa.array([_pack(rank[places])], pa.binary()),
            "often": pa.ListArray.from_arrays(
                pa.array([0, len(often)], pa.int32()),
                pa.StructArray.from_arrays([pa.array(words[often].view(np.int64)), pa.array(counts[often])], ["word", "n"]),
            ),
        }
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        return pa.RecordBatch.from_pydict({"ids": ids, **columns})

    for batch in batches:
        size, docs = 0, []
        for doc, (text, learn) in enumerate(zip(utf8_of(batch, "text"), batch.column("learn").to_pylist(), strict=True)):
            for piece, last in _pieces(text):
                held.append((row, bool(learn), piece, last))
                docs.append(doc)
                size += len(piece)
                if size >= SLICE_BYTES:
                    yield coded(batch.column("id").take(pa.array(docs)))
                    size, docs, number = 0, [], number + 1
                    held.clear()
            row += 1
        if held:
            yield coded(batch.column("id").take(pa.array(docs)))
            number += 1
            held.clear()


class Slice:
    """A coded slice with its distinct pairs, both words and pairs in the order of their hashes.

    The hashes themselves take up much of a slice and may be left out of ``row`` where only places count.
    Without ``pairs``, only its words are counted.
    """

    def __init__(self, row: dict, pairs: bool = True) -> None:
        places = _unpack(row["places"], "<u4").astype(np.int64)
        tokens = places[_unpack(row["tokens"], "<u4")]
        self.tokens = tokens[1:]
        if "words" in row:
            self.words = _unpack(row["words"], "<u8")
        self.lengths = np.array(row["lengths"])
        learn = np.repeat(row["learn"], self.lengths)
        self.counts = np.bincount(self.tokens[learn], minlength=len(places))
        if pairs:
            different, self.pair = np.unique(tokens[:-1] * len(places) + self.tokens, return_inverse=True)
            self.before, self.after = np.divmod(different, len(places))
            self.pair_counts = np.bincount(self.pair[learn], minlength=len(different))


def _share(hashes: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    """Which of equal parts of all hashes each lies in; rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.asarray(parts, np.uint64) >> np.uint64(32)).astype(np.int64)


def _dealt(bucket: np.ndarray, columns: dict[str, np.ndarray], **more) -> Iterator[pa.RecordBatch]:
    """A row for each run of one bucket, which tells where the run begins."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)], strict=True):
        packed = {name: pa.array([_pack(values[start:end])], pa.binary()) for name, values in columns.items()}
        yield pa.RecordBatch.from_pydict({"bucket": [int(bucket[start])], "at": [start], **packed, **more})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time: each holds megabytes."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows with those of a bucket side by side, bucket by bucket."""
    bucket, rows = None, []
    for row in _rows(batches):
        if row["bucket"] != bucket:
            if rows:
                yield bucket, rows
            bucket, rows = row["bucket"], []
        rows.append(row)
    if rows:
        yield bucket, rows


# Restaurants


def seat(
    customers: np.ndarray,
    place: np.ndarray,
    chance: np.ndarray,
    spread: np.ndarray,
    random: np.random.Generator,
    serves: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Tables for the customers of each word: the average over later sweeps, and how many there are at last.

    ``place`` numbers the restaurants, ``chance`` is the parent's probability of the word, and
    ``spread`` says over how many buckets a restaurant is spread, of which this one sees its part.
    With ``serves``, the numbers of the words, the parent's probabilities follow the tables.

    A sweep takes every customer from its table and seats it again, at a table that serves the
    word with a chance that rises with its customers, or at a new one.  Words take their turns side
    by side, one customer at a time; those with over ``TURNS`` customers move an equal part of them in each.
    """
    total = np.bincount(place, minlength=len(spread))
    # A lone customer always has one table, so only the other words are kept track of.
    moving = np.flatnonzero(customers > 1)
    moving = moving[np.argsort(-customers[moving], kind="stable")]
    all_n, all_at, all_held, average = customers[moving], place[moving], np.ones(len(moving), np.int64), np.zeros(len(moving))
    if serves is None:
        chance = chance[moving]
    else:
        served = serves[moving]
        alone = np.bincount(serves)
        alone -= np.bincount(served, minlength=len(alone))

    def joined(sizes: np.ndarray, held: np.ndarray, mover: np.ndarray, seated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tables of the first words, and how many each has, when a customer of every ``mover`` is seated."""
        at = all_at[: len(held)]
        new = (STRENGTH + DISCOUNT * total[at] * spread[at]) * chance[: len(held)]
        opens = random.random(len(mover)) * (new + seated - DISCOUNT * held)[mover] < new[mover]
        ends, last = np.zeros(len(sizes) + 1), np.cumsum(held)
        np.cumsum(sizes - DISCOUNT, out=ends[1:])
        begin, end = ends[last - held], ends[last]
        joins = mover[~opens]
        found = np.searchsorted(ends[1:], begin[joins] + random.random(len(joins)) * (end - begin)[joins], "right")
        np.add.at(sizes, np.minimum(found, last[joins] - 1), 1)
        opened = np.bincount(mover[opens], minlength=len(held))
        np.add.at(total, at[mover[opens]], 1)
        return np.insert(sizes, np.repeat(last, opened), 1), held + opened

    def follow() -> np.ndarray:
        if serves is None:
            return chance
        tables = alone + np.bincount(served, all_held, len(alone))
        return (tables / max(tables.sum(), 1))[served]

    # The first customers sit alone; the others come in groups that grow with those seated.
    # What is done is copied, since a view would keep the whole array of its turn.
    chance, sizes, done, seated = follow(), np.ones(len(moving), np.int64), [], 1
    while active := np.searchsorted(-all_n, -seated):
        held = all_held[:active]
        done.append(sizes[held.sum() :].copy())
        coming = np.minimum(all_n[:active] - seated, seated // 8 + 1)
        sizes, all_held[:active] = joined(sizes[: held.sum()], held, np.repeat(np.arange(active), coming), np.full(active, seated))
        seated += seated // 8 + 1
    sizes = np.concatenate([sizes, *reversed(done)])

    # Words with the most customers come first, so those that still move in a turn are the first ones.
    large, still = np.searchsorted(-all_n, -TURNS), np.searchsorted(-all_n, -np.arange(TURNS))
    begins = np.cumsum(all_n) - all_n
    for sweep in range(SWEEPS):
        chance, done = follow(), []
        for turn in range(min(TURNS, all_n.max(initial=0))):
            active = still[turn]
            n, at, held = all_n[:active], all_at[:active], all_held[:active]
            done.append(sizes[held.sum() :].copy())
            sizes = sizes[: held.sum()]
            moves = np.ones(active, np.int64)
            moves[:large] = (turn + 1) * n[:large] // TURNS - turn * n[:large] // TURNS
            mover = np.repeat(np.arange(active), moves)
            low, span = np.zeros(len(mover), np.int64), n[mover]
            # Customers of a large word that move together come from equal parts of all of them.
            several = mover[: moves[:large].sum()]
            nth = np.arange(len(several)) - (np.cumsum(moves[:large]) - moves[:large])[several]
            low[: len(several)] = nth * n[several] // moves[several]
            span[: len(several)] = (nth + 1) * n[several] // moves[several] - low[: len(several)]
            customer = begins[mover] + low + (random.random(len(mover)) * span).astype(np.int64)
            np.subtract.at(sizes, np.searchsorted(np.cumsum(sizes), customer, "right"), 1)
            empty = np.flatnonzero(sizes == 0)
            closed = np.searchsorted(np.cumsum(held), empty, "right")
            sizes, held = np.delete(sizes, empty), held - np.bincount(closed, minlength=active)
            np.subtract.at(total, at[closed], 1)
            sizes, all_held[:active] = joined(sizes, held, mover, n - moves)
        sizes = np.concatenate([sizes, *reversed(done)])
        if sweep >= UNSETTLED:
            average += all_held / (SWEEPS - UNSETTLED)
    averages, tables = np.ones(len(customers)), np.ones(len(customers), np.int64)
    averages[moving], tables[moving] = average, all_held
    return averages, tables


def _spread_of(words: np.ndarray, spread: dict[int, int]) -> np.ndarray:
    """Over how many buckets the restaurant of each word is spread."""
    found = np.ones(len(words), np.int64)
    large = np.flatnonzero(np.isin(words, np.array(list(spread), np.uint64)))
    found[large] = [spread[int(w)] for w in words[large]]
    return found


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value in that list; takes less room than ``np.unique``."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    values, place = values[new], np.empty(len(values), np.uint32)
    place[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return values, place


def _merged(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of all rows with their customers, the place of each row's pairs among them, and where rows end.

    Both words of a pair are read again for the result, as a bucket has far more pairs than different ones.
    """
    keys = [_unpack(row["before"], "<u8") * _MIX + _unpack(row["after"], "<u8") for row in rows]
    ends, keys = np.cumsum([len(k) for k in keys]), np.concatenate(keys)
    different, pair = _numbered(keys)
    before, after, customers = np.empty_like(different), np.empty_like(different), np.zeros(len(different), np.int64)
    for row, which in zip(rows, np.split(pair, ends[:-1]), strict=True):
        before[which] = _unpack(row.pop("before"), "<u8")
        after[which] = _unpack(row.pop("after"), "<u8")
        customers[which] += _unpack(row.pop("counts"), "<u4")
    return before, after, customers, pair, ends


def _pairs(buckets: int, spread: dict[int, int]):
    """Slices to rows with the pairs that each bucket owns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = Slice(row)
            before, after = found.words[found.before], found.words[found.after]
            bucket = (_share(before, buckets) + _share(after, _spread_of(found.words, spread)[found.before])) % buckets
            columns = {"before": before, "after": after, "counts": found.pair_counts.astype(np.uint32)}
            yield from _dealt(bucket, columns, slice=[row["slice"]])

    return run


def _restaurants(word_buckets: int, spread: dict[int, int]):
    """Rows of pairs to answers for their slices, and to tables for the buckets that own words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _gathered(batches):
            before, after, customers, pair, ends = _merged(rows)
            learnt = np.flatnonzero(customers)
            places, place = _numbered(before[learnt])
            words, word = _numbered(after[learnt])
            n, own = customers[learnt], np.zeros(len(customers), np.float32)
            del before, after, customers
            # Restaurants are dealt out at random, so a bucket's own tables show how likely the parent serves each word.
            average, tables = seat(n, place, np.ones(len(n)), _spread_of(places, spread), np.random.default_rng(bucket), word)
            own[learnt] = n - DISCOUNT * average
            for row, answer in zip(rows, np.split(own[pair], ends[:-1]), strict=True):
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.nulls(1, pa.int64()),
                        "at": [row["at"]],
                        "words": pa.nulls(1, pa.binary()),
                        "numbers": pa.array([_pack_repeated(answer)], pa.binary()),
                        "slice": [row["slice"]],
                    }
                )
            if len(learnt):
                known, where = np.unique(np.concatenate([words, places]), return_inverse=True)
                served, held = where[: len(words)], where[len(words) :]
                numbers = np.zeros((len(known), 3))
                numbers[served, 0] = np.bincount(word, tables)
                numbers[held, 1] = np.bincount(place, n)
                numbers[held, 2] = np.bincount(place, average)
                yield from _dealt(_share(known, word_buckets), {"words": known, "numbers": numbers}, slice=pa.nulls(1, pa.int64()))

    return run


def _asked(word_buckets: int):
    """Slices to rows with the words that each bucket owns, and how often they were learnt."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = Slice(row, pairs=False)
            columns = {"words": found.words, "numbers": found.counts.astype(np.float64)}
            yield from _dealt(_share(found.words, word_buckets), columns, slice=[row["slice"]])

    return run


def _parent(word_buckets: int):
    """All that is known of the words of a bucket to answers for slices, and the bucket's totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _gathered(batches):
            parts = [_unpack(r["words"], "<u8") for r in rows]
            words, word = np.unique(np.concatenate(parts), return_inverse=True)
            ends, sums = np.cumsum([len(p) for p in parts]), np.zeros((4, len(words)))
            for row, which in zip(rows, np.split(word, ends[:-1]), strict=True):
                if row["slice"] is None:
                    np.add.at(sums.T, (which, slice(1, 4)), _unpack(row["numbers"], "<f8,<f8,<f8").view("<f8").reshape(-1, 3))
                else:
                    np.add.at(sums[0], which, _unpack(row["numbers"], "<f8"))
            served = np.flatnonzero(sums[1])
            n, alone = sums[1][served].astype(np.int64), np.zeros(len(served), np.int64)
            chance = np.full(len(served), 1 / (len(served) * word_buckets + 1))
            average, _ = seat(n, alone, chance, np.array([word_buckets]), np.random.default_rng(bucket))
            totals = [sums[0].sum(), float(np.count_nonzero(sums[0])), sums[1].sum(), average.sum()]
            sums[1][served] -= DISCOUNT * average
            # Every learnt word but an end has a successor, so this leaves zeros, which take no room.
            sums[2] -= sums[0]
            yield _answers([None], [0], [None], [totals])
            for row, which in zip(rows, np.split(word, ends[:-1]), strict=True):
                if row["slice"] is not None:
                    yield _answers([row["slice"]], [row["at"]], [_pack(np.ascontiguousarray(sums[:, which].T))], [None])

    return run


def _answers(slices: list, at: list, numbers: list, totals: list) -> pa.RecordBatch:
    kinds = {"slice": pa.int64(), "at": pa.int64(), "numbers": pa.binary(), "totals": pa.list_(pa.float64())}
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip((slices, at, numbers, totals), kinds.values(), strict=True)], list(kinds))


def _scored(tokens: float, words: float, customers: float, tables: float):
    """Slices with the answers to them to sums for every text or part of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(_rows([batch.drop_columns(["ids"])])):
                found = Slice(row)
                own = np.concatenate([_unpack_repeated(a["numbers"], "<f4") for a in row["pairs"]])
                told = np.concatenate([_unpack(a["numbers"], "<f8,<f8,<f8,<f8").view("<f8").reshape(-1, 4) for a in row["known"]])
                count, served, more, held = told.T
                seated = count + more
                parent = (served + (STRENGTH + DISCOUNT * tables) / (words + 1)) / (STRENGTH + customers)
                score = own + (STRENGTH + DISCOUNT * held[found.before]) * parent[found.after]
                score = np.log10(score / (STRENGTH + seated[found.before]))
                base = np.log10((count + ADDED) / (tokens + ADDED * (words + 1)))
                starts = np.cumsum(found.lengths) - found.lengths
                sums = [np.add.reduceat(v, starts) for v in ((count > 0)[found.tokens].astype(np.int64), base[found.tokens], score[found.pair])]
                ids = batch.column("ids").slice(at, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(row["rows"], pa.int64()), pa.array(found.lengths, pa.int64()), *map(pa.array, sums)],
                    ["id", "row", "n_tokens", "n_known", "base_score", "score"],
                )

    return run


def _met(rows: DataFrame, buckets: int) -> DataFrame:
    """Every bucket in a partition of its own: what a task holds is then bound by the size of a bucket."""
    return rows.repartitionById(buckets, F.col("bucket").cast("int"))


def score(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_tokens, n_known, train_tokens, base_score, score``.

    The model is learnt from the texts of documents where ``learn`` is true.  ``score`` is the
    log10 probability of all tokens, ``base_score`` that by word counts alone; ``n_known`` counts
    tokens whose word was learnt, and ``train_tokens`` all that was learnt from.
    """
    spark = documents.sparkSession
    folder, kind = new_work_dir(spark, "language-model"), documents.schema[id_col].dataType.simpleString()

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(id_col).alias("id"), learn.alias("learn"), F.col(text_col).alias("text"))
    shape = (
        f"ids array<{kind}>, slice bigint, `rows` array<bigint>, learn array<boolean>, lengths array<bigint>,"
        " words binary, places binary, tokens binary, often array<struct<word: bigint, n: bigint>>"
    )
    slices = written(texts.mapInArrow(_coded, shape), "slices")
    n_tokens = slices.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = int(n_tokens // BUCKET_TOKENS) + 1
    word_buckets = buckets // 8 + 1
    # Each of these has at least half a bucket's tokens, so they are no more than two a bucket.
    large = slices.select(F.inline("often")).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > BUCKET_TOKENS // 2).collect()
    spread = {r["word"] % (1 << 64): 2 * r["n"] // BUCKET_TOKENS + 1 for r in large}

    coded = slices.drop("ids", "rows", "often")
    pairs = coded.mapInArrow(
        _pairs(buckets, spread), "bucket bigint, at bigint, before binary, after binary, counts binary, slice bigint"
    )
    passed = "bucket bigint, at bigint, words binary, numbers binary, slice bigint"
    seated = written(_met(pairs, buckets).mapInArrow(_restaurants(word_buckets, spread), passed), "pairs")
    asked = coded.mapInArrow(_asked(word_buckets), passed).unionByName(seated.where("slice is null"))
    answers = "slice bigint, at bigint, numbers binary, totals array<double>"
    known = written(_met(asked, word_buckets).mapInArrow(_parent(word_buckets), answers), "words")
    totals = known.where("slice is null").select(*(F.sum(F.col("totals")[i]) for i in range(4))).first()
    totals = [t or 0.0 for t in totals]

    def apart(rows: DataFrame) -> DataFrame:
        """Rows by slice in so many partitions that a task seldom holds several slices."""
        return rows.repartition(4 * buckets, "slice")

    def told(rows: DataFrame, name: str) -> DataFrame:
        rows = apart(rows.where("slice is not null")).groupBy("slice")
        return rows.agg(F.sort_array(F.collect_list(F.struct("at", "numbers"))).alias(name))

    joined = reduce(lambda a, b: a.join(b, "slice"), (apart(slices.drop("often", "words")), told(seated, "pairs"), told(known, "known")))
    parts = joined.mapInArrow(_scored(*totals), f"id {kind}, `row` bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    sums = parts.groupBy("row").agg(F.first("id").alias(id_col), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return sums.select(id_col, "n_tokens", "n_known", F.lit(int(totals[0])).cast("long").alias("train_tokens"), "base_score", "score")
