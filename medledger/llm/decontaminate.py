"""Finding and removing passages of benchmarks in training documents.

Every shard of the training texts (what a task holds at a time) gets an FM-index over its
words: the Burrows-Wheeler transform in a wavelet structure whose ranks drive a backward
search of all test phrases at once, and sampled suffix positions that locate their
occurrences.  Overlapping occurrences merge into the spans to remove.

A phrase is a window of consecutive words of a benchmark item (the whole item if it is
shorter).  Words that occur in no phrase can't be part of a match.  They become gaps, and
stretches between gaps that are shorter than the shortest phrase are left out of the
index, which makes it small without losing a match.

The benchmark reaches executors in blocks of bounded size, one pass over a shard each.  The
result of a pass is written to the checkpoint folder before the next block is read, so
memory follows the size of a block, not that of the benchmark.

Words are runs of ASCII letters (in either case), digits and non-ASCII characters.
Results for unusual rows: NULL and wordless texts have no words and no hits; rows are
independent, so repeated ids give repeated rows; repeated items count once by id, and an
item without an id marks words but isn't listed; an empty table, or an empty benchmark,
gives no hits; all other columns are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from medledger.llm.batches import free_name, text_slices, utf8_of

#: Consecutive words of a phrase.
PHRASE_WORDS = 10
#: Bytes of benchmark text that are sent to executors at once.
BLOCK_BYTES = 16 << 20
#: Every so many suffix positions, one is kept.
SAMPLE = 16

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_LOWER).split()


class FmIndex:
    """Backward search in a sequence of word numbers below ``size``; 0 is a gap."""

    def __init__(self, sequence: np.ndarray, size: int) -> None:
        # Numbers move up by one: the end of the text needs the smallest symbol for itself.
        sequence, size = np.concatenate([sequence.astype(np.int64) + 1, [0]]), size + 1
        order = self._suffixes(sequence)
        last = sequence[order - 1]
        self._before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=size))])
        # One level a bit of the word numbers: how many ones stand before each place, and how many zeros there are.
        self._levels = []
        rest = last
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (rest >> bit) & 1
            self._levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(rest) - int(ones.sum())))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        self._first = self._descend(np.arange(size), np.zeros(size, np.int64))
        kept = order % SAMPLE == 0
        self._kept, self._rank, self._places = kept, np.cumsum(kept) - 1, order[kept]
        self.length = len(sequence)

    @staticmethod
    def _suffixes(sequence: np.ndarray) -> np.ndarray:
        """Starts of the suffixes in order, by doubling the compared length.

        Only suffixes that are still tied with a neighbour are sorted again.
        """
        n = len(sequence)
        order = np.argsort(sequence, kind="stable")
        rank = np.empty(n, np.int64)
        new = np.concatenate([[True], np.diff(sequence[order]) != 0])
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        width = 1
        while True:
            start = np.flatnonzero(new)
            sizes = np.diff(np.concatenate([start, [n]]))
            tied = np.repeat(sizes > 1, sizes)
            places = np.flatnonzero(tied)
            if not len(places):
                return order
            own = order[places]
            follow = own + width
            behind = np.where(follow < n, rank[np.minimum(follow, n - 1)], -1)
            resorted = np.lexsort((behind, rank[own]))
            own, behind = own[resorted], behind[resorted]
            order[places] = own
            group = rank[own]
            new[places] = np.concatenate([[True], (np.diff(group) != 0) | (np.diff(behind) != 0)])
            rank[own] = np.maximum.accumulate(np.where(new[places], places, 0))
            width *= 2

    def _descend(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self._levels:
            before = ones[places]
            places = np.where((words >> bit) & 1, zeros + before, places - before)
        return places

    def _step(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the suffixes that start with ``words`` and go on below ``places`` end."""
        return self._before[words] + self._descend(words, places) - self._first[words]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and position of every occurrence of the phrases, given as rows of words."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        for column in reversed(range(phrases.shape[1])):
            words = phrases[alive, column] + 1
            low, high = self._step(words, low), self._step(words, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(alive, sizes), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk to earlier ones until a kept position is met."""
        found, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            kept = self._kept[rows]
            found[open_[kept]] = self._places[self._rank[rows[kept]]] + steps
            open_, rows = open_[~kept], rows[~kept]
            places, words = rows, np.zeros(len(rows), np.int64)
            for bit, ones, zeros in self._levels:
                one = ones[places + 1] - ones[places]
                words |= one << bit
                places = np.where(one, zeros + ones[places], places - ones[places])
            rows = self._before[words] + places - self._first[words]
            steps += 1
        return found


class Phrases:
    """The distinct phrases of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]], phrase_words: int) -> None:
        self.numbers: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set]] = defaultdict(dict)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of((text or "").encode())]
            size = min(len(words), phrase_words)
            for i in range(len(words) - size + 1 if words else 0):
                found[size].setdefault(tuple(words[i : i + size]), set()).add(item)
        self.by_size = {n: (np.array(list(p), np.int64), list(p.values())) for n, p in found.items()}
        self.shortest = min(found, default=0)

    def hits(self, texts: list[np.ndarray]) -> tuple[list[np.ndarray], list[set]]:
        """Per text (as word numbers): which words are hit, and the items whose phrases occur."""
        marks, items = [np.zeros(0, bool)] * len(texts), [set() for _ in texts]
        ends = np.cumsum([len(t) + 1 for t in texts])
        sequence = np.concatenate([x for t in texts for x in (t, [0])]) if texts else np.zeros(0, np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], sequence > 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= max(1, self.shortest)
        starts, sizes = starts[long], stops[long] - starts[long] + 1  # with the gap that follows
        hit = np.zeros(len(sequence) + 1, np.int64)
        if self.by_size and len(starts):
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            index = FmIndex(sequence[places], len(self.numbers) + 1)
            for size, (phrases, owners) in self.by_size.items():
                which, at = index.search(phrases)
                at = places[at]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + size, -1)
                pairs = np.unique(np.stack([np.searchsorted(ends, at, "right"), which]), axis=1)
                for text, phrase in pairs.T.tolist():
                    items[text] |= owners[phrase]
        covered = np.cumsum(hit) > 0
        for i, end in enumerate(ends.tolist()):
            marks[i] = covered[end - 1 - len(texts[i]) : end - 1]
        return marks, items


_SPAN = "struct<first: int, last: int, start: int, end: int>"


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    phrase_words: int = PHRASE_WORDS,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    output: str = "leaks",
) -> DataFrame:
    """``documents`` with a last column ``output``: ``n_words, n_hit, items, spans``.

    ``items`` holds the ids of the benchmark items, as strings in order.  ``spans`` holds
    the merged passages: their first and last word, and their offsets in code points.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64(item_text_col), F.lit(blocks))
    kind = StructType.fromDDL(f"`{output}` struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<{_SPAN}>>")
    schema = StructType([*(StructField(f.name, f.dataType) for f in documents.schema), *kind])
    for number in range(blocks):
        if number:
            documents = documents.checkpoint()
        rows = benchmark.where(block == number) if blocks > 1 else benchmark
        items = rows.select(F.col(item_col).cast("string"), item_text_col).collect()
        documents = documents.mapInArrow(_passes(items, phrase_words, text_col, output), schema)
    return documents


def _passes(items: list, phrase_words: int, text_col: str, output: str):
    """A pass over batches that adds the hits of one block of benchmark items."""
    items = [tuple(i) for i in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(items, phrase_words)
        number = phrases.numbers.get
        for batch in batches:
            shard = []
            for part in text_slices(batch, text_col):
                for text in utf8_of(part, text_col):
                    words = words_of(text)
                    shard.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
            marks, found = phrases.hits(shard)
            earlier = batch.column(output).to_pylist() if output in batch.schema.names else repeat(None)
            texts, column = batch.column(text_col), []
            for i, (mark, ids, before) in enumerate(zip(marks, found, earlier, strict=False)):
                ids = {x for x in ids if x is not None}
                if before and before["n_hit"]:
                    ids |= set(before["items"])
                    for span in before["spans"]:
                        mark[span["first"] : span["last"] + 1] = True
                spans = []
                if mark.any():
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], mark, [0]]))).tolist()
                    places = [m.span() for m in _WORD.finditer(texts[i].as_py())]
                    spans = [
                        {"first": a, "last": b - 1, "start": places[a][0], "end": places[b - 1][1]}
                        for a, b in zip(edges[::2], edges[1::2], strict=True)
                    ]
                column.append({"n_words": len(mark), "n_hit": int(mark.sum()), "items": sorted(ids), "spans": spans})
            values = pa.array(column, _TYPE)
            at = batch.schema.get_field_index(output)
            yield batch.append_column(output, values) if at < 0 else batch.set_column(at, output, values)

    return run


_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")]))),
    ]
)


def remove_passages(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``documents`` without the passages that ``find_passages`` finds; all rows stay."""
    name = free_name(documents, "leaks")
    found = find_passages(documents, benchmark, text_col=text_col, output=name, **options)
    spans, text = F.col(name)["spans"], F.col(text_col)
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda s, e: F.substring(text, s + 1, e - s))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)).drop(name)
