"""Byte-pair encoding and decoding of documents with a word-level BPE vocabulary.

A text is normalised and split into words as the vocabulary's file demands; words never
influence each other's tokens, so each distinct word is encoded once.  New words enter a
prefix-sharing trie.  Every trie node keeps one state, the last token of the encoding of
the word's prefix that ends there, and a depth-first walk derives a node's state from its
ancestors' states.  Prefixes that many words share are therefore encoded once, and a
word's tokens are read off by following last tokens from its end to its start.

The state is sufficient because a sequence of tokens is the encoding of its text exactly
when each pair of neighbours is the encoding of the pair's text.  For every prefix,
exactly one token fits behind the encoding of what precedes it.

Results for unusual rows: a NULL or blank text has no tokens and decodes to the empty
text; rows are independent, so repeated ids give repeated rows; an empty table gives an
empty one; other columns of the input are ignored.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from medledger.llm.batches import text_slices, texts_of

#: Distinct words and neighbour checks that a Python worker remembers before it starts afresh.
CACHE_WORDS = 600_000
CACHE_PAIRS = 1_000_000

_END = "</w>"
_LAST = 0x1000  # added to the code of a word's last character, which has symbols of its own
_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_NEVER = 1 << 60


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


#: Letters and numbers that Unicode 16.0 added to 15.1.  Vocabularies of this kind split words by 16.0, Python knows 15.1.
_ADDED = """
1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D49 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B
1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D
16130-16139 16D40-16D6C 16D70-16D79 18CFF-18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5F0 1E5F1-1E5FA
"""
#: Capital letters added since 15.1: first, last, steps between them, and how far off the small letter is.
_CAPITALS = [
    (0x1C89, 0x1C89, 1, 1),
    (0xA7CB, 0xA7CB, 1, 0x264 - 0xA7CB),
    (0xA7CC, 0xA7CE, 2, 1),
    (0xA7D2, 0xA7D4, 2, 1),
    (0xA7DA, 0xA7DA, 1, 1),
    (0xA7DC, 0xA7DC, 1, 0x19B - 0xA7DC),
    (0x10D50, 0x10D65, 1, 0x20),
    (0x16EA0, 0x16EB8, 1, 0x1B),
]
_SMALL = {c: c + off for first, last, step, off in _CAPITALS for c in range(first, last + 1, step)}


def _as_class(codes: list[int]) -> str:
    """The inside of a character class with these code points, given in order."""
    starts = [c for c, before in zip(codes, [-1, *codes], strict=False) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -1], strict=True) if c + 1 != after]
    return "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in zip(starts, ends, strict=True))


def _recent_characters() -> tuple[str, str]:
    """Letters and numbers that Python does not know but ``regex`` may, and those of them that count as symbols."""
    added = [range(int(a, 16), int(b, 16) + 1) for a, b in (r.split("-") for r in _ADDED.split())]
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    recent = [ord(c) for c in known if unicodedata.category(c) == "Cn"] or [0x10FFFF]
    return _as_class(recent), _as_class([c for c in recent if not any(c in r for r in added)] or [0x10FFFF])


class WordBpe:
    """Encoder and decoder for a vocabulary file in the ``tokenizers`` JSON format.

    Supports lower-casing byte-level BPE with word-end symbols, whose white space is
    dropped and whose decoder joins token names with spaces.
    """

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        model = data["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != _END or data["decoder"]:
            raise ValueError("the vocabulary is not a BPE with word ends")
        names = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self._words = regex.compile(pattern)
        recent, symbols = _recent_characters()
        self._recent = regex.compile(f"[{recent}]")
        self._words_with_recent = regex.compile("(?V1)" + re.sub(r"\\p\{[LN]\}", lambda m: f"[{m[0]}--[{symbols}]]", pattern))
        self.names = {i: n.encode() for n, i in [*names.items(), *self.special.items()]}

        self._bytes = _byte_characters()
        text = {c: c for c in self._bytes} | {c + _END: chr(ord(c) + _LAST) for c in self._bytes}
        self._born = {names[n]: -1 for n in text}
        self._halves: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            text[a + b] = text[a] + text[b]
            token, pair = names[a + b], (names[a], names[b])
            self._rank[pair], self._born[token], self._halves[token] = rank, rank, pair
        self._right = {t: self._edge(t, 1) for t in self._born}
        self._left = {t: self._edge(t, 0) for t in self._born}
        # Tokens that their own text encodes to; others never occur.
        self._token = {s: names[n] for n, s in text.items() if self._reachable(names[n])}
        self._length = {t: len(s) for s, t in self._token.items()}
        self._starts = {s[:n] for s in self._token for n in range(len(s) + 1)}
        self._steps: dict[str, tuple[str, tuple[tuple[int, int], ...]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._ids: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> tuple[int, ...]:
        """The tokens that hold the outermost character of one side, in the order merges form them."""
        edge = [token]
        while edge[-1] in self._halves:
            edge.append(self._halves[edge[-1]][side])
        return tuple(reversed(edge))

    def _meeting(self, a: int, b: int) -> tuple[int, int] | None:
        """The first merge across the border of ``a`` and ``b`` while both are being formed."""
        left, right, i, j = self._right[a], self._left[b], 0, 0
        while True:
            next_left = self._born[left[i + 1]] if i + 1 < len(left) else _NEVER
            next_right = self._born[right[j + 1]] if j + 1 < len(right) else _NEVER
            across = self._rank.get((left[i], right[j]), _NEVER)
            # Of equal merges, the leftmost is applied first.
            if across < next_left and across <= next_right and across != _NEVER:
                return left[i], right[j]
            if next_left == next_right == _NEVER:
                return None
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _reachable(self, token: int) -> bool:
        todo = [token]
        while todo:
            t = todo.pop()
            if t in self._halves:
                if self._meeting(*self._halves[t]) != self._halves[t]:
                    return False
                todo += self._halves[t]
        return True

    def _step(self, text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Of a text's end: the longest part that starts a token, and the tokens with their lengths."""
        part = text
        while part not in self._starts:
            part = part[1:]
        ends = [part[i:] for i in range(len(part))]
        found = self._steps[text] = part, tuple((self._token[e], len(e)) for e in ends if e in self._token)
        return found

    def _encode_new(self, words: dict[str, str]) -> None:
        """Remember the ids of distinct words, given by their vocabulary characters.

        Sorted words visit the nodes of their trie depth first; ``last`` holds the states
        on the path from the root to the current node, ``tails`` what may continue as a
        token there.
        """
        if len(self._fits) > CACHE_PAIRS:
            self._fits.clear()
        steps, fits, length = self._steps.get, self._fits, self._length
        last, tails, previous = [-1], [""], ""
        for word in sorted(words):
            depth = 0
            for x, y in zip(word, previous, strict=False):
                if x != y:
                    break
                depth += 1
            del last[depth + 1 :], tails[depth + 1 :]
            tail, end = tails[depth], depth
            for character in word[depth:]:
                end += 1
                text = tail + character
                tail, tokens = steps(text) or self._step(text)
                for token, size in tokens:
                    if size == end:
                        break
                    pair = (last[end - size], token)
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self._meeting(*pair) is None
                    if fit:
                        break
                last.append(token)
                tails.append(tail)
            ids, at = [], end
            while at:
                ids.append(last[at])
                at -= length[last[at]]
            ids.reverse()
            self._ids[words[word]] = struct.pack(f"<{len(ids)}I", *ids)
            previous = word

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of white-space-free pieces of text."""
        words_of, find, known = {}, self._words.findall, self._ids
        for piece in pieces:
            if piece.isascii():
                words_of[piece] = find(piece.lower())
            else:  # lower-casing goes by single characters: a final sigma has no form of its own
                lower = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                recent = self._recent.search(lower)
                words_of[piece] = self._words_with_recent.findall(lower.translate(_SMALL)) if recent else find(lower)
        new, shown = {}, self._bytes
        for word in {w for words in words_of.values() for w in words} - known.keys():
            text = word if word.isascii() and word.isprintable() else "".join([shown[b] for b in word.encode()])
            new[text[:-1] + chr(ord(text[-1]) + _LAST)] = word
        self._encode_new(new)
        for piece, words in words_of.items():
            self._known[piece] = known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words])

    def _pieces(self, text: str) -> list[str]:
        """White-space-free pieces of ``text``; special tokens are pieces of their own."""
        if self._special and "<" in text and self._special.search(text):
            parts = self._special.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._pieces(part))]
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split alone
            return [p for p in _SPACE.split(text) if p]
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self._known) > CACHE_WORDS or len(self._ids) > CACHE_WORDS:
            self._known.clear()
            self._ids.clear()
        for content, token in self.special.items():
            self._known[content] = np.array([token], "<u4").tobytes()
        pieces = [self._pieces(t) for t in texts]
        self._learn({p for own in pieces for p in own} - self._known.keys())
        known = self._known.__getitem__
        return [b"".join(map(known, own)) for own in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The text of little-endian token ids, in UTF-8."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _loaded(spec: str) -> WordBpe:
    """One instance for all tasks of a Python worker."""
    return WordBpe(spec)


def encode(
    documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Token ids of every text: ``id_col, n_tokens, ids`` and, on request, ``decoded``.

    ``vocabulary`` is the path of the vocabulary file, read on the driver and sent to the
    executors (a file of a few megabytes).  ``ids`` is binary, four little-endian bytes a
    token, ready for a packed training file.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(spec.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = coder.encode(texts_of(part, "text"))
                columns = {
                    "id": part.column("id"),
                    "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
                if decoded:
                    columns["decoded"] = pa.array(map(coder.decode, ids), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, ids binary" + (", decoded string" if decoded else "")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(
    encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """The text of every row's token ids: ``id_col, decoded``; NULL ids give the empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(spec.value)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                texts = [coder.decode(i or b"") for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column("id"), "decoded": pa.array(texts, pa.binary()).cast(pa.string())}
                )

    rows = encoded.selectExpr(f"`{id_col}` AS id", f"`{ids_col}` AS ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, decoded string").withColumnRenamed("id", id_col)
