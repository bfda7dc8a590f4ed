"""Finding credentials in documents, with structural confirmation.

Three patterns name likely secrets directly: assignments to names such as ``password``,
access-key ids, and long runs of lower-case hex digits.  Encoded material is reported
only after its structure is confirmed: candidates in base64 or hex are decoded, and

* a ``private_key`` must parse as a DER key (PKCS #1, PKCS #8 or SEC 1) whose nested
  lengths fill their parents exactly, or as an OpenSSH key whose length-prefixed fields
  lie within it; its lines may be indented, or joined by escaped line ends as in JSON;
* a ``signed_token`` must start with a header that decodes to a JSON object naming its
  signature algorithm.

Offsets are in code points, ends exclusive.  Results for unusual rows: a NULL or empty
text has no spans; rows are independent, so repeated ids give repeated rows; an empty
table gives an empty one; other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from medledger.llm.batches import text_slices, texts_of

#: Kinds of spans, in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # a run of 16 or more is the whole run
_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
# In quoted text a line end may be written as an escape, whose letter is not part of what follows.
_ESCAPED = r"(?<=\\[nrt])|(?<=\\)(?![nrt])"
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
_LINE = re.compile(rf"(?:(?<![A-Za-z0-9+/\\])|{_ESCAPED})[A-Za-z0-9+/]{{40,}}")
_RUN = re.compile(rf"[A-Za-z0-9+/]+(?:{_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
_TOKEN = re.compile(
    rf"(?:(?<![A-Za-z0-9_\\-])|{_ESCAPED})([A-Za-z0-9_-]{{16,}})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"
)

# Bytes classed as hex digits (h) or not, and as characters of encoded text (b) or not:
# a search for a long run of one letter finds the few texts worth a closer look.
_HEX_CLASS = bytes(104 if b in b"0123456789abcdef" else 32 for b in range(256))
_ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
_ENCODED_CLASS = bytes(98 if b in _ENCODED else 32 for b in range(256))

_INTEGER, _OCTETS, _SEQUENCE = 0x02, 0x04, 0x30
_OPENSSH = b"openssh-key-v1\x00"
# How keys start: a sequence, its length and an integer, or the first bytes of an OpenSSH key.
_KEY_START = re.compile(rb"0(?:[\x00-\x7F]|\x81.|\x82..|\x83.{3}|\x84.{4})\x02|openssh", re.DOTALL)


def _field(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER field at ``at``; None if it doesn't fit."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at : at + n], "big"), at + n
    return (tag, at, at + size) if at + size <= end else None


def _fields(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The fields that fill ``data[at:end]`` exactly."""
    found = []
    while at < end:
        field = _field(data, at, end)
        if field is None:
            return None
        found.append(field)
        at = field[2]
    return found


def _der_key(data: bytes) -> int:
    """Length of the private key in DER that ``data`` starts with, else 0."""
    outer = _field(data, 0, len(data))
    if outer is None or outer[0] != _SEQUENCE:
        return 0
    fields = _fields(data, outer[1], outer[2])
    if not fields or len(fields) < 2 or fields[0][0] != _INTEGER or fields[0][2] - fields[0][1] != 1:
        return 0
    tags = [f[0] for f in fields]
    rsa = len(tags) >= 9 and set(tags[:9]) == {_INTEGER}
    curve = tags[1] == _OCTETS and fields[1][2] - fields[1][1] >= 16
    wrapped = False
    if tags[1] == _SEQUENCE and len(tags) > 2 and tags[2] == _OCTETS:
        algorithm = _fields(data, fields[1][1], fields[1][2])
        wrapped = bool(algorithm) and algorithm[0][0] == 0x06  # an object identifier
    return outer[2] if rsa or curve or wrapped else 0


def _openssh_key(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` starts with, else 0."""
    if not data.startswith(_OPENSSH):
        return 0
    at, sizes = len(_OPENSSH), []
    for field in range(6):  # cipher, derivation, its options, number of keys, public, private
        if at + 4 > len(data):
            return 0
        value, at = int.from_bytes(data[at : at + 4], "big"), at + 4
        if field == 3:
            if value != 1:
                return 0
        else:
            sizes.append(value)
            at += value
    return at if at <= len(data) and sizes[0] and sizes[3] and sizes[4] else 0


def _starts_key(line: str) -> bool:
    """Whether a line of encoded text can be the first one of a private key."""
    if _KEY_START.match(base64.b64decode(line[:12])):
        return True
    digits = re.match(r"(?:[0-9A-Fa-f]{2}){7,9}", line)
    return bool(digits and _KEY_START.match(bytes.fromhex(digits[0])))


def _private_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of private keys; each may start at any line of a longer encoded run."""
    last = 0
    for line in _LINE.finditer(text):
        if line.start() >= last and _starts_key(line[0]):
            if end := _key_end(text, *_RUN.match(text, line.start()).span()):
                yield "private_key", line.start(), end
                last = end


def _key_end(text: str, start: int, end: int) -> int:
    """Where the private key ends that the encoded run ``text[start:end]`` starts with, else 0."""
    breaks = [m.span() for m in _BREAK.finditer(text, start, end)]
    lines = zip([start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end], strict=True)
    places = [i for line in lines for i in range(*line) if text[i] != "="]
    run = "".join([text[i] for i in places])
    forms = [(4, 3, lambda: base64.b64decode(run[: len(run) // 4 * 4] + (run[len(run) // 4 * 4 :] + "==")[:4] * (len(run) % 4 > 1)))]
    digits = re.match(r"[0-9A-Fa-f]*", run)[0]
    if len(digits) >= 64:
        forms.append((2, 1, lambda: bytes.fromhex(digits[: len(digits) // 2 * 2])))
    for characters, size, decoded in forms:
        try:
            data = decoded()
        except (binascii.Error, ValueError):
            continue
        length = _der_key(data) or _openssh_key(data)
        if length:
            last = min(len(places), -(-length * characters // size)) - 1
            stop = places[last] + 1
            while characters == 4 and stop < end and text[stop] == "=":
                stop += 1
            return stop
    return 0


def _signed_header(part: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in ``text``, by start and then kind."""
    raw, found = text.encode(), []
    lower = raw.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"h" * 16 in raw.translate(_HEX_CLASS):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    runs = raw.translate(_ENCODED_CLASS)
    if b"b" * 16 in runs:
        if b"b" * 40 in runs:
            found += _private_keys(text)
        found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if _signed_header(m[1])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col`` and ``secrets``, an array of ``(kind, start, end)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                spans = [
                    [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts_of(part, "text")
                ]
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "secrets": pa.array(spans, _SPANS)})

    rows = documents.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, secrets array<struct<kind: string, start: int, end: int>>")
    return found.withColumnRenamed("id", id_col)
