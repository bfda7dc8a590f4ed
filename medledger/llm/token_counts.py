"""Token counts of documents of any length with a SentencePiece model.

Ordinary texts are encoded whole.  A huge text is encoded in overlapping chunks that
carry offsets.  Neighbouring chunks are spliced at a boundary in their overlap that both
agree on and that is proven stable: no piece of the vocabulary contains the two
characters on its sides, so no merge can ever cross it and the encoding of the whole text
breaks there, too.  When an overlap holds no such boundary, it is widened, up to a chunk
that holds all the text since the last splice.  Counts therefore equal those of the whole
text, while no more than a few chunks are encoded at a time.

Results for unusual rows: NULL and empty texts have no bytes and no tokens; rows are
independent, so repeated ids give repeated rows; an empty table gives an empty one; other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from medledger.llm.batches import text_slices, texts_of

#: Characters of a chunk, and of the first overlap that is tried between two chunks.
CHUNK_CHARS = 8192
OVERLAP_CHARS = 128

_SPACE = "▁"  # stands for a space in pieces


class PieceCounter:
    """Counts the tokens of texts; ``model`` is the content of a SentencePiece BPE model."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._chunk, self._overlap = chunk, overlap
        pieces = map(self._encoder.id_to_piece, range(self._encoder.get_piece_size()))
        self._within = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}

    def _stable(self, text: str, at: int) -> bool:
        return text[at - 1 : at + 1].replace(" ", _SPACE) not in self._within

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where the tokens of ``text[begin:end]`` start, one entry a token."""
        found = self._encoder.encode(text[begin:end], return_type="offset_mapping")
        return [begin + start for start, _ in found["offsets"]]

    def count_long(self, text: str) -> int:
        """Tokens of one text, encoded chunk by chunk."""
        total, splice, begin, end = 0, 0, 0, min(self._chunk, len(text))
        starts = self._starts(text, begin, end)
        while end < len(text):
            overlap, joint = self._overlap, None
            while joint is None and end - overlap > splice:
                new_begin, new_end = end - overlap, min(len(text), end - overlap + max(self._chunk, 2 * overlap))
                new_starts = self._starts(text, new_begin, new_end)
                common = set(starts).intersection(new_starts)
                joint = min((c for c in common if c > max(new_begin, splice) and self._stable(text, c)), default=None)
                overlap *= 2
            if joint is None:  # nothing stable since the last splice: take in more text
                end = min(len(text), end + 2 * (end - begin))
                starts = self._starts(text, begin, end)
            else:
                total += sum(splice <= s < joint for s in starts)
                splice, begin, end, starts = joint, new_begin, new_end, new_starts
        return total + sum(s >= splice for s in starts)

    def count(self, texts: list[str]) -> list[int]:
        whole = iter(self._encoder.encode([t for t in texts if len(t) <= self._chunk], return_type="numpy", num_threads=1))
        return [len(next(whole)) if len(t) <= self._chunk else self.count_long(t) for t in texts]


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceCounter:
    """One instance for all tasks of a Python worker."""
    return PieceCounter(model)


def count_tokens(
    documents: DataFrame, model: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id_col, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).

    ``model`` is the path of the model file, read on the driver and sent to the executors
    (a file of a few megabytes).
    """
    content = documents.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _loaded(content.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts = pa.array(counter.count(texts_of(part, "text")), pa.int64())
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column("id"), "n_bytes": part.column("n_bytes"), "n_tokens": counts}
                )

    rows = documents.selectExpr(
        f"`{id_col}` AS id", f"`{text_col}` AS text", f"CAST(coalesce(octet_length(`{text_col}`), 0) AS bigint) AS n_bytes"
    )
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.selectExpr(f"id AS `{id_col}`", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit")
