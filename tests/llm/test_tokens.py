"""BPE coding and token counts against the tokenizer libraries themselves."""

import os
import struct

import pytest
import sentencepiece
from tokenizers import Tokenizer

from medledger.llm import bpe, token_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up to cover normalisation, special strings, ties between merges and long texts.
ODD = [
    None,
    "",
    " \n\t",
    "ΣΑΣ ΟΔΟΣ ΑΣ.",
    "İstanbul I'M don't they'll",
    "a\x1cb \x1d\x00 c\x7f \x85 ​",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "é ́a ﬁ ß ẞ ǅ K",
    "漢字 テスト😀😀 12½",
    "</w> <w> </w>x",
    "aaaaaaaaaaaaaaaaaaaaa!!!!!!!!!!!!!",
    "x" * 3000,
    "word " * 3000,
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, -i) for i, t in enumerate(ODD)], "doc_id int, text string, n_tokens int")


def test_ids_and_decoded_text_equal_the_library(spark, odd_dir, rows):
    library = Tokenizer.from_file(WORDS)
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").limit(150)
    for table in (rows, texts):
        expected = {(r["doc_id"], r["text"]) for r in table.collect()}
        joined = bpe.encode(table.selectExpr("struct(doc_id, text) AS doc_id", "text"), WORDS, decoded=True)
        for r in joined.collect():
            ids = library.encode(r["doc_id"]["text"] or "", add_special_tokens=False).ids
            assert list(struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"])) == ids
            assert r["n_tokens"] == len(ids)
            assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
            expected.discard((r["doc_id"]["doc_id"], r["doc_id"]["text"]))
        assert not expected


def test_decode_reads_stored_ids(spark, rows):
    stored = bpe.encode(rows, WORDS, decoded=True)
    again = bpe.decode(stored, WORDS)
    assert sorted(again.collect()) == sorted(stored.select("doc_id", "decoded").collect())
    empty = bpe.encode(rows.limit(0), WORDS)
    assert empty.columns == ["doc_id", "n_tokens", "ids"] and empty.count() == 0


def test_counts_equal_the_library(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = {r["doc_id"]: r for r in token_counts.count_tokens(rows, PIECES, limit=2000).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        count = len(library.encode(text or ""))
        assert found[i]["n_tokens"] == count and found[i]["over_limit"] == (count > 2000)
        assert found[i]["n_bytes"] == len((text or "").encode())


@pytest.mark.parametrize("text", ["漢字" * 90, "abc" * 200, "a" * 500, " " * 333, "x  y   z" * 50, "éü" * 90, "▁ ▁a" * 60])
def test_chunks_are_spliced_where_the_whole_text_breaks(text):
    with open(PIECES, "rb") as f:
        model = f.read()
    small = token_counts.PieceCounter(model, chunk=40, overlap=3)
    assert small.count([text]) == [len(sentencepiece.SentencePieceProcessor(model_proto=model).encode(text))]


def test_every_character_splits_words_as_in_the_library():
    """All of the first two planes and the tags, each between two letters."""
    with open(WORDS, encoding="utf-8") as file:
        spec = file.read()
    library, own = Tokenizer.from_str(spec), bpe.WordBpe(spec)
    codes = [*range(0xD800), *range(0xE000, 0x20000), *range(0xE0000, 0xE0200)]
    for first in range(0, len(codes), 20_000):
        texts = [f"a{chr(c)}b" for c in codes[first : first + 20_000]]
        found = [list(struct.unpack(f"<{len(ids) // 4}I", ids)) for ids in own.encode(texts)]
        assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
