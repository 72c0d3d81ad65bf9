"""Tokenizing operators against the libraries that own the vocabularies."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from donorscope.llm import sentence_pieces, token_counts, token_files
from donorscope.session import scratch_path

# Made up for the tests: blanks of all kinds, special strings, characters outside the vocabularies.
TEXTS = [None, "", " ", "a", "  two  words \n\n and\ttabs ", "x" * 300, "<|endoftext|>A <|ENDOFTEXT|> b<|startoftext|>",
         "ΑΣ ΣΑΣ İx", "é e\u0301 \u0301a", "a\x1cb \x1f c", "日本 語😀", "▁a▁▁b", "<s> </s><unk>", "1234 don't I'LL ''s",
         "ends with blanks   ", "Plain words, cut at blanks;\nagain: plain! 12, x1. a.. é?", "The quick brown fox. " * 50]


def _folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packing_gives_ids_back(bits):
    for size in (0, 1, 63, 64, 1000):
        ids = np.random.default_rng(size).integers(0, 2 ** bits, size, dtype=np.uint32)
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-size // 64) * 8 * bits
        assert (token_files.unpack(packed, bits, size) == ids).all()


def test_token_files_hold_the_librarys_ids(spark, docs):
    from tokenizers import Tokenizer

    path = scratch_path(spark, "test-blocks")
    token_files.write_token_blocks(docs, path, _folder("byte_bpe_50k.json"), end_id=2)
    got = token_files.token_index(token_files.read_token_blocks(spark, path)).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(_folder("byte_bpe_50k.json")), 0
    expected = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()))
    for row, (doc_id, text) in zip(got, expected, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        check = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (-1 if row.doc_id is None else row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), check)
        start += len(ids)


@pytest.mark.parametrize("chunk", [1, 3, 64, 1 << 16])
def test_counts_equal_the_librarys(docs, chunk):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_folder("word_bpe_49k.json"))
    got = token_counts.token_counts(docs, _folder("word_bpe_49k.json"), limit=50, chunk_chars=chunk).collect()
    expected = []
    for row in docs.collect():
        n = len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 50))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


@pytest.mark.parametrize("chunk", [1, 2, 5, 40, 1 << 16])
def test_pieces_equal_the_librarys(docs, chunk):
    from sentencepiece import SentencePieceProcessor

    lib = SentencePieceProcessor(model_file=_folder("piece_bpe_32k.model"))
    got = sentence_pieces.encode_documents(docs, _folder("piece_bpe_32k.model"), chunk).collect()
    expected = []
    for row in docs.collect():
        ids = lib.encode(row.text or "")
        expected.append((row.doc_id, ids, len(ids), "▁" not in (row.text or "")))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert token_counts.token_counts(none, _folder("word_bpe_49k.json")).collect() == []
    assert sentence_pieces.encode_documents(none, _folder("piece_bpe_32k.model")).collect() == []
    path = scratch_path(spark, "test-blocks")
    token_files.write_token_blocks(none, path, _folder("byte_bpe_50k.json"), end_id=2)
    assert token_files.token_index(token_files.read_token_blocks(spark, path)).collect() == []
