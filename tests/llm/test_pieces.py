"""SentencePiece ids against the sentencepiece library, and the way back."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from flotilla.llm.pieces import decode_pieces, encode_pieces, piece_round_trip

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def odd_texts() -> list:
    """Made up for the test: odd white space, scripts, control strings and random characters."""
    rng = random.Random(4)
    texts = [None, "", " ", "a  b", " x ", "\n", "a\n\n b\t c", "日本 語", "<s> </s> <0x41>", "ﬁ　y", "\0a\0",
             "no-spaces-" * 3000, "word " * 20_000, "same", "same", "1234 5.67", "é̂ 😀😀"]
    texts += [f"x{' ' * n}日{' ' * n}" for n in range(70)]
    letters = "aaaabcdeeeinnorstt  \n.,-'ABéüßж日0"
    texts += ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(4000)]
    texts += ["".join(rng.choices("aeinst", k=200)) for _ in range(200)]
    return texts


def test_ids_and_texts_equal_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string").repartition(3)
    encoded = encode_pieces(docs, MODEL)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    back = {r.doc_id: r.text for r in decode_pieces(encoded, MODEL).collect()}
    for i, text in enumerate(texts):
        assert ids[i] == library.encode(text or ""), repr(text)[:80]
        assert back[i] == (text or "")


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(none, MODEL), MODEL).count() == 0


def test_documents_come_back_whole(spark, library):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = piece_round_trip(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_pieces == len(library.encode(texts[r.doc_id]))
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
