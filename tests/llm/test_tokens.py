"""Packing and token files against plain encoding of each text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from flotilla.llm.packing import pack_documents, packed_sequences
from flotilla.llm.token_files import (decode_blocks, encode_blocks, read_token_files,
                                      token_file_index, write_token_files)
from flotilla.session import new_run_dir

VOCABULARIES = [os.path.join(os.environ["TOKENIZER_DIR"], x)
                for x in ("byte_bpe_50k.json", "word_bpe_49k.json")]
# Made up for the test: odd white space, scripts, nulls and repeats.
TEXTS = ["a  b", " x", "x ", "a   b c", "é è à.", None, "", "it's a\n\n test\nof. it,\tx", "日本 語 の 文",
         "ab　 cd  ef", "x ́ý. z", "the word " * 3000, "same", "same"]


def ids_of(vocabulary, text, end):
    return [*Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 3, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_pieces_tile_each_document(docs, vocabulary):
    rows = pack_documents(docs, vocabulary, end_id=0, max_length=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i * 7 - 3), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == ids_of(vocabulary, text, 0)
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.length * 4 == len(r.ids) and r.length & (r.length - 1) == 0 for r in own)
        short = [r.length for r in own if r.length < 64]
        assert len(set(short)) == len(short)


def test_max_length_must_be_a_power_of_two(docs):
    with pytest.raises(ValueError):
        pack_documents(docs, VOCABULARIES[0], max_length=1000)


@pytest.mark.parametrize("ids", [
    [], [5], [7] * 600, list(range(2000)), [0, 2**32 - 1] * 300, [3] * 1000 + [2**31]])
def test_blocks_give_back_their_ids(ids):
    assert decode_blocks(encode_blocks(np.array(ids, np.uint32))).tolist() == ids


def test_blocks_give_back_random_ids():
    rng = np.random.default_rng(3)
    for n in (511, 512, 513, 5000):
        ids = (rng.pareto(0.5, n) * 100).clip(0, 2**32 - 1).astype(np.uint32)
        assert np.array_equal(decode_blocks(encode_blocks(ids)), ids)


def test_token_files_keep_order_and_positions(spark, docs):
    path = new_run_dir(spark, "test-token-files")
    write_token_files(docs, path, VOCABULARIES[1], end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = ids_of(VOCABULARIES[1], text, 2)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, docs):
    none = docs.where("false")
    assert pack_documents(none, VOCABULARIES[0]).count() == 0
    path = new_run_dir(spark, "test-no-tokens")
    write_token_files(none, path, VOCABULARIES[0], end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_checksums_over_the_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    index = token_file_index(spark, folder).collect()
    assert len(index) == len(texts)
    for r in index[:50]:
        ids = np.array(ids_of(VOCABULARIES[1], texts[r.doc_id], 2), "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
    packed = packed_sequences(spark, folder)
    totals = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "n").collect()}
    for doc_id in list(texts)[:50]:
        assert totals[doc_id] == len(ids_of(VOCABULARIES[0], texts[doc_id], 0))
