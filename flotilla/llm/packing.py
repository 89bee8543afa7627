"""Packs tokenised documents into training sequences of power-of-two lengths.

Each document is cut into pieces whose lengths are the binary digits of its
token count: first as many full-length pieces as fit, then one piece for each
power of two left. A piece is a sequence of its own, so no sequence holds two
documents and none needs padding. Sequences of equal length form a bucket,
from which a trainer draws its batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.llm.text_arrays import releasing
from flotilla.llm.tokenizing import encode_rows
from flotilla.sources.tables import read_table


def binary_pieces(counts: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and length of every piece, longest first within a row."""
    digits = max_length.bit_length() - 1
    full, rest = counts >> digits, counts & (max_length - 1)
    places = np.arange(digits - 1, -1, -1)
    row, place = np.nonzero((rest[:, None] >> places) & 1)
    rows = np.concatenate([np.repeat(np.arange(len(counts)), full), row])
    lengths = np.concatenate([np.full(full.sum(), max_length), 1 << places[place]])
    order = np.argsort(rows, kind="stable")
    return rows[order], lengths[order]


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0,
                   max_length: int = 1024) -> DataFrame:
    """One row per sequence: a piece of one document's token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty, and every text is followed by ``end_id``, so each
    row gives at least one sequence; repeated rows are packed once each.
    ``vocabulary`` is a tokenizers file that every executor can read, and
    ``max_length`` a power of two.

    Columns: ``doc_id``; ``start``, the document's ids before the piece;
    ``length``, also the bucket; ``ids``, little-endian unsigned 32-bit;
    ``doc_tokens``, the document's ids in all; ``sequence_id``, unique.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for low, ids, offsets in encode_rows(batch.column(1), vocabulary, end_id):
                counts = np.diff(offsets)
                rows, lengths = binary_pieces(counts, max_length)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array(low + rows)),
                    pa.array(ends - lengths - offsets[rows]),
                    pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(rows), [
                        None, pa.py_buffer((4 * np.append(0, ends)).astype(np.int32)),
                        pa.py_buffer(ids.astype("<u4"))]),
                    pa.array(counts[rows]),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, so a batch reads equal lengths."""
    sequences.write.partitionBy("length").parquet(path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of at most 1,024 ids over all documents, with a checksum of each one's ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def pack_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` as sequences of at most 1,024 ids, ready for :func:`write_buckets`."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
