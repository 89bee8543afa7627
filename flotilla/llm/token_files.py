"""Token ids stored in patched frame-of-reference blocks, in document order.

A block holds 512 ids as differences from the block's minimum. Most are packed
at a width that nine tenths of them fit; the high bits of the others stand in
an exception list. Blocks are grouped into segments of whole documents, one
segment per row of a Parquet table, each beginning with an index of its blocks'
starts. Spark writes and commits the files, so a lost task leaves no trace.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flotilla.llm.tokenizing import encode_rows
from flotilla.session import new_run_dir
from flotilla.sources.tables import read_table

BLOCK_IDS = 512
# Share of a block's ids that must fit the packed width.
PACKED_SHARE = 0.9
_HEADER = np.dtype([("start", "<u4"), ("minimum", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])


def _bits(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)


def _word(width: int) -> np.dtype:
    """The smallest big-endian integer that holds ``width`` bits."""
    return np.dtype(">u2" if width <= 16 else ">u4")


def encode_blocks(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids: their count, the index of blocks, then the blocks."""
    count = len(ids)
    blocks = -(-count // BLOCK_IDS)
    head = np.array([count], "<u4").tobytes()
    if not count:
        return head
    table = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK_IDS - count), "edge")
    table = table.reshape(blocks, BLOCK_IDS)
    minimum = table.min(axis=1)
    table = table - minimum[:, None]
    place = int(PACKED_SHARE * (BLOCK_IDS - 1))
    width = _bits(np.partition(table, place, axis=1)[:, place])
    high = (table.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    outliers = np.count_nonzero(high, axis=1)
    packed: list[bytes] = [b""] * blocks
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        if w:
            word = _word(w)
            bits = np.unpackbits(table[own].astype(word).view(np.uint8), axis=1)
            rows = np.packbits(bits.reshape(len(own), BLOCK_IDS, -1)[:, :, -w:].reshape(len(own), -1), axis=1)
            for k, row in zip(own, rows):
                packed[k] = row.tobytes()
    for k in np.flatnonzero(outliers):
        at = np.flatnonzero(high[k])
        packed[k] += at.astype("<u2").tobytes() + high[k, at].astype("<u4").tobytes()
    sizes = np.array([len(x) for x in packed])
    index = np.zeros(blocks, _HEADER)
    index["start"] = np.cumsum(sizes) - sizes
    index["minimum"], index["width"], index["exceptions"] = minimum, width, outliers
    return head + index.tobytes() + b"".join(packed)


def decode_blocks(data: bytes) -> np.ndarray:
    """The ids that :func:`encode_blocks` packed."""
    count = int(np.frombuffer(data, "<u4", 1)[0])
    blocks = -(-count // BLOCK_IDS)
    index = np.frombuffer(data, _HEADER, blocks, 4)
    body = np.frombuffer(data, np.uint8, offset=4 + blocks * _HEADER.itemsize)
    table = np.zeros((blocks, BLOCK_IDS), np.uint32)
    for w in np.unique(index["width"]):
        own = np.flatnonzero(index["width"] == w)
        w = int(w)
        if w:
            size = BLOCK_IDS * w // 8
            rows = body[index["start"][own].astype(np.int64)[:, None] + np.arange(size)]
            word = _word(w)
            bits = np.zeros((len(own), BLOCK_IDS, 8 * word.itemsize), np.uint8)
            bits[:, :, -w:] = np.unpackbits(rows, axis=1).reshape(len(own), BLOCK_IDS, w)
            table[own] = np.packbits(bits.reshape(len(own), -1), axis=1).view(word)
    for k in np.flatnonzero(index["exceptions"]):
        n, w = int(index["exceptions"][k]), int(index["width"][k])
        at = int(index["start"][k]) + BLOCK_IDS * w // 8
        places = body[at:at + 2 * n].view("<u2")
        table[k, places] |= body[at + 2 * n:at + 6 * n].view("<u4") << np.uint32(w)
    table += index["minimum"][:, None]
    return table.reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text, add ``end_id`` and store the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty. Rows with equal ids are all kept, next to each
    other; null ids come first. Each shard is one range of ids and its
    segments follow each other. ``vocabulary`` is a tokenizers file that every
    executor can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, ids, offsets in encode_rows(batch.column(1), vocabulary, end_id):
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard]), pa.array([start]), pa.array([len(ids)]),
                    pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()),
                                             batch.column(0).slice(low, rows)),
                    pa.array([encode_blocks(np.diff(offsets))]), pa.array([encode_blocks(ids)]),
                ], names=["shard", "start", "n_tokens", "doc_ids", "doc_lengths", "ids"])
                start += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(shards, "doc_id")
         .sortWithinPartitions("doc_id")
         .mapInArrow(encode, "shard long, start long, n_tokens long, "
                             f"doc_ids array<{kind}>, doc_lengths binary, ids binary")
         .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit.
    """
    segments = spark.read.parquet(path)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    # one row per shard, as many as the write had tasks
    before = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .withColumn("before", F.sum("n").over(Window.orderBy("shard")) - F.col("n"))
              .select("shard", "before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start, doc_ids, lengths, ids in zip(*batch.columns):
                counts = decode_blocks(lengths.as_py()).astype(np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(counts), shard.as_py())), doc_ids.values,
                    pa.array(start.as_py() + ends - counts), pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), len(counts), [
                        None, pa.py_buffer((4 * np.append(0, ends)).astype(np.int32)),
                        pa.py_buffer(decode_blocks(ids.as_py()).astype("<u4"))]),
                ], names=["shard", "doc_id", "start", "n_tokens", "ids"])

    rows = segments.select("shard", "start", "doc_ids", "doc_lengths", "ids").mapInArrow(
        decode, f"shard long, doc_id {kind}, start long, n_tokens long, ids binary")
    return rows.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids stand in the stored token files, with their checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, vocabulary, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
