"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

Documents with the same shingle set are one group from the start. For the
others, bands of a MinHash signature name candidates, in two rounds, so that a
large group of copies costs one comparison per copy instead of one per pair:

1. Every document is checked against the smallest id in each of its buckets.
2. Within a bucket, only documents that round 1 left in different groups are
   compared. Their signatures are read batch by batch, and a pair is dropped
   once the similarity is below the threshold with near certainty.

Each link is confirmed on the full shingle sets. Pairs that other links have
joined in the meantime need no check.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.llm.components import connected_components
from flotilla.llm.row_keys import grouped_by_row, with_row_keys
from flotilla.llm.text_arrays import hashed_words, mix, releasing, row_blocks, shingle_rows, utf8_rows
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table

# 28 bands of 5: a pair at similarity 0.8 shares no band once in 65,000 times.
BANDS, BAND_ROWS = 28, 5
HASHES = BANDS * BAND_ROWS
# Hashes compared before each look at the posterior.
BATCH_HASHES = 20
# A pair is dropped when its chance to reach the threshold falls below this.
MISS_PROBABILITY = 1e-4
# Documents of a bucket compared by one call; larger buckets are split into pairs of blocks.
BLOCK_DOCUMENTS = 1000

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, HASHES, dtype=np.uint64) * 2 + 1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text in ascending order, in runs of rows.

    Yields the first row's number, the hashes and the offset of each row's.
    """
    data, offsets = utf8_rows(texts)
    for low, high in row_blocks(offsets):
        words, first = hashed_words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        shingles, rows = shingle_rows(words, first, size)
        order = np.lexsort((shingles, rows))
        shingles, rows = shingles[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        yield low, shingles[new], np.searchsorted(rows[new], np.arange(high - low + 1))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Shingle count, digest of the shingle set and MinHash signature of each text."""
    @releasing
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, shingles, offsets in shingle_sets(batch.column(1), size):
                counts = np.diff(offsets)
                signed = np.zeros((len(counts), HASHES), "<u2")
                full = np.flatnonzero(counts)
                if len(full):
                    for k, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(shingles * factor, offsets[full])
                        signed[full, k] = mix(least) >> np.uint64(48)
                raw = memoryview(np.ascontiguousarray(shingles)).cast("B")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, len(counts)), pa.array(counts),
                    pa.array([hashlib.blake2b(raw[8 * a:8 * b], digest_size=16).digest()
                              for a, b in zip(offsets, offsets[1:])], pa.binary()),
                    pa.array([row.tobytes() for row in signed], pa.binary()),
                ], names=["doc_id", "n_shingles", "digest", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, signature binary")


def band_buckets(signed: DataFrame) -> DataFrame:
    """``doc_id`` and ``bucket`` for every band of every signature."""
    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _signature_array(batch.column(1)).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            keys = np.zeros(values.shape[:2], np.uint64) + mix(np.arange(1, BANDS + 1, dtype=np.uint64))
            for k in range(BAND_ROWS):
                keys = mix(keys ^ values[:, :, k])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(values)), BANDS))),
                pa.array(keys.reshape(-1).view(np.int64))], names=["doc_id", "bucket"])

    return signed.select("doc_id", "signature").mapInArrow(cut, "doc_id long, bucket long")


def _signature_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, HASHES)


@lru_cache(maxsize=4)
def fewest_matches(similarity: float, miss: float = MISS_PROBABILITY) -> list[int]:
    """After each batch, the fewest equal hashes with which a pair may still be similar enough.

    Starting from a uniform belief, the chance that the similarity reaches the
    threshold after k of n equal hashes follows a beta distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        for k in range(n + 1):
            log = k * np.log(grid) + (n - k) * np.log1p(-grid)
            belief = np.exp(log - log.max())
            if belief[grid >= similarity].sum() >= miss * belief.sum():
                break
        least.append(k)
    return least


def similar_pairs(left: np.ndarray, right: np.ndarray, allowed: np.ndarray,
                  similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose signatures leave the threshold possible."""
    i, j = np.nonzero(allowed)
    matches = np.zeros(len(i), np.int64)
    for step, least in enumerate(fewest_matches(similarity)):
        part = slice(step * BATCH_HASHES, (step + 1) * BATCH_HASHES)
        matches += np.count_nonzero(left[i, part] == right[j, part], axis=1)
        keep = matches >= least
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("shared"),
        (F.size("of_a") + F.size("of_b")).cast("long").alias("total"))
    return both.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


class _Joined:
    """Groups of a block's documents, joined by links as these are confirmed."""

    def __init__(self, groups: np.ndarray, shingles: pa.ListArray, percent: int):
        _, first, own = np.unique(groups, return_index=True, return_inverse=True)
        self.up = first[own].tolist()
        self.values = np.asarray(shingles.values)
        self.offsets = np.asarray(shingles.offsets)
        self.percent = percent

    def top(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def link(self, a: int, b: int) -> bool:
        """Whether the full sets link two documents that nothing has linked so far."""
        x, y = self.top(a), self.top(b)
        if x == y:
            return False
        left, right = (self.values[self.offsets[k]:self.offsets[k + 1]] for k in (a, b))
        shared = len(np.intersect1d(left, right, assume_unique=True))
        if 100 * shared < self.percent * (len(left) + len(right) - shared):
            return False
        self.up[max(x, y)] = min(x, y)
        return True


def _in_block_pairs(own: DataFrame) -> DataFrame:
    """Documents of buckets with several groups, once for each pair ``i``, ``j`` of blocks to compare.

    A group that fills a block has blocks of its own, which meet all blocks but those of
    the same group; the other documents of a bucket share blocks. So an outsider among
    many near-copies is compared with each of them, and they are not sent to meet each other.
    """
    sizes = own.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") >= BLOCK_DOCUMENTS).select("bucket", "group", F.col("group").alias("owner"))
    owner = F.when(F.col("n") >= BLOCK_DOCUMENTS, F.col("group")).alias("owner")
    blocks = (sizes.groupBy("bucket", owner).agg(F.sum("n").alias("n"), F.count("*").alias("groups"))
                   .groupBy("bucket").agg(
                       F.collect_list(F.struct("owner", F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("parts"))).alias("blocks"),
                       F.sum("groups").alias("groups"))
                   .where("groups > 1").drop("groups"))

    def name(owner: Column, part: Column) -> Column:
        return F.concat_ws(":", owner.cast("string"), part.cast("string"))

    def parts_of(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), x["parts"] - 1), lambda part: name(x["owner"], part))

    mine = F.filter("blocks", lambda x: x["owner"].eqNullSafe(F.col("owner")))[0]["parts"]
    met = F.filter("blocks", lambda x: x["owner"].isNull() | ~x["owner"].eqNullSafe(F.col("owner")))
    return (own.join(blocks, "bucket").join(large, ["bucket", "group"], "left")
               .withColumn("block", name(F.col("owner"), F.pmod(F.xxhash64("doc_id"), mine)))
               .withColumn("other", F.explode(F.flatten(F.transform(met, parts_of))))
               .select("bucket", "doc_id", "group", "hub", "block",
                       F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))


def _across_groups(members: DataFrame, signed: DataFrame, sets: DataFrame, groups: DataFrame,
                   percent: int) -> DataFrame:
    """Confirmed links between documents of one bucket that are in different groups.

    Of the links in a bucket only those that join two groups are returned, so a
    large group gives one row per document and not one per pair.
    """
    own = (members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                  .withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id"))
    placed = _in_block_pairs(own)
    rows = placed.join(signed.select("doc_id", "n_shingles", "signature").join(sets, "doc_id"), "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        ids, group, hub, size = (table.column(c).to_numpy() for c in ("doc_id", "group", "hub", "n_shingles"))
        values = _signature_array(table.column("signature"))
        first, second = (np.flatnonzero(pc.equal(table.column("block"), table.column(c)[0])) for c in "ij")
        joined = _Joined(group, table.column("shingles").combine_chunks(), percent)
        found = []
        for low in range(0, len(first), 200):
            x = first[low:low + 200]
            allowed = group[x][:, None] != group[second]
            allowed &= (ids[x][:, None] != hub[second]) & (hub[x][:, None] != ids[second])
            allowed &= 100 * np.minimum(size[x][:, None], size[second]) >= (
                percent * np.maximum(size[x][:, None], size[second]))
            i, j = similar_pairs(values[x], values[second], allowed, percent / 100)
            found += [(ids[a], ids[b]) for a, b in zip(x[i].tolist(), second[j].tolist()) if joined.link(a, b)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return rows.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Words are compared with A to Z in lower case. A
    document's set holds its distinct runs of ``shingle_words`` words; one with
    fewer words has them all as its only run; one without words or text has an
    empty set and links with nothing. Documents are linked when at least
    ``percent`` in a hundred of the shingles in either set are in both.
    ``component_id`` is the smallest id that links lead to, itself included; the
    document that has it is ``kept``. Of documents with equal ids only one is, and those
    without an id come last.
    """
    return grouped_by_row(lambda rows: _near_duplicates(rows, shingle_words, percent),
                          docs.select("doc_id", "text"), "doc_id")


def _near_duplicates(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` of documents whose ids are never null or repeated, without ``kept``."""
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    every = materialize_table(signatures(docs, shingle_words), f"{folder}/signatures")
    signed = materialize_table(
        every.where("n_shingles > 0").groupBy("digest")
             .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
             .select("digest", "first.*"), f"{folder}/distinct")
    buckets = band_buckets(signed)
    hubs = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
                   .where("n > 1").select("bucket", "hub"))
    members = materialize_table(buckets.join(hubs, "bucket"), f"{folder}/members")
    texts = docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi")

    @releasing
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, values, offsets in shingle_sets(batch.column(1), shingle_words):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, len(offsets) - 1),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))],
                    names=["doc_id", "shingles"])

    sets = materialize_table(texts.mapInArrow(shingles, "doc_id long, shingles array<long>"), f"{folder}/sets")
    to_hubs = members.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    first = materialize_table(_confirmed(to_hubs, sets, percent), f"{folder}/links-1")
    groups = connected_components(first)
    second = _across_groups(members, signed, sets, groups, percent)
    groups = connected_components(second.unionByName(groups.toDF("a", "b")))
    classes = (signed.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                     .select("digest", F.coalesce("component_id", "doc_id").alias("component_id")))
    # a group's smallest id is the smallest of its sets' first documents
    return (every.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
                 .join(classes, "digest", "left")
                 .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word runs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays."""
    keyed, key = with_row_keys(docs, "doc_id")
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    first = groups.where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(first, key, "left_semi").select(*docs.columns)
