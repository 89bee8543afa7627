"""Groups of nearly equal embeddings, found with spherical-cap filters.

Filter directions come from a product code: a rotated vector is cut into blocks
and every block has a few random directions; each combination of them is one
filter. A vector passes the filters whose directions it exceeds a threshold on,
set so that each vector passes equally many; they are found block by block,
without listing the others. Vectors that pass the same filter are compared. A pair is counted at the smallest filter it shares, so no
list of pairs is ever stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.llm.components import connected_components
from flotilla.llm.row_keys import grouped_by_row
from flotilla.llm.text_arrays import mix, utf8_rows
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table

# Filters that a vector passes in each of the codes. With a million filters, one pair
# in 2,000 at cosine 0.98 shares none; with a few thousand hardly any.
PASSED_FILTERS, CODES = 8, 2
# Vectors expected in one filter; the number of filters follows the number of vectors.
FILTER_VECTORS = 200
CODE_BLOCKS = 4
# Vectors of one filter compared at once; larger filters are split into pairs of blocks.
BLOCK_VECTORS = 1000


class ProductCode:
    """Filter directions for vectors of ``size`` components: a few codes of about ``filters`` each."""

    def __init__(self, size: int, filters: int):
        rng = np.random.Generator(np.random.PCG64(size))
        blocks = min(CODE_BLOCKS, size)
        self.bounds = np.linspace(0, size, blocks + 1).astype(int)
        self.words = max(2, int(np.ceil(filters ** (1 / blocks))))
        self.filters = self.words ** blocks
        self.codes = []
        for _ in range(CODES):
            directions = [rng.standard_normal((self.words, high - low))
                          for low, high in zip(self.bounds, self.bounds[1:])]
            self.codes.append((np.linalg.qr(rng.standard_normal((size, size)))[0],
                               [d / np.linalg.norm(d, axis=1, keepdims=True) for d in directions]))

    def passed(self, vectors: np.ndarray) -> np.ndarray:
        """Numbers of the filters that each unit vector passes, in a row of its own.

        The best combinations of all blocks begin with the best of the first
        few, so only those are carried from block to block.
        """
        found = []
        for k, (rotation, directions) in enumerate(self.codes):
            turned = vectors @ rotation
            total, number = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
            for low, high, words in zip(self.bounds, self.bounds[1:], directions):
                own = turned[:, low:high] @ words.T
                total = (total[:, :, None] + own[:, None, :]).reshape(len(vectors), -1)
                number = (number[:, :, None] * self.words + np.arange(self.words)).reshape(len(vectors), -1)
                count = min(PASSED_FILTERS, total.shape[1])
                best = np.argpartition(-total, count - 1, axis=1)[:, :count]
                total, number = (np.take_along_axis(x, best, axis=1) for x in (total, number))
            found.append(number + k * self.filters)
        return np.concatenate(found, axis=1)


@lru_cache(maxsize=8)
def _product_code(size: int, filters: int) -> ProductCode:
    return ProductCode(size, filters)


def _unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one size, stored as doubles, at length 1."""
    vectors = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _prepared(vectors: DataFrame) -> DataFrame:
    """Each vector as doubles with a digest of its label and values; null if it can't be compared."""
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            values = np.asarray(pc.fill_null(column.values.cast(pa.float64()), np.nan)) + 0.0
            offsets = np.asarray(column.offsets)
            usable = np.asarray(pc.and_(column.is_valid(), batch.column(2).is_valid()))
            raw: list[bytes | None] = []
            for a, b, fine in zip(offsets, offsets[1:], usable):
                own = values[a:b]
                raw.append(own.astype("<f8").tobytes() if fine and np.isfinite(own).all() and own.any() else None)
            digests = [x and hashlib.blake2b(f"{label} ".encode() + x, digest_size=16).digest()
                       for x, label in zip(raw, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(digests, pa.binary()), pa.array(raw, pa.binary())],
                names=["vec_id", "label", "digest", "vector"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "embedding", "label").mapInArrow(
        prepare, f"vec_id long, label {label}, digest binary, vector binary")


def _filters(distinct: DataFrame, filters: int) -> DataFrame:
    """``vec_id`` and all filters of each distinct vector, as sorted keys that hold its label too."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch.column(2)))
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                number = _product_code(int(size) // 8, filters).passed(_unit_vectors(own.column(2)))
                labels = np.array([int.from_bytes(hashlib.blake2b(f"{x} {size}".encode(), digest_size=8).digest())
                                   for x in own.column(1).to_pylist()], np.uint64)
                keys = np.sort(mix(labels[:, None] + mix(number.astype(np.uint64))).view(np.int64), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(own) + 1) * keys.shape[1], pa.int32()), pa.array(keys.reshape(-1)))],
                    names=["vec_id", "filters"])

    return distinct.select("vec_id", "label", "vector").mapInArrow(place, "vec_id long, filters array<long>")


def _smaller_filter_shared(left: np.ndarray, right: np.ndarray, here: int) -> np.ndarray:
    """Whether rows of two padded lists have a filter below ``here`` in common."""
    out = np.zeros(len(left), bool)
    for low in range(0, len(left), 50_000):
        a, b = left[low:low + 50_000], right[low:low + 50_000]
        for k in range(a.shape[1]):
            out[low:low + 50_000] |= ((a[:, k, None] == b).any(axis=1)) & (a[:, k] < here)
    return out


def _least_reachable(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each place, the place of the smallest id that the links lead to."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    i, j, least = rank[i], rank[j], np.arange(len(ids))
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        least = least[least]
        if np.array_equal(before, least):
            return order[least][rank]


def _links(distinct: DataFrame, passed: DataFrame, cosine: float) -> DataFrame:
    """Per vector and filter, the weight of newly linked vectors and the smallest id they lead to."""
    members = passed.select("vec_id", F.explode("filters").alias("filter"))
    shared = (members.groupBy("filter").count().where("count > 1")
                     .select("filter", F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks")))
    # a vector of block k meets every block i <= k as the later side, and every j >= k as the earlier one
    placed = (members.join(shared, "filter").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
                     .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                     .select("filter", "vec_id", "block", F.least("block", "other").alias("i"),
                             F.greatest("block", "other").alias("j")))
    rows = placed.join(distinct.select("vec_id", "copies", "vector").join(passed, "vec_id"), "vec_id")

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        here, i, j = (table.column(c)[0].as_py() for c in ("filter", "i", "j"))
        vectors = _unit_vectors(table.column("vector").combine_chunks())
        lists = table.column("filters").to_pylist()
        filters = np.full((len(lists), max(map(len, lists))), np.iinfo(np.int64).max)
        for row, own in zip(filters, lists):
            row[:len(own)] = own
        first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
        near = vectors[first] @ vectors[second].T >= cosine
        a, b = np.nonzero(near)
        a, b = first[a], second[b]
        a, b = (a[a < b], b[a < b]) if i == j else (a, b)
        least = _least_reachable(ids, a, b)
        new = ~_smaller_filter_shared(filters[a], filters[b], here)
        found = (np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids)))
        seen = np.union1d(a, b)
        return pa.table({"vec_id": ids[seen], "links": found[seen].astype(np.int64), "least": ids[least[seen]]})

    return rows.groupBy("filter", "i", "j").applyInArrow(compare, "vec_id long, links long, least long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``vectors`` needs an integer ``vec_id``, ``embedding``, an
    array of numbers, and ``label``; other columns are ignored. Vectors of
    equal label and size are linked when their cosine, in doubles, is at least
    ``cosine``. Null labels and vectors that are null, empty, zero or hold null
    or non-finite numbers link with nothing. ``n_links`` counts the vectors
    linked directly, and ``component_id`` is the smallest id that links lead
    to, itself included. Equal vectors always link; of others, a pair is missed
    if it shares no filter, which hardly one in a thousand does right at the threshold.
    The vector that a group is named after is ``kept``; of equal ids only one is, and
    null ids come last.
    """
    return grouped_by_row(lambda rows: _similar_vectors(rows, cosine), vectors.select("vec_id", "embedding", "label"), "vec_id")


def _similar_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """:func:`similar_vectors` of rows whose ids are never null or repeated, without ``kept``."""
    folder = new_run_dir(vectors.sparkSession, "similar-vectors")
    every = materialize_table(_prepared(vectors), f"{folder}/vectors")
    distinct = materialize_table(
        every.where("digest is not null").groupBy("digest")
             .agg(F.min(F.struct("vec_id", "label", "vector")).alias("first"), F.count("*").alias("copies"))
             .select("digest", "first.*", "copies"), f"{folder}/distinct")
    filters = max(256, PASSED_FILTERS * distinct.count() // FILTER_VECTORS)
    passed = materialize_table(_filters(distinct, filters), f"{folder}/filters")
    links = materialize_table(_links(distinct, passed, cosine), f"{folder}/links")
    groups = connected_components(links.select("vec_id", "least")).withColumnRenamed("id", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return every.select("vec_id", "digest").join(classes, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def similar_embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label at cosine 0.98 or more, of which the first is kept."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
