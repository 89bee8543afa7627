"""Document fingerprints from chains of content words that follow common words.

Common words stand throughout running text but seldom in menus, tables and
other frames around it. Each one opens a chain of the next content words; the
set of all chains is the document's fingerprint. Fingerprints are compared by
the share of chains they have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flotilla.llm.text_arrays import (hashed_words, mix, prefix_sums, row_blocks, span_hashes,
                                      utf8_rows)
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table

# Content words in a chain; one at the end of a text may be shorter.
CHAIN_WORDS = 3

# Common words of English, French, German and Spanish.
COMMON_WORDS = """
a an and are as at be been but by can for from had has have he her his i if in is it its not of on or
our she so than that the their them then there they this to was we were what when which who will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
pour que qui sa se ses son sont sur un une vous
als am auch auf aus bei bin das dem den der die du ein eine er es für ich im ist mit nach nicht noch oder
sich sie sind so um und von war was wenn wie wir zu zum zur
al como con del donde el ella en entre era es esta este fue ha hay la las lo los me mi muy más no o para
pero por que se ser sin sobre son su sus también un una y ya
""".split()

# Letters, digits and every byte of a character beyond ASCII make words; all else separates them.
_WORD_BYTES = np.full(256, 32, np.uint8)
_WORD_BYTES[128:] = np.arange(128, 256)
for _first, _last in ("09", "AZ", "az"):
    _WORD_BYTES[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)


def _common_hashes() -> np.ndarray:
    data, offsets = utf8_rows(pa.array(sorted(set(COMMON_WORDS))))
    return np.sort(hashed_words(data, offsets)[0])


def signature_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct 32-bit chain hashes of each text in ascending order, in runs of rows.

    Yields the first row's number, the hashes and the offset of each row's. In a
    text without common words every word opens a chain; one without words has
    its bytes as its only chain, and an empty one has none.
    """
    common = _common_hashes()
    data, offsets = utf8_rows(texts)
    for low, high in row_blocks(offsets):
        raw, own = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        words, first = hashed_words(_WORD_BYTES[raw], own)
        rows = np.repeat(np.arange(high - low), np.diff(first))
        opens = common[np.minimum(np.searchsorted(common, words), len(common) - 1)] == words
        plain = np.bincount(rows, opens, high - low) == 0
        content = np.flatnonzero(~opens)
        opens |= plain[rows]
        start = np.flatnonzero(opens)
        place = np.searchsorted(content, start, "right")
        chains = words[start] * np.uint64(3)
        for k in range(CHAIN_WORDS):
            at = np.append(content, -1)[np.minimum(place + k, len(content))]
            inside = (at >= 0) & (rows[at] == rows[start]) if len(rows) else np.zeros(0, bool)
            chains = np.where(inside, mix(chains + words[at]), chains) if len(rows) else chains
        rows = rows[start]
        wordless = np.flatnonzero((np.diff(first) == 0) & (np.diff(own) > 0))
        if len(wordless):
            sums = prefix_sums(raw)
            chains = np.concatenate([chains, span_hashes(sums, own[wordless], own[wordless + 1])])
            rows = np.concatenate([rows, wordless])
        keys = np.unique((rows.astype(np.uint64) << np.uint64(32)) | (mix(chains) >> np.uint64(32)))
        counts = np.searchsorted(keys >> np.uint64(32), np.arange(high - low + 1))
        yield low, keys.astype(np.uint32), counts


def fingerprints(texts: pa.Array) -> pa.Array:
    """The chains of each text as one binary value; equal texts give equal values."""
    parts = [pa.array([], pa.binary())]
    for _, chains, offsets in signature_sets(texts):
        parts.append(pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
            None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(chains.astype("<u4"))]))
    return pa.concat_arrays(parts)


def likeness(left: pa.Array, right: pa.Array, least: float = 0.0) -> np.ndarray:
    """Chains that two fingerprints share as a part of all they have, row by row.

    Pairs whose lengths alone keep them below ``least`` aren't compared and get
    0, as do pairs that come out below it. Two empty fingerprints are equal.
    """
    keys, sizes = [], []
    for column in (left, right):
        data, offsets = utf8_rows(column)
        sizes.append(np.diff(offsets) // 4)
        keys.append((np.repeat(np.arange(len(column), dtype=np.uint64), sizes[-1]) << np.uint64(32))
                    | np.ascontiguousarray(data).view("<u4"))
    shorter, longer = np.minimum(*sizes), np.maximum(*sizes)
    possible = shorter >= least * longer * (1 - 1e-12)
    keys = [k[np.repeat(possible, n)] for k, n in zip(keys, sizes)]
    both = np.intersect1d(*keys, assume_unique=True) >> np.uint64(32)
    shared = np.bincount(both.astype(np.int64), minlength=len(left))
    out = np.where(longer == 0, 1.0, shared / np.maximum(1, shorter + longer - shared))
    return np.where(out >= least, out, 0.0)


def fingerprint_texts(table: DataFrame, columns: dict[str, str],
                      compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints and compare some of them.

    ``columns`` maps text columns to the names of their fingerprints, and
    ``compared`` names of new columns to the two fingerprints whose likeness
    they hold. All other columns stay. Null texts count as empty.
    """
    compared = compared or {}
    kept = [c for c in table.columns if c not in columns]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: fingerprints(batch.column(text)) for text, name in columns.items()}
            alike = [pa.array(likeness(found[a], found[b])) for a, b in compared.values()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *found.values(), *alike], names=[*kept, *found, *compared])

    kinds = [f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept]
    kinds += [f"`{name}` binary" for name in columns.values()] + [f"`{name}` double" for name in compared]
    return table.mapInArrow(convert, ", ".join(kinds))


def _chains(prints: DataFrame) -> DataFrame:
    """``doc_id``, ``n``, the number of chains, and one row for each ``chain``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_rows(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(offsets // 4, pa.int32()), pa.array(np.frombuffer(data.tobytes(), "<i4")))],
                names=["doc_id", "chains"])

    rows = prints.select("doc_id", "fingerprint").mapInArrow(split, "doc_id long, chains array<int>")
    return rows.select("doc_id", F.size("chains").cast("long").alias("n"), F.explode("chains").alias("chain"))


def similar_fingerprints(prints: DataFrame, percent: int = 50) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents whose fingerprints are alike, and their ``likeness``.

    ``prints`` needs an integer ``doc_id``, each value once, and ``fingerprint``.
    Of documents with equal fingerprints each is paired with the smallest id,
    and only that one with other documents. Empty fingerprints pair with nothing.

    Fingerprints are partitioned by length, so that those alike by ``percent``
    in a hundred are in the same partition or the next one. There they meet if
    they share one of their rarest chains: as many as can't all be missing in
    a fingerprint that is alike enough.
    """
    folder = new_run_dir(prints.sparkSession, "similar-fingerprints")
    full = prints.where("length(fingerprint) > 0").select("doc_id", "fingerprint")
    first = materialize_table(full.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), f"{folder}/distinct")
    copies = (full.join(first.withColumnRenamed("doc_id", "a"), "fingerprint").where("a <> doc_id")
                  .select("a", F.col("doc_id").alias("b"), F.lit(1.0).alias("likeness")))

    chains = _chains(first)
    rarest = Window.partitionBy("doc_id").orderBy("count", "chain")
    width = math.log(100 / percent) + 1e-9
    keys = materialize_table(
        chains.join(chains.groupBy("chain").count(), "chain").withColumn("place", F.row_number().over(rarest))
              .where(100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n"))
              .select("doc_id", "n", "chain", F.floor(F.log("n") / width).alias("part")), f"{folder}/keys")
    shorter = keys.select(F.col("doc_id").alias("x"), F.col("n").alias("n_x"), "chain", F.col("part").alias("part_x"),
                          F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    pairs = (shorter.join(keys, ["part", "chain"])
                    .where("part_x < part or x < doc_id")
                    .where(100 * F.least("n", "n_x") >= percent * F.greatest("n", "n_x"))
                    .select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct())
    both = (pairs.join(first.toDF("left", "a"), "a").join(first.toDF("right", "b"), "b")
                 .select("a", "b", "left", "right"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = pa.array(likeness(batch.column(2), batch.column(3), percent / 100))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), alike], names=["a", "b", "likeness"])

    found = both.mapInArrow(confirm, "a long, b long, likeness double").where("likeness > 0")
    return found.unionByName(copies)
