"""Choose documents whose words are distributed like those of a target corpus.

Runs of words are counted in hashed buckets over all documents and over the
target texts. A bucket's gain is the logarithm of how much likelier the target
is to use it; a document weighs the mean gain of its features. With noise from
a hash of each id added, the highest scores are a random draw without
replacement in which each document's chance follows its weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flotilla.llm.row_keys import with_ranks
from flotilla.llm.text_arrays import lower_ascii, row_blocks, utf8_rows
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table

BUCKETS = 10_000
# Between words: ASCII other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Longer texts are cut at a separator about every so many bytes before words are sought.
CUT_BYTES = 1 << 16

_SEPARATOR = re.compile(SEPARATORS.encode())


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        cut = _SEPARATOR.search(text, start + CUT_BYTES)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def word_finder():
    """A function from text bytes, in lower case, to its words joined by one space and their offsets.

    The offsets are one row for the first bytes and one for those past the end.
    """
    from tokenizers import PreTokenizedString, Regex
    from tokenizers.pre_tokenizers import Split

    split = Split(Regex(f"{SEPARATORS}+"), "removed")

    def find(text: bytes) -> tuple[bytes, np.ndarray]:
        words = []
        for part in _parts(text):
            found = PreTokenizedString(part.decode())
            split.pre_tokenize(found)
            words += [part[a:b] for _, (a, b), _ in found.get_splits("original", "byte")]
        ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
        starts = np.append(0, ends)[:len(words)]
        return b" ".join(words), np.stack([starts, ends - 1])

    return find


def feature_buckets(docs: DataFrame, text: str = "text", max_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` without ``text`` but with ``n_words`` and ``features``, the bucket of every feature.

    Features are all runs of 1 to ``max_words`` neighbouring words, joined by one
    space; repeats count. Null texts have none. Columns of those two names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_words", "features")]
    schema = docs.select(*kept).schema.add("n_words", "long").add("features", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = word_finder()
        for batch in batches:
            data, offsets = utf8_rows(batch.column(0))
            for low, high in row_blocks(offsets):
                words, found = [], []
                for k in range(low, high):
                    joined, spans = find(lower_ascii(data[offsets[k]:offsets[k + 1]]).tobytes())
                    view, n = memoryview(joined), spans.shape[1]
                    words.append(n)
                    found.append(np.array([crc32(view[a:b]) for size in range(1, min(max_words, n) + 1)
                                           for a, b in zip(spans[0, :n - size + 1].tolist(),
                                                           spans[1, size - 1:].tolist())], np.int64) % buckets)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                features = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(low, high - low) for x in batch.columns[1:]), pa.array(words, pa.int64()), features],
                    names=schema.names)

    return docs.select(text, *kept).mapInArrow(run, schema)


def bucket_counts(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    rows = (featured.select(F.explode("features").alias("bucket")).groupBy("bucket").count()).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["count"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target is to use each bucket, rounded down."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def mean_gain(gains: np.ndarray, features: str = "features") -> Column:
    """The mean gain of a document's features, rounded down; 0 without features."""
    @F.arrow_udf("long")
    def mean(lists: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(gains[lists.flatten().to_numpy()]))
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return pa.array(np.diff(ends[offsets]) // np.maximum(1, np.diff(offsets)))

    return mean(features)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, max_words: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Both tables need ``text``, and ``docs`` a ``doc_id``; other columns are ignored. Of
    the documents with ``least_words`` words or more, ``percent`` of a hundred are
    drawn: those with the highest scores, ties to the smaller id. ``rank`` counts
    them from 1 and is null for the rest. Every row stands for itself, with equal
    ids too. A null id counts as an empty one and comes last among ties. Without
    target texts all words are equally likely there.
    """
    folder = new_run_dir(docs.sparkSession, "importance")
    featured = materialize_table(feature_buckets(docs.select("doc_id", "text"), "text", max_words, buckets),
                                 f"{folder}/features")
    wanted = feature_buckets(target.select("text"), "text", max_words, buckets)
    gains = bucket_gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = featured.select("doc_id", F.size("features").cast("long").alias("n_features"), "n_words",
                             mean_gain(gains).alias("weight")).withColumn("score", F.col("weight") + noise)
    able = F.col("n_words") >= least_words
    ranked = with_ranks(scored, [able.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")], folder)
    drawn = featured.where(able).count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(able & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
