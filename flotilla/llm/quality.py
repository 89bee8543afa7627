"""Text quality: logistic regression on hashed word n-grams.

Words are runs of letters and digits or runs of symbols. Every word and every
pair of neighbouring words is hashed to one of 2**18 weights; a text's features
are the shares of its n-grams in each. The weights are learned by the
follow-the-regularised-leader rule with a step size per weight, and a text is
scored with one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.llm.text_arrays import IS_SPACE, mix, prefix_sums, releasing, row_blocks, span_hashes, utf8_rows
from flotilla.sources.tables import read_table

WEIGHT_BITS = 18
# The model is fitted on at most this many labelled texts, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 20_000
# Texts below this score are rejected.
KEEP_SCORE = 0.3
# Features sum to this instead of 1, so that steps are of a useful size.
FEATURE_TOTAL = 20.0

_KIND = np.ones(256, np.uint8)
_KIND[128:] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 2
_KIND[IS_SPACE] = 0


def ngram_bins(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight number and row of every word and pair of neighbouring words.

    All pairs of a word with itself share one weight, so stuttering shows.
    """
    kind = _KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    start, end = bounds[:-1], bounds[1:]
    seen = kind[start] > 0
    start, end = start[seen], end[seen]
    words = span_hashes(prefix_sums(data), start, end)
    row = np.searchsorted(offsets, start, "right") - 1
    pairs = np.where(words[:-1] == words[1:], np.uint64(0), mix(words[:-1] * np.uint64(3) + words[1:]))
    pairs = pairs[row[:-1] == row[1:]]
    pair_row = row[:-1][row[:-1] == row[1:]]
    shift = np.uint64(64 - WEIGHT_BITS)
    bins = (np.concatenate([words, pairs]) >> shift).astype(np.int64)
    return bins, np.concatenate([row, pair_row])


class FollowTheLeader:
    """Weights after each example follow from the sums of all gradients so far."""

    def __init__(self, step: float = 0.5, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.step, self.smooth, self.l1, self.l2 = step, smooth, l1, l2
        # the last place is the bias
        self.gradient = np.zeros((1 << WEIGHT_BITS) + 1)
        self.squares = np.zeros_like(self.gradient)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.gradient[at]
        scale = (self.smooth + np.sqrt(self.squares[at])) / self.step + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / scale

    def learn(self, bins: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(bins)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        squares = self.squares[bins]
        self.gradient[bins] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.step * w
        self.squares[bins] = squares + slope**2


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Learn weights from the ``doc_id`` and ``text`` of ``docs`` and the ``doc_id`` and ``quality`` of ``labels``.

    Labels other than 0 and 1, and those of unknown documents, are left out. Of more
    than ``max_rows`` labels, those with the smallest hash of their id are used, in the
    order of that hash. Without any label every weight is 0 and each text scores 0.5.
    """
    # ids alone decide which texts are read, and are few enough to send to every task
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                    .select("doc_id", F.col("quality").cast("int"), F.xxhash64("doc_id").alias("place"))
                    .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy("place", "quality").limit(max_rows))

    @releasing
    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_rows(batch.column(2))
            for low, high in row_blocks(offsets):
                own, row = ngram_bins(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                # each text's distinct weights with their counts
                keys, counts = np.unique((row << (WEIGHT_BITS + 1)) + own, return_counts=True)
                rows = np.searchsorted(keys >> (WEIGHT_BITS + 1), np.arange(high - low + 1))
                packed = np.stack([keys & ((1 << (WEIGHT_BITS + 1)) - 1), counts], axis=1).astype("<i4")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low),
                    pa.Array.from_buffers(pa.binary(), high - low, [
                        None, pa.py_buffer((8 * rows).astype(np.int32)), pa.py_buffer(packed)])],
                    names=["place", "quality", "bins"])

    @releasing
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheLeader()
        for batch in batches:
            for label, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(packed, "<i4").reshape(-1, 2)
                shares = own[:, 1] * (FEATURE_TOTAL / max(1, own[:, 1].sum()))
                model.learn(np.append(own[:, 0], 1 << WEIGHT_BITS), np.append(shares, 1.0), label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f4").tobytes()])], names=["weights"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "quality", "text")
                .mapInArrow(bins, "place long, quality int, bins binary"))
    model = rows.repartition(1).sortWithinPartitions("place").select("quality", "bins").mapInArrow(
        fit, "weights binary").collect()
    return np.frombuffer(model[0].weights, "<f4") if model else np.zeros((1 << WEIGHT_BITS) + 1, "<f4")


def text_quality(weights: np.ndarray) -> Column:
    """The probability that ``text`` is of good quality; null and empty texts get what the bias alone gives."""
    @F.pandas_udf("double")
    def score(texts):
        data, offsets = utf8_rows(pa.Array.from_pandas(texts, type=pa.large_string()))
        out = np.zeros(len(texts))
        for low, high in row_blocks(offsets):
            own, row = ngram_bins(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            total = np.bincount(row, weights[own], high - low)
            out[low:high] = total / np.maximum(1, np.bincount(row, minlength=high - low))
        return pd.Series(1 / (1 + np.exp(-np.clip(FEATURE_TOTAL * out + weights[-1], -30, 30))))

    return score("text")


def score_quality(docs: DataFrame, weights: np.ndarray, column: str = "quality_score") -> DataFrame:
    """``docs`` with their :func:`text_quality` in ``column``; a column of that name is replaced."""
    return docs.withColumn(column, text_quality(weights))


def held_out() -> Column:
    """One fifth of the documents, by their ids; their labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> np.ndarray:
    """Fit on those of ``docs`` that the table ``labels`` marks and that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out())
    return fit_quality(docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_on_labels(spark, docs, tables_dir), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality model doesn't reject, with their own columns."""
    return docs.where(text_quality(fit_on_labels(spark, docs, tables_dir)) >= KEEP_SCORE)
