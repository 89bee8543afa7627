"""The quality model on held-out labels and on odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flotilla.llm.quality import fit_quality, keep_good_documents, ngram_bins, quality_scores, score_quality
from flotilla.llm.text_arrays import utf8_rows


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.99
    assert sum(bad) / len(bad) < 0.1
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_get_a_score(spark):
    # Made up for the test: clean and junk lines, some labels missing or out of range.
    rows = [(i, "plain words about a plain matter" if i % 2 else "junk### more&&& junk###", i % 2, "x")
            for i in range(200)]
    rows += [(500, "junk###", None, None), (501, None, 1, None), (502, "", 7, "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    weights = fit_quality(table, table)
    odd = spark.createDataFrame(
        [(1, None, "a"), (1, "", "a"), (2, "plain words about it", "b"), (3, "junk### junk###", "c"),
         (4, "plain words " * 200_000, None)], "doc_id long, text string, score string")
    got = score_quality(odd, weights, "score").orderBy("doc_id").collect()
    assert got[0].score == got[1].score
    assert got[2].score > 0.8 > 0.2 > got[3].score
    assert got[4].score > 0.8
    assert score_quality(odd.where("false"), weights).count() == 0


def test_without_labels_every_text_scores_a_half(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert score_quality(docs, fit_quality(none, none)).first().quality_score == 0.5


def test_filter_keeps_columns_and_good_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {c: F.lit("clash") for c in ("quality", "__quality", "place")})
    kept = keep_good_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert {tuple(r) for r in kept.select("quality", "__quality", "place").distinct().collect()} == {("clash",) * 3}
    assert kept.drop("quality").join(labels, "doc_id").where("quality = 1").count() == (
        labels.where("quality = 1").count())


def test_weights_equal_plain_updates(spark):
    """Each example by itself, with plain numbers: features, gradients, and weights by the closed form."""
    rng = np.random.default_rng(4)
    # Made up for the test: lines from two small vocabularies; one label is out of range, one document unknown.
    rows = [(i, " ".join(rng.choice(["good", "fine", "x#", "même", "same"][i % 2:i % 2 + 4], 6)), i % 2) for i in range(40)]
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(3, 7), (999, 1), (None, 0)], "doc_id long, quality int")
    table = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(777, "unlabelled")], "doc_id long, text string")
    got = fit_quality(table, labels, max_rows=30)

    order = [r.doc_id for r in table.where("doc_id < 777").orderBy(F.xxhash64("doc_id")).limit(30).collect()]
    z, n = {}, {}

    def weight(k):
        size = max(abs(z.get(k, 0.0)) - 0.02, 0.0)
        return -np.sign(z.get(k, 0.0)) * size / ((1 + np.sqrt(n.get(k, 0.0))) / 0.5 + 0.1)

    for i in order:
        _, text, label = rows[i]
        bins, _ = ngram_bins(*utf8_rows(pa.array([text])))
        features = {int(k): 20.0 * c / len(bins) for k, c in Counter(bins.tolist()).items()} | {1 << 18: 1.0}
        slope = 1 / (1 + np.exp(-sum(weight(k) * x for k, x in features.items()))) - label
        changes = {k: (slope * x, weight(k)) for k, x in features.items()}
        for k, (g, w) in changes.items():
            before = n.get(k, 0.0)
            z[k] = z.get(k, 0.0) + g - (np.sqrt(before + g * g) - np.sqrt(before)) / 0.5 * w
            n[k] = before + g * g
    assert np.allclose(got[list(z)], [weight(k) for k in z], atol=1e-6)
    assert np.count_nonzero(got) <= len(z)


def test_features_are_words_and_neighbouring_pairs():
    texts = ["a b a b", "Ab,ab", "", None, "même  x"]
    bins, rows = ngram_bins(*utf8_rows(pa.array(texts, pa.string())))
    own = [bins[rows == k].tolist() for k in range(len(texts))]
    words = [["a", "b", "a", "b"], ["Ab", ",", "ab"], [], [], ["même", "x"]]
    number = {}
    for k, parts in enumerate(words):
        features = parts + list(zip(parts, parts[1:]))
        assert len(own[k]) == len(features)
        for feature, place in zip(features, own[k]):
            assert number.setdefault(feature, place) == place
    assert len(set(number.values())) == len(number)
