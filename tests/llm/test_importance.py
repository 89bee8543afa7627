"""Importance resampling against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from flotilla.llm import importance
from flotilla.llm.importance import documents_like_benchmark, feature_buckets, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_features(text, max_words, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(x.encode()) % buckets for x in runs]


def plain_resample(docs, target, percent=10, least_words=20, max_words=1, buckets=10_000, seed=2024):
    rows = [(i, *plain_features(text, max_words, buckets)) for i, text in docs]
    corpus = Counter(b for *_, own in rows for b in own)
    wanted = Counter(b for text in target for b in plain_features(text, max_words, buckets)[1])
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(buckets)}
    out = []
    for i, n, own in rows:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    able = sorted((r for r in out if r[4] >= least_words),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    rank = {id(r): k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return [(*r[:4], rank.get(id(r))) for r in out]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x or 0) for x in r))


def test_all_documents_match_plain_python(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert ordered(documents_like_benchmark(spark, folder).collect()) == ordered(plain_resample(docs, target))


@pytest.mark.parametrize("max_words", [1, 3])
def test_odd_texts_repeats_and_ties(spark, monkeypatch, max_words):
    monkeypatch.setattr(importance, "CUT_BYTES", 16)
    docs = [(i, f"word{i % 7} Né\x00日本 x-{i % 3}  the END") for i in range(60)]
    docs += [(1, None), (1, ""), (2, "..."), (2, "..."), (None, "a b c d e"), (None, None), (70, "w" * 100_000),
             (71, "a b " * 30_000)]
    target = ["the word3 the end", None, ""]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, features string")
    got = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 50, 3, max_words, 64, 7)
    assert ordered(got.collect()) == ordered(plain_resample(docs, target, 50, 3, max_words, 64, 7))


def test_other_columns_stay_beside_the_features(spark):
    table = spark.createDataFrame([("A b", 5, "kept")], "text string, n_words int, extra string")
    assert [tuple(r) for r in feature_buckets(table, buckets=1).collect()] == [("kept", 2, [0, 0])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert [r.rank for r in resample(some, none, percent=100, least_words=1).collect()] == [1]
