"""Fingerprints against plain Python sets of chains."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from flotilla.llm.spot_signatures import (CHAIN_WORDS, COMMON_WORDS, fingerprint_texts, fingerprints,
                                          likeness, similar_fingerprints)


def chains(text: str | None) -> set:
    text = text or ""
    words = [w.lower() for w in re.findall(r"[0-9A-Za-z\u0080-\U0010ffff]+", text)]
    common = set(COMMON_WORDS)
    if not words:
        return {text} if text else set()
    every = not any(w in common for w in words)
    return {(w, *[x for x in words[k + 1:] if x not in common][:CHAIN_WORDS])
            for k, w in enumerate(words) if every or w in common}


def made_up_texts() -> list:
    rng = random.Random(2)
    texts = [None, "", " ", "%%% ---", "&&&", "the", "The", "the of", "word", "word other", "für die Ärzte da",
             "the cat " * 1500, "日本 the 語"]
    for _ in range(300):
        words = rng.choices(["the", "of", "und", "cat", "dog,", "Tree", "sky.", "42", "%"], k=rng.randrange(1, 40))
        texts.append(" ".join(words))
    return texts


def test_likeness_equals_that_of_plain_sets():
    texts = made_up_texts()
    left, right = pa.array(texts), pa.array(texts[1:] + texts[:1])
    a, b = fingerprints(left), fingerprints(right)
    full, pruned = likeness(a, b), likeness(a, b, 0.3)
    for k, (x, y) in enumerate(zip(left.to_pylist(), right.to_pylist())):
        x, y = chains(x), chains(y)
        want = len(x & y) / len(x | y) if x | y else 1.0
        assert full[k] == pytest.approx(want)
        assert pruned[k] == pytest.approx(want if want >= 0.3 else 0)
    assert a[texts.index("the")] == a[texts.index("The")]


def test_columns_are_kept_and_empty_tables_pass(spark):
    table = spark.createDataFrame([(1, "the cat", "x"), (1, "the cat", None), (2, None, "y")],
                                  "doc_id long, text string, shared string")
    got = fingerprint_texts(table, {"text": "own"}, {"same": ("own", "own")})
    assert got.columns == ["doc_id", "shared", "own", "same"]
    assert [r.same for r in got.collect()] == [1, 1, 1]
    assert fingerprint_texts(table.where("false"), {"text": "own"}).count() == 0


@pytest.mark.parametrize("percent", [30, 55, 100])
def test_near_copies_are_found_across_documents(spark, percent):
    texts = dict(enumerate(made_up_texts()))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = similar_fingerprints(fingerprint_texts(table, {"text": "fingerprint"}), percent).collect()
    first, want = {}, {}
    for k, text in texts.items():
        own = frozenset(chains(text))
        if own and first.setdefault(own, k) != k:
            want[first[own], k] = 1.0
    for x, a in first.items():
        for y, b in first.items():
            if a < b and 100 * len(x & y) >= percent * len(x | y):
                want[a, b] = len(x & y) / len(x | y)
    assert len(rows) == len(want)
    assert {(r.a, r.b): r.likeness for r in rows} == pytest.approx(want)
