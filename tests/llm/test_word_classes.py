"""Language model scores against plain Python counts, and on held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from flotilla.llm import word_classes
from flotilla.llm.word_classes import exchange_classes, language_scores, score_texts


def tokens(text: str | None) -> list:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def base_scores(texts: dict, learned: set) -> dict:
    counts = Counter(w for i in learned for w in tokens(texts[i]))
    total, below = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    return {i: (len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                sum(math.log10((counts[w] + 0.5) / below) for w in tokens(t))) for i, t in texts.items()}


def test_counts_and_held_out_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = language_scores(spark, folder).collect()
    want = base_scores(texts, {r.doc_id for r in rows if not r.held_out})
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert r.base_score == pytest.approx(want[r.doc_id][3])
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_all_first_words_share_one_probability(spark):
    # Made up for the test: a few words, and texts of one word each to ask for its probability at the start.
    words = ["a", "b", "c", "d", "e", "f"]
    rows = [(k, " ".join(words[(k * j) % 6] for j in range(1 + k % 7)), True, "clash") for k in range(200)]
    rows += [(1000 + k, w, False, None) for k, w in enumerate([*words, "new"])] + [(2000, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learned boolean, words string").repartition(3)
    scores = {r.doc_id: r.score for r in score_texts(frame).collect()}
    # the end after a word has its own probability, so only its share at the start is exact
    assert len(scores) == len(rows)
    assert 0 < sum(10 ** scores[1000 + k] for k in range(7)) + 10 ** scores[2000] < 1
    assert scores[1006] < min(scores[1000 + k] for k in range(6))


def test_nothing_learned_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a b", False), (1, "a b", None), (2, None, False)],
                                  "doc_id long, text string, learned boolean")
    assert [r.score for r in score_texts(frame).collect()] == [0, 0, 0]
    assert score_texts(frame.where("false")).count() == 0


def test_exchange_finds_words_that_stand_alike():
    # Made up for the test: words of the first half follow those of the second and the other way round.
    rng = np.random.default_rng(0)
    follows = np.zeros((41, 41))
    follows[:20, 20:40] = rng.integers(5, 20, (20, 20))
    follows[20:40, :20] = rng.integers(5, 20, (20, 20))
    follows[40, :] = follows[:, 40] = 1
    classes = exchange_classes(follows, 2)
    assert len(set(classes[:20])) == len(set(classes[20:40])) == 1
    assert classes[0] != classes[20] and classes[40] == 2


def test_words_that_never_meet_a_frequent_one_are_exchanged_too(spark, monkeypatch):
    # Made up for the test: words of two kinds take turns, and the most frequent word stands in other texts.
    rng = random.Random(4)
    kinds = [[f"{k}{n}" for n in range(60)] for k in "xy"]

    def text(first: int, step: int) -> str:
        return " ".join(rng.choice(kinds[(first + step * k) % 2]) for k in range(30))

    rows = [(k, text(k % 2, 1), True) for k in range(300)] + [(1000 + k, "often " * 90, True) for k in range(300)]
    rows += [(2000 + k, text(k % 2, 1), False) for k in range(40)] + [(3000 + k, text(k % 2, 0), False) for k in range(40)]
    monkeypatch.setattr(word_classes, "EXCHANGED_WORDS", 1)
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(
        rows, "doc_id long, text string, learned boolean")).collect()}
    usual, unusual = (sum(scores[low + k] for k in range(40)) / 1200 for low in (2000, 3000))
    assert usual > unusual + 0.5
