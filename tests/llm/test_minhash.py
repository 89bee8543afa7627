"""Near-duplicate groups against a brute-force comparison of all sets."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from flotilla.llm import minhash
from flotilla.llm.components import connected_components


def groups_by_brute_force(texts: dict, size: int, percent: int) -> dict:
    sets, parent = {}, {i: i for i in texts}
    for i, text in texts.items():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    x, y = top(a), top(b)
                    parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited_copies(seed: int) -> dict:
    """Made up for the test: texts, copies with a few or many changed words, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(500)]
    texts, passage = {}, " ".join(rng.choices(words, k=40))
    for i in range(40):
        base = rng.choices(words, k=rng.choice([3, 30, 120]))
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for at in rng.choices(range(len(copy)), k=rng.randrange(0, 1 + len(copy) // 15)):
                copy[at] = rng.choice(words)
            texts[len(texts) * 3 - 50] = " ".join(copy) + (" " + passage if i % 3 == 0 else "")
    for text in (None, "", " \n\t", "one", "One", "one two", "x " * 5000, "x " * 9000):
        texts[len(texts) * 3 - 50] = text
    return texts


@pytest.mark.parametrize("seed, size", [(1, 4), (2, 5), (3, 1)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, size):
    texts = edited_copies(seed)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()],
                                 "doc_id long, text string, digest string").repartition(3)
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, size).collect()}
    assert got == groups_by_brute_force(texts, size, 80)


def test_documents_of_the_test_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = minhash.near_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_by_brute_force(texts, 4, 80)


def test_empty_table_and_kept_columns(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", 1), (5, "A b c d e f", 2), (9, None, 3)],
                                 "doc_id long, text string, component_id int")
    assert minhash.near_duplicates(docs.where("false")).count() == 0
    kept = minhash.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(2, "a b c d e f", 1), (9, None, 3)]


def test_pruning_keeps_pairs_above_the_threshold():
    rng = np.random.default_rng(5)
    left = rng.integers(0, 1 << 16, (2000, minhash.HASHES)).astype("<u2")
    for similarity, least, most in ((0.85, 0.995, 1), (0.8, 0.98, 1), (0.3, 0, 0.001)):
        right = np.where(rng.random(left.shape) < similarity, left, left + 1)
        kept = len(minhash.similar_pairs(left, right, np.eye(2000, dtype=bool), 0.8)[0]) / 2000
        assert least <= kept <= most


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(5, 5), (None, 3), (39, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_null_and_repeated_ids_keep_one_of_each_group(spark):
    # Made up for the test: three texts, each many times, under ids that are null, repeated or their own.
    texts = [" ".join(f"{k}{w}" for w in range(30)) for k in "abc"]
    rows = [(None, texts[0]), (5, texts[0]), (5, texts[0]), (4, texts[0]), (None, texts[1]), (None, texts[1]),
            (5, texts[2]), (None, None), (None, None), (9, "")]
    docs = spark.createDataFrame([(*r, f"x{k}") for k, r in enumerate(rows)], "doc_id long, text string, row_key string")
    found = minhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found if r.n_shingles) == [
        (0, 0, False), (0, 0, True), (0, 4, False), (4, 4, True), (5, 4, False), (5, 4, False), (5, 5, True)]
    kept = minhash.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "")[:2] for r in kept.collect()) == ["", "", "", "a0", "b0", "c0"]
    assert {r.doc_id for r in kept.collect() if (r.text or "").startswith("a0")} == {4}


def test_rows_to_compare_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 10)

    def placed(copies):
        # one bucket with a large group and an outsider, and one without an outsider
        own = spark.range(2 * copies + 1).selectExpr(
            "id as doc_id", f"if(id <= {copies}, 1L, 2L) as bucket",
            f"if(id = {copies}, id, if(id < {copies}, 0L, {copies} + 1L)) as `group`", "0L as hub")
        return minhash._in_block_pairs(own)

    few, many = placed(200).cache(), placed(800).cache()
    assert {r.bucket for r in few.select("bucket").distinct().collect()} == {1}
    # each copy meets the outsider once, and the outsider every block of copies
    assert (few.count(), many.count()) == (200 + 1 + 20, 800 + 1 + 80)
    assert few.where("group = 0").groupBy("doc_id").count().where("count <> 1").count() == 0
