"""Vector groups against all cosines."""

from __future__ import annotations

import os

import numpy as np
import pytest

from flotilla.llm import similar_vectors as sv

SCHEMA = "vec_id long, embedding array<float>, label int, filters string"


def by_brute_force(rows) -> dict:
    """Links and smallest reachable id of every vector."""
    rows = sorted(rows)
    usable = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all()
              and np.any(r[1])]
    out = {r[0]: [0, r[0]] for r in rows}
    neighbours = {}
    for label, size in {(r[2], len(r[1])) for r in usable}:
        own = [r for r in usable if (r[2], len(r[1])) == (label, size)]
        vectors = np.array([r[1] for r in own], np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        near = vectors @ vectors.T >= 0.98
        for r, row in zip(own, near):
            neighbours[r[0]] = [own[k][0] for k in np.flatnonzero(row) if own[k][0] != r[0]]
            out[r[0]][0] = len(neighbours[r[0]])
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            for x in neighbours[stack.pop()]:
                if out[x][1] > out[start][1]:
                    out[x][1] = out[start][1]
                    stack.append(x)
    return out


def test_groups_equal_all_cosines(spark, monkeypatch):
    # Made up for the test: tight and loose groups, copies, and vectors that can't be compared.
    rng = np.random.default_rng(1)
    rows = []
    for group in range(60):
        base = rng.standard_normal(24)
        for _ in range(int(rng.integers(1, 12))):
            noise = rng.standard_normal(24) * rng.choice([0, 0.02, 0.05, 0.08])
            rows.append((base + noise).astype(np.float32).tolist())
    table = [(k * 5 - 40, v, k % 2, "clash") for k, v in enumerate(np.repeat(rows, 2, axis=0).tolist())]
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    table += [(100_000 + k, v, 1, None) for k, v in enumerate(odd)]
    table += [(200_000 + k, table[0][1], label, None) for k, label in enumerate((None, None, 7, 7))]
    frame = spark.createDataFrame(table, SCHEMA).repartition(3)
    monkeypatch.setattr(sv, "BLOCK_VECTORS", 7)
    got = {r.vec_id: [r.n_links, r.component_id] for r in sv.similar_vectors(frame).collect()}
    assert got == by_brute_force([r[:3] for r in table])
    assert sv.similar_vectors(frame.where("false")).count() == 0


@pytest.mark.parametrize("filters", [256, 100_000])
def test_near_pairs_share_a_filter(filters):
    code = sv.ProductCode(64, filters)
    rng = np.random.default_rng(7)
    left, other = rng.standard_normal((2, 5000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (other * left).sum(axis=1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    right = 0.98 * left + np.sqrt(1 - 0.98**2) * other
    shared = (code.passed(left)[:, :, None] == code.passed(right)[:, None, :]).any(axis=(1, 2))
    assert shared.mean() >= 0.999


def test_groups_of_the_test_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", "embedding", "label").collect()]
    want = by_brute_force(rows)
    got = {r.vec_id: [r.n_links, r.component_id] for r in sv.similar_embedding_groups(spark, folder).collect()}
    assert sum(a != b for a, b in ((got[k], want[k]) for k in want)) <= 0.002 * len(want)


def test_null_and_repeated_ids_keep_one_of_each_group(spark):
    x, y = [1.0, 0.0], [0.0, 1.0]
    rows = [(None, x, 1), (3, x, 1), (3, x, 1), (2, x, 1), (None, y, 1), (None, y, 1), (3, y, 2), (None, None, 1)]
    found = sv.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.component_id or 0, r.n_links, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 0, 1, False), (0, 0, 1, True), (0, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False),
        (3, 2, 3, False), (3, 3, 0, True)]
