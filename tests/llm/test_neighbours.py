"""Nearest vectors against brute force, over vectors made up for the test."""

from __future__ import annotations

import numpy as np

from salescope.llm.neighbours import hadamard, nearest


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 16)) * 0.5
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16),
           (5004, [1.0, None] * 8), (None, [1.0] * 16), (5005, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        assert np.allclose(part.sort_values("rank")["score"], sorted(gaps[part["vec_id"]]))
        gaps[query] = np.inf
        hits += len(set(np.argsort(gaps)[:10]) & set(part["vec_id"]))
        assert sorted(part["rank"]) == list(range(1, 11))
    assert found["query_id"].nunique() == 40 and hits >= 0.9 * 400


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(4)],
                                  "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found)] == [
        (1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(2).normal(size=(5, 64))
    assert np.allclose(np.linalg.norm(hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))
