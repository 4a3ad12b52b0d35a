import numpy as np
import pytest

import clickpath.llm.nearest_vectors as search
from clickpath.llm.vector_tree import VectorTree

SCHEMA = "id long, vector array<float>, leaf string, block string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in vectors], SCHEMA)


def plain(vectors, queries, k):
    scores = {q: sorted((-float(np.cumsum(np.float64(vectors[q]) * np.float64(v))[-1]), i) for i, v in vectors.items() if i != q)[:k] for q in queries}
    return {(q, rank): (i, -score) for q, found in scores.items() for rank, (score, i) in enumerate(found, 1)}


def found(result):
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in result.collect()}


@pytest.mark.parametrize("block", [20_000, 40])
def test_recall_and_scores_against_all_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "SLICE", block)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    vectors = {i: np.float32(centres[i % 12] * (1 + i % 3) + pick.normal(size=8) / 3) for i in range(900)}
    table = frame(spark, vectors.items())
    got, expected = found(search.nearest_vectors(table, table.filter("id % 9 = 0"), 10, calibration_size=40)), plain(vectors, range(0, 900, 9), 10)
    assert got.keys() == expected.keys()
    true = {(q, i) for (q, _), (i, _) in expected.items()}
    assert len(true & {(q, i) for (q, _), (i, _) in got.items()}) >= 0.9 * len(true)
    scores = {(q, i): s for (q, _), (i, s) in got.items()}
    assert all(scores[q, i] == s for (q, _), (i, s) in expected.items() if (q, i) in scores)


def test_equal_vectors_ties_and_unusable_ones(spark):
    vectors = {i: [1, 0] for i in range(50)} | {60: [0, 1], 61: [0, -2], 62: [-1, 0]}
    odd = {70: None, 71: [], 72: [0, 0], 73: [None, 1], 74: [float("nan"), 1], 75: [float("inf"), 1], 76: [1, 2, 3], None: [1, 1]}
    table = frame(spark, [*vectors.items(), *odd.items()])
    assert found(search.nearest_vectors(table, table.filter("id is null or id in (49, 0, 60) or id >= 70"), 5, recall=1.0)) == plain(vectors, [49, 0, 60], 5)


def test_few_and_no_vectors(spark):
    table = frame(spark, [(1, [1.0]), (2, [3.0])])
    assert found(search.nearest_vectors(table, table, 5)) == {(1, 1): (2, 3.0), (2, 1): (1, 3.0)}
    assert found(search.nearest_vectors(table.limit(1), table.limit(1))) == {}
    assert found(search.nearest_vectors(table.limit(0), table.limit(0))) == {}


def test_best_bin_first_visits_every_leaf_once():
    vectors = np.random.default_rng(1).normal(size=(500, 4))
    tree = VectorTree(vectors, 20, branches=4)
    order = tree.visit(vectors[0], tree.leaves)
    assert sorted(order) == list(range(tree.leaves))
    assert tree.visit(vectors[0], 3) == order[:3]
    assert set(tree.assign(vectors)) == set(range(tree.leaves))
