"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import hard_negatives as operator

SCHEMA = "vec_id long, embedding array<double>, label string, id string"


def _expected(ids, vectors, labels, anchors, positives=5, negatives=10):
    whole, rows = np.floor(vectors * 256), set()
    for anchor in anchors:
        scores = whole @ whole[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:positives]:
            top = scores[positive]
            near = [i for i in order if labels[i] != labels[anchor] and 30 * top <= 100 * scores[i] <= 90 * top]
            rows |= {(ids[anchor], ids[positive], n + 1, ids[i], top, scores[i]) for n, i in enumerate(near[:negatives])}
    return rows


@pytest.mark.parametrize("tree_size", [8192, 100])
def test_negatives_equal_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(operator, "TREE_SIZE", tree_size)
    random = np.random.default_rng(1)
    vectors = random.standard_normal((400, 6)) * random.uniform(0.2, 3, (400, 1))
    vectors[50:200] = vectors[0]  # a common vector, so many ties
    vectors[300] = 0
    labels = np.where(np.arange(400) % 3 == 0, "a", np.where(random.random(400) < 0.5, "b", "c"))
    rows = [(i, v.tolist(), label, None) for i, (v, label) in enumerate(zip(vectors, labels.tolist(), strict=True))]
    odd = [(None, [1.0] * 6, "a", None), (990, None, "a", None), (1000, [1.0] * 6, None, None), (1010, [1.0, None] * 3, "a", None),
           (1020, [float("inf")] * 6, "b", None), (1030, [1.0], "c", None), (1040, [], "c", None), rows[7]]
    frame = spark.createDataFrame([*rows, *odd], SCHEMA)
    found = {tuple(row) for row in operator.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()}
    assert found == _expected(np.arange(400), vectors, labels, range(0, 400, 10))
    assert operator.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_bounds_let_a_search_skip_most_vectors():
    # clusters far apart: only the leaves near the query are compared
    random = np.random.default_rng(2)
    centers = random.standard_normal((40, 8)) * 100
    vectors = np.floor(np.repeat(centers, 100, axis=0) + random.standard_normal((4000, 8)))
    tree = operator.build_tree(np.arange(4000), np.zeros(4000, np.int64), vectors)

    class Counting(np.ndarray):
        compared = 0

        def __getitem__(self, rows):
            Counting.compared += len(rows)
            return np.asarray(self)[rows]

    watched = tree._replace(vectors=tree.vectors.view(Counting))
    allowed = np.ones(4000, bool)
    (ids, scores), = operator.search_tree(watched, vectors[5], allowed, np.array([-np.inf]), np.array([np.inf]), 10)
    products = vectors @ vectors[5]
    assert ids.tolist() == np.lexsort((np.arange(4000), -products))[:10].tolist()
    assert Counting.compared < 1000
