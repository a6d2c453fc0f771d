"""Best matches against comparing every query with every row."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigwatch.llm import top_matches

VECTORS = "vec_id bigint, embedding array<float>, rank int, leaf string"


def by_hand(rows, k=5):
    usable = {(i, tuple(int(np.floor(256 * float(np.float32(x)))) for x in v)) for i, v, *_ in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for i, q in usable:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i)
            found += [(i, n, j, -s) for n, (s, j) in enumerate(scores[:k], 1)]
    return sorted(found)


def made_up_vectors(rng, clusters, n):
    centers = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(clusters)]
    rows = []
    for i in range(n):
        center = rng.choice(centers)
        rows.append((i, [c + rng.gauss(0, 0.02) for c in center], 1, "x"))
    return rows


@pytest.mark.parametrize("part_rows", [65_536, 40])
def test_best_matches_equal_all_pairs(spark, monkeypatch, part_rows):
    """Clusters far apart, many copies, odd rows, and leaves split into small parts."""
    monkeypatch.setattr(top_matches, "PART_ROWS", part_rows)
    monkeypatch.setattr(top_matches, "LEAF_ROWS", 25)
    rng = random.Random(5)
    rows = made_up_vectors(rng, 12, 600)
    rows += [(600 + i, rows[3][1], 1, "x") for i in range(150)] + [(800 + i, [0.0] * 8, 1, "x") for i in range(9)]
    rows += [(900, None, 1, "x"), (905, [], 1, "x"), (910, [float("nan")] * 8, 1, "x"), (915, [None] * 8, 1, "x"), (920, [1e5] * 3, 1, "x"),
             (None, [1.0] * 8, 1, "x"), rows[0], rows[5]]
    found = top_matches.best_matches(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0).collect()
    padded = [(i, v if v is None or len(v) == 8 else v + [0.0] * (8 - len(v))) for i, v, *_ in rows]
    assert sorted(map(tuple, found)) == by_hand(padded)


def test_few_rows_and_huge_components(spark):
    def found(rows):
        return sorted(map(tuple, top_matches.best_matches(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0).collect()))

    assert found([]) == [] and found([(5, [1.0], 1, "x")]) == []
    rows = [(0, [3e6, 1.0], 1, "x"), (1, [3e6, 2.0], 1, "x"), (2, [3e6, 3.0], 1, "x"), (5, [-1.0, 0.0], 1, "x")]
    assert found(rows) == by_hand(rows)


def test_far_clusters_are_skipped():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 0.01, (50, 4)) for c in (np.eye(4) * 10)])
    tree = top_matches.CoverTree.fit(points, 16)
    leaf, distance = tree.leaf_of(points)
    radius = np.full(len(tree.centers), -np.inf)
    np.maximum.at(radius, leaf, distance)
    worst = np.full(len(tree.centers), np.inf)
    np.minimum.at(worst, leaf, np.partition(points @ points.T, -6, axis=1)[:, -6])
    visits = tree.pairs(radius, radius, worst)
    assert 0 < visits.sum() <= len(tree.centers) ** 2 / 3
