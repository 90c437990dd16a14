"""Heatmap order and trees on values made up for the tests."""

from __future__ import annotations

import numpy as np

from genetally.operators import clustering


def _greedy(X):
    """All merges of complete linkage, by looking at every pair of clusters: {items: height}."""
    parts, merges = [frozenset([i]) for i in range(len(X))], {}
    distance = lambda a, b: max(np.linalg.norm(X[i] - X[j]) for i in a for j in b)
    while len(parts) > 1:
        height, i, j = min((distance(a, b), i, j) for i, a in enumerate(parts) for j, b in enumerate(parts[:i]))
        joined = parts[i] | parts[j]
        parts = [p for p in parts if not p <= joined] + [joined]
        merges[joined] = height
    return merges


def test_trees_are_those_of_complete_linkage():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 8, 25):
        X = rng.normal(size=(n, 4))
        order, heights = clustering.complete_linkage(X)
        assert sorted(order) == list(range(n)) and heights[-1] is None
        place = {item: i for i, item in enumerate(order)}
        for items, height in _greedy(X).items():
            places = sorted(place[i] for i in items)
            assert places == list(range(places[0], places[-1] + 1))
            assert np.isclose(max(heights[places[0]:places[-1]]), height)


def test_equal_rows_join_at_zero():
    order, heights = clustering.complete_linkage(np.array([[0.0], [5.0], [0.0], [5.0]]))
    assert heights == [0.0, 5.0, 0.0, None] and {frozenset(order[:2]), frozenset(order[2:])} == {frozenset({0, 2}), frozenset({1, 3})}


def test_profiles_of_genes_and_samples(spark):
    vst = {"g1": [1.0, 2.0, 3.0], "g2": [6.0, 4.0, 2.0], "flat": [5.0, 5.0, 5.0], "off": [9.0, 1.0, 1.0]}
    values = spark.createDataFrame([("c", g, s, v) for g, x in vst.items() for s, v in zip("Zab", x)], "comparison_id string, gene_id string, sample_id string, vst double")
    genes = spark.createDataFrame([("c", "g1"), ("c", "g2"), ("c", "flat"), ("none", "g1")], "comparison_id string, gene_id string")
    got = {(r.axis, r["item"]): r for r in clustering.heatmap_trees(values, genes).collect()}
    assert {k: r.profile for k, r in got.items()} == {
        ("gene", "g1"): [-1.0, 0.0, 1.0], ("gene", "g2"): [1.0, 0.0, -1.0], ("gene", "flat"): [0.0, 0.0, 0.0],
        ("sample", "Z"): [0.0, -1.0, 1.0], ("sample", "a"): [0.0, 0.0, 0.0], ("sample", "b"): [0.0, 1.0, -1.0]}
    assert sorted(r.position for r in got.values()) == [1, 1, 2, 2, 3, 3] and clustering.heatmap_trees(values, genes.limit(0)).count() == 0
