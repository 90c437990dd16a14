"""Principal components of many samples equal those of the whole matrix."""

from __future__ import annotations

import numpy as np

from genetally.operators import embedding


def test_components_equal_the_exact_ones(spark):
    rng = np.random.default_rng(0)
    matrices = {"many": rng.normal(size=(150, 4)) @ rng.normal(size=(4, 80)) * 2 + rng.normal(size=(150, 80)), "few": rng.normal(size=(30, 5)), "flat": np.ones((4, 3))}
    rows = [(scope, f"g{g}", f"s{j:03}", float(v)) for scope, X in matrices.items() for (g, j), v in np.ndenumerate(X)]
    rows += [("many", "broken", f"s{j:03}", float("nan")) for j in range(80)]
    vectors = embedding.gene_vectors(spark.createDataFrame(rows, "scope string, gene_id string, sample_id string, vst double")).cache()
    found = {(r.scope, r.component, r.sample_id): r for r in embedding.principal_components(vectors, (1, 3)).collect()}
    assert len(found) == 2 * (80 + 5 + 3)
    for scope in ("many", "few"):
        X = matrices[scope] - matrices[scope].mean(axis=1, keepdims=True)
        _, values, axes = np.linalg.svd(X, full_matrices=False)
        for c in (1, 3):
            exact = axes[c - 1] * values[c - 1]
            exact = exact if exact[np.argmax(np.abs(exact))] > 0 else -exact
            got = [found[scope, c, f"s{j:03}"] for j in range(X.shape[1])]
            assert np.allclose([r.score for r in got], exact, atol=1e-4)
            assert np.isclose(got[0].pct_variance, 100 * values[c - 1] ** 2 / (values ** 2).sum())
    assert {(r.score, r.pct_variance) for key, r in found.items() if key[0] == "flat"} == {(0.0, None)}
