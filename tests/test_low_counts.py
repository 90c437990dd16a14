"""Tests of counts drawn at random: false hits, silent genes and recovered changes at few reads."""

from __future__ import annotations

import numpy as np
import pytest

from genetally.operators import de, nbmodel

GENES, DISPERSION = 3000, 0.1


def draw(rng, means: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return rng.poisson(rng.gamma(1 / DISPERSION, DISPERSION, (GENES, len(factors))) * means * factors).astype(float)


@pytest.mark.parametrize("samples", [3, 10, 50, 200])
@pytest.mark.parametrize("mean", [0.05, 0.2, 1, 20])
def test_unchanged_genes_are_rarely_significant(samples, mean):
    rng = np.random.default_rng(samples)
    groups, factors = np.repeat([0, 1], samples), rng.uniform(0.7, 1.4, 2 * samples)
    counts = draw(rng, np.full(2 * samples, mean), factors)
    counts = counts[counts.sum(axis=1) > 0]
    size = np.broadcast_to(factors, counts.shape)
    p = de.wald_test(counts, size, np.full(len(counts), DISPERSION), groups)[3]
    assert (p < 0.05).mean() < 0.08
    if samples > 3:
        beta, error = nbmodel.irls_glm(counts, size, np.stack([np.ones(2 * samples), groups], axis=1), np.full(len(counts), DISPERSION))
        assert np.isfinite(error).all() and (np.abs(beta[:, 1] / error[:, 1]) > 1.96).mean() < 0.08


def test_both_models_recover_a_change_at_few_reads():
    rng = np.random.default_rng(1)
    groups, factors = np.repeat([0, 1], 200), rng.uniform(0.7, 1.4, 400)
    counts = draw(rng, np.where(groups == 1, 0.4, 0.05), factors)
    size, alpha = np.broadcast_to(factors, counts.shape), np.full(GENES, DISPERSION)
    assert abs(np.median(de.wald_test(counts, size, alpha, groups)[0]) - 3) < 0.1
    cells = np.tile([0, 0, 1, 2], 100)
    design = np.stack([np.ones(400), groups, cells == 1, cells == 2], axis=1).astype(float)
    beta, _ = nbmodel.irls_glm(counts, size, design, alpha, [[1], [2, 3]])
    assert abs(np.median(beta[:, 1]) / np.log(2) - 3) < 0.1 and np.abs(np.median(beta[:, 2:], axis=0)).max() < 0.1


@pytest.mark.parametrize("samples", [3, 50])
def test_genes_silent_in_one_group_are_significant(samples):
    groups, rng = np.repeat([0, 1], samples), np.random.default_rng(2)
    counts = draw(rng, groups * 60 / samples, np.ones(2 * samples)) + groups
    size, alpha = np.ones(counts.shape), np.full(GENES, DISPERSION)
    assert (de.wald_test(counts, size, alpha, groups)[3] < 0.01).all()
    beta, error = nbmodel.irls_glm(counts, size, np.stack([np.ones(2 * samples), groups], axis=1), alpha)
    assert (np.abs(beta[:, 1] / error[:, 1]) > 2.58).all()
