"""Per-gene negative-binomial model maths on numpy arrays (run inside Arrow-batched tasks).

Every function works on a batch of genes at once: counts ``y`` and size factors
``s`` are (genes x samples) arrays, group labels are integer arrays per sample.
Nothing here touches Spark; the operators in :mod:`genetally.operators.de` ship
gene rows to these kernels with ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

MIN_DISP = 1e-8
_LOG_GRID = np.linspace(math.log(MIN_DISP), math.log(10.0), 61)
_BLOCK = 1 << 18  # numbers of an intermediate array: genes are fitted in blocks, so memory doesn't grow with genes x samples

# Lanczos approximation of log-gamma (g = 7, 9 coefficients), as published with the
# method; relative error about 1e-15 for positive arguments.
_LANCZOS_G = 7.0
_LANCZOS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
            -176.61502916214059, 12.507343278686905, -0.13857109526572012,
            9.9843695780195716e-6, 1.5056327351493116e-7)


def gene_blocks(genes: int, width: int) -> Iterator[slice]:
    """Runs of genes (one at least) whose arrays of ``width`` numbers per gene stay small."""
    step = max(1, _BLOCK // max(1, width))
    return (slice(at, at + step) for at in range(0, genes, step))


def lgamma(x: np.ndarray) -> np.ndarray:
    """Vectorised log-gamma for positive arguments (reflection below 0.5)."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    a = np.full_like(z, _LANCZOS[0])
    for i in range(1, len(_LANCZOS)):
        a = a + _LANCZOS[i] / (z + i)
    t = z + _LANCZOS_G + 0.5
    big = 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(a)
    with np.errstate(divide="ignore"):
        refl = np.log(math.pi / np.abs(np.sin(math.pi * x))) - big
    return np.where(small, refl, big)


def trigamma(x: float) -> float:
    """Trigamma by recurrence to x >= 6 and the asymptotic series."""
    acc = 0.0
    while x < 6.0:
        acc += 1.0 / (x * x)
        x += 1.0
    z2 = 1.0 / (x * x)
    return acc + 1.0 / x + z2 / 2.0 + z2 / x * (1.0 / 6.0 - z2 * (1.0 / 30.0 - z2 / 42.0))


def group_means(y: np.ndarray, s: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Mean normalised count of each group: (genes x groups)."""
    q = y / s
    out = np.zeros((y.shape[0], n_groups))
    for g in range(n_groups):
        cols = groups == g
        out[:, g] = q[:, cols].mean(axis=1) if cols.any() else 0.0
    return out


def fitted_mu(y: np.ndarray, s: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Expected counts s_j * mean_g(q): the one-way layout fit used for dispersions."""
    return s * group_means(y, s, groups, n_groups)[:, groups]


def nb_loglik(y: np.ndarray, mu: np.ndarray, log_alpha: np.ndarray) -> np.ndarray:
    """NB log-likelihood summed over samples; ``log_alpha`` broadcasts over a trailing grid axis.

    Shapes: y, mu (genes x samples); log_alpha (genes x K) -> result (genes x K).
    """
    r = np.exp(-log_alpha)[:, :, None]
    yy, mm = y[:, None, :], np.maximum(mu, 1e-300)[:, None, :]
    ll = (lgamma(yy + r) - lgamma(r) - lgamma(yy + 1.0)
          + r * np.log(r / (r + mm)) + yy * np.log(mm / (r + mm)))
    return ll.sum(axis=2)


def cox_reid(mu: np.ndarray, log_alpha: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Cox-Reid adjustment -0.5 log det(X'WX) for a one-way layout (genes x K)."""
    a = np.exp(log_alpha)[:, :, None]
    w = mu[:, None, :] / (1.0 + a * mu[:, None, :])
    total = np.zeros(log_alpha.shape)
    for g in range(n_groups):
        cols = groups == g
        if cols.any():
            total += np.log(np.maximum(w[:, :, cols].sum(axis=2), 1e-300))
    return -0.5 * total


def _profile(y, mu, groups, n_groups, prior_mean=None, prior_var=None, grid=_LOG_GRID):
    g = np.broadcast_to(grid, (y.shape[0], grid.size))
    obj = nb_loglik(y, mu, g) + cox_reid(mu, g, groups, n_groups)
    if prior_mean is not None:
        obj = obj - (g - prior_mean[:, None]) ** 2 / (2.0 * prior_var)
    return obj


def maximise_log_alpha(y, mu, groups, n_groups, prior_mean=None, prior_var=None) -> np.ndarray:
    """Grid search then a fine local grid for the maximiser of the (penalised) profile."""
    best = np.empty(len(y))
    for some in gene_blocks(len(y), _LOG_GRID.size * y.shape[1]):
        best[some] = _maximise(y[some], mu[some], groups, n_groups, None if prior_mean is None else prior_mean[some], prior_var)
    return best


def _maximise(y, mu, groups, n_groups, prior_mean, prior_var) -> np.ndarray:
    obj = _profile(y, mu, groups, n_groups, prior_mean, prior_var)
    best = _LOG_GRID[np.argmax(obj, axis=1)]
    step = _LOG_GRID[1] - _LOG_GRID[0]
    fine = np.linspace(-step, step, 41)
    cand = np.clip(best[:, None] + fine[None, :], _LOG_GRID[0], _LOG_GRID[-1])
    r = np.exp(-cand)[:, :, None]
    yy, mm = y[:, None, :], np.maximum(mu, 1e-300)[:, None, :]
    ll = (lgamma(yy + r) - lgamma(r) - lgamma(yy + 1.0) + r * np.log(r / (r + mm))
          + yy * np.log(mm / (r + mm))).sum(axis=2)
    a = np.exp(cand)[:, :, None]
    w = mu[:, None, :] / (1.0 + a * mu[:, None, :])
    cr = np.zeros(cand.shape)
    for g in range(n_groups):
        cols = groups == g
        if cols.any():
            cr += np.log(np.maximum(w[:, :, cols].sum(axis=2), 1e-300))
    obj2 = ll - 0.5 * cr
    if prior_mean is not None:
        obj2 = obj2 - (cand - prior_mean[:, None]) ** 2 / (2.0 * prior_var)
    return cand[np.arange(cand.shape[0]), np.argmax(obj2, axis=1)]


def group_mle(y: np.ndarray, s: np.ndarray, alpha: np.ndarray, groups: np.ndarray, n_groups: int,
              iterations: int = 25):
    """NB maximum-likelihood group means with fixed dispersion (Newton on log mean).

    Returns (mu: genes x groups, info: genes x groups) where ``info`` is the Fisher
    information of each group's log mean.
    """
    mu_g = np.maximum(group_means(y, s, groups, n_groups), 1e-8)
    theta = np.log(mu_g)
    a = alpha[:, None]
    for _ in range(iterations):
        for g in range(n_groups):
            cols = groups == g
            if not cols.any():
                continue
            m = s[:, cols] * np.exp(theta[:, g])[:, None]
            score = ((y[:, cols] - m) / (1.0 + a * m)).sum(axis=1)
            info = (m * (1.0 + a * y[:, cols]) / (1.0 + a * m) ** 2).sum(axis=1)
            theta[:, g] = np.clip(theta[:, g] + score / np.maximum(info, 1e-300), math.log(1e-8), 50.0)
    mu_g = np.exp(theta)
    fisher = np.zeros_like(mu_g)
    # A group without any read counts as one read in all; its mean of zero would have an endless standard error.
    for g in range(n_groups):
        cols = groups == g
        if cols.any():
            silent = y[:, cols].sum(axis=1) == 0
            mu_g[silent, g] = 1.0 / np.broadcast_to(s, y.shape)[silent][:, cols].sum(axis=1)
            m = s[:, cols] * mu_g[:, g][:, None]
            fisher[:, g] = (m / (1.0 + a * m)).sum(axis=1)
    return mu_g, fisher


def moments_dispersion(base_mean: np.ndarray, base_var: np.ndarray, inv_sf_mean: float) -> np.ndarray:
    """Method-of-moments dispersion (var - xi * mean) / mean^2, floored at the minimum."""
    with np.errstate(divide="ignore", invalid="ignore"):
        a = (base_var - inv_sf_mean * base_mean) / base_mean ** 2
    return np.maximum(np.nan_to_num(a, nan=MIN_DISP), MIN_DISP)


def with_silent_levels(y: np.ndarray, s: np.ndarray, X: np.ndarray, factors: list[list[int]]) -> np.ndarray:
    """Counts in which every factor level without reads has one read in all, spread by size factor.

    ``factors`` lists the 0/1 columns of each factor in ``X``; samples outside all of them have
    its reference level. Without this a silent level's coefficient has no finite estimate.
    """
    y = y.copy()
    for columns in factors:
        levels = [X[:, k] != 0 for k in columns]
        for level in (*levels, ~np.any(levels, axis=0)):
            if level.any() and not level.all():
                silent = y[:, level].sum(axis=1) == 0
                share = s[silent][:, level]
                y[np.ix_(silent, level)] = share / share.sum(axis=1, keepdims=True)
    return y


def irls_glm(y: np.ndarray, s: np.ndarray, X: np.ndarray, alpha: np.ndarray, factors: list[list[int]] | None = None, iterations: int = 30):
    """NB GLM with log link and offsets log s, by iteratively reweighted least squares.

    ``factors`` as in :func:`with_silent_levels`; by default every column is a factor of two levels.
    Returns (beta: genes x p natural-log coefficients, se: genes x p).
    """
    p = X.shape[1]
    factors = [[k] for k in range(1, p)] if factors is None else factors
    beta, se = np.empty((len(y), p)), np.empty((len(y), p))
    for some in gene_blocks(len(y), max(p * p, y.shape[1])):
        beta[some], se[some] = _irls(y[some], s[some], X, alpha[some], factors, iterations)
    return beta, se


def _irls(y, s, X, alpha, factors, iterations):
    G, p = len(y), X.shape[1]
    y = with_silent_levels(y, s, X, factors)
    beta = np.zeros((G, p))
    beta[:, 0] = np.log(np.maximum((y / s).mean(axis=1), 1e-8))
    off = np.log(s)
    a = alpha[:, None]

    def weighted(beta):
        mu = np.exp(np.clip(off + beta @ X.T, -30, 50))
        w = mu / (1.0 + a * mu)
        return mu, w, np.einsum("gn,np,nq->gpq", w, X, X) + 1e-9 * np.eye(p)

    for _ in range(iterations):
        mu, w, XtWX = weighted(beta)
        step = np.linalg.solve(XtWX, np.einsum("gn,np->gp", w * (y - mu) / mu, X)[:, :, None])[:, :, 0]
        beta = beta + np.clip(step, -3, 3)  # from a flat start, full steps overshoot where reads are few
    cov = np.linalg.inv(weighted(beta)[2])
    se = np.sqrt(np.maximum(np.einsum("gpp->gp", cov), 0.0))
    return beta, se
