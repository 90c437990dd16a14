"""Extreme counts: found by their distance, replaced where samples suffice, else the gene is withheld.

One absurd count can make a gene a hit. A count's distance says how far the gene's fit would move
without it: r^2 * h / (2 * (1 - h)^2), with its Pearson residual r and its leverage h. The residual
needs a dispersion that the count itself doesn't inflate, so the variance of each side is taken
without its most distant counts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from genetally.operators import de, nbmodel as nb
from genetally.session import ship_package

LEAST_SAMPLES = 3      # of a side whose counts are judged
ENOUGH_SAMPLES = 7     # of a side whose extreme counts are replaced
_SCHEMA = ("scope string, gene_id string, y array<double>, s array<double>, g array<int>, base_mean double, base_var double, "
           "robust_dispersion double, withheld boolean, extreme array<struct<sample:int,count:double,distance:double,replacement:double>>")


def limit(samples: int) -> float:
    """99 % quantile of the F distribution with 2 and ``samples`` - 2 degrees of freedom."""
    free = samples - 2
    return free / 2 * (0.01 ** (-2 / free) - 1)


@lru_cache
def _correction(samples: int) -> float:
    """Variance of normal samples over their variance without the most distant ones, by simulation."""
    return 1 / _spread(np.random.default_rng(0).normal(size=(20_000, samples))).mean()


def _spread(values: np.ndarray) -> np.ndarray:
    """Variance of each row without the fifth of its values (one at least) that lie farthest from its median."""
    far = np.argsort(np.abs(values - np.median(values, axis=1, keepdims=True)), axis=1)
    kept = np.take_along_axis(values, far[:, :values.shape[1] - max(1, values.shape[1] // 5)], axis=1)
    return kept.var(axis=1, ddof=1)


def trimmed_mean(values: np.ndarray) -> np.ndarray:
    """Mean of each row without its lowest and highest fifth (rounded down)."""
    out = values.shape[1] // 5
    return np.sort(values, axis=1)[:, out:values.shape[1] - out].mean(axis=1)


def robust_dispersion(q: np.ndarray, groups: np.ndarray, a0: np.ndarray, a1: np.ndarray) -> np.ndarray:
    """Dispersion of normalised counts that one extreme count hardly moves.

    The trend's value at the trimmed mean, or the sides' own mean dispersion less its standard
    error where that is more.
    """
    samples = q.shape[1]
    mean = np.maximum(trimmed_mean(q), 1e-8)
    one_read = np.maximum(mean, 1 / samples)  # neither trend nor counts tell more below one read in all
    trend = a0 + a1 / one_read
    own, judged = np.zeros(len(q)), 0
    for side in np.unique(groups):
        values = q[:, groups == side]
        if values.shape[1] >= LEAST_SAMPLES:
            centre = np.maximum(np.median(values, axis=1), mean)
            own += values.shape[1] * (_spread(values) * _correction(values.shape[1]) - centre) / centre ** 2
            judged += values.shape[1]
    error = (2 / max(samples - 2, 1)) ** 0.5 * (1 / one_read + trend)
    return np.maximum(np.maximum(trend, own / max(judged, 1) - error), nb.MIN_DISP)


def distances(y: np.ndarray, s: np.ndarray, alpha: np.ndarray, robust: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Distance of every count under the two-group fit with dispersions ``alpha``."""
    means, _ = nb.group_mle(y, s, alpha, groups, 2)
    fitted = s * means[:, groups]
    weight = fitted / (1 + alpha[:, None] * fitted)
    whole = np.stack([weight[:, groups == side].sum(axis=1) for side in (0, 1)], axis=1)
    leverage = np.minimum(weight / whole[:, groups], 1 - 1e-9)
    return (y - fitted) ** 2 / (fitted + robust[:, None] * fitted ** 2) * leverage / (2 * (1 - leverage) ** 2)


def _judge(batches):
    for pdf in batches:
        for block in de.by_layout(pdf):
            y, s, groups = de.stack(block)
            robust = robust_dispersion(y / s, groups, *(block[c].to_numpy(dtype=float) for c in ("a0", "a1")))
            far = distances(y, s, block["dispersion"].to_numpy(dtype=float), robust, groups)
            size = np.bincount(groups, minlength=2)[groups]
            extreme = (far > limit(len(groups))) & (size >= LEAST_SAMPLES) if len(groups) > 2 else np.zeros(y.shape, dtype=bool)
            replaced = extreme & (size >= ENOUGH_SAMPLES)
            instead = np.floor(trimmed_mean(y / s)[:, None] * s)
            after = np.where(replaced, instead, y)
            q = after / s
            yield pd.DataFrame({
                "scope": block["scope"].to_numpy(), "gene_id": block["gene_id"].to_numpy(), "y": list(after), "s": list(s), "g": [groups] * len(block),
                "base_mean": q.mean(axis=1), "base_var": q.var(axis=1, ddof=1), "robust_dispersion": robust,
                "withheld": (extreme & ~replaced).any(axis=1),
                "extreme": [[{"sample": int(at), "count": y[row, at], "distance": far[row, at], "replacement": instead[row, at] if replaced[row, at] else None}
                             for at in np.flatnonzero(extreme[row])] for row in range(len(block))]})


def judge_counts(rows: DataFrame, tested: DataFrame, trend: DataFrame) -> DataFrame:
    """Per comparison and gene: its extreme counts, and its counts with the replaceable ones replaced.

    ``rows``, ``tested`` and ``trend`` are the gene rows, tests and dispersion trends of
    comparisons. ``withheld`` marks genes with an extreme count that can't be replaced; genes
    that weren't tested are left out.
    """
    ship_package(rows.sparkSession)
    fitted = tested.where(F.col("pvalue").isNotNull()).select("scope", "gene_id", "dispersion")
    return (rows.select("scope", "gene_id", "y", "s", "g").join(fitted, ["scope", "gene_id"]).join(trend.select("scope", "a0", "a1"), "scope")
            .mapInPandas(_judge, _SCHEMA))


def guarded_results(tested: DataFrame, judged: DataFrame, genewise: DataFrame, trend: DataFrame) -> DataFrame:
    """Test results after genes with replaced counts were fitted again and withheld genes lost their p-values.

    Trend and prior stay those of the first fit. A gene that has no reads left gets the fold change 0 and the p-value 1.
    """
    replaced = F.size(F.filter("extreme", lambda e: e["replacement"].isNotNull())).cast("long")
    again = judged.where(replaced > 0)
    refitted = de.shrink_and_test(again, de.genewise_dispersions(again), trend, de.prior_variance(genewise, trend)).select(
        "scope", "gene_id", F.coalesce("log2_fold_change", F.lit(0.0)).alias("_lfc"), F.coalesce("pvalue", F.lit(1.0)).alias("_p"))
    found = (tested.select("scope", "gene_id", "log2_fold_change", "pvalue")
             .join(judged.select("scope", "gene_id", "robust_dispersion", "withheld", F.size("extreme").cast("long").alias("n_extreme"), replaced.alias("n_replaced")),
                   ["scope", "gene_id"], "left").join(refitted, ["scope", "gene_id"], "left"))
    kept = ~F.coalesce("withheld", F.lit(False))
    return de.bh_adjust(found.select(
        "scope", "gene_id", "robust_dispersion", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_extreme", "n_replaced")),
        F.coalesce("_lfc", "log2_fold_change").alias("log2_fold_change"), F.when(kept, F.coalesce("_p", "pvalue")).alias("pvalue")))
