"""Enrichment p-values against long plain draws, a planted gene set, and results under several cuts."""

from __future__ import annotations

import numpy as np
import pytest

from genetally.operators import gsea


def running_sum(members: np.ndarray, stats: np.ndarray) -> float:
    """Extreme of the running sum over the whole ranking, step by step."""
    inside = np.isin(np.arange(len(stats)), members)
    steps = np.where(inside, np.abs(stats) / np.abs(stats[inside]).sum(), -1 / (len(stats) - inside.sum()))
    walk = np.cumsum(steps)
    return max(walk.max(), 0) if max(walk.max(), 0) >= -min(walk.min(), 0) else min(walk.min(), 0)


def test_scores_of_random_sets_equal_the_whole_running_sum():
    rng = np.random.default_rng(0)
    stats = np.sort(rng.normal(size=300))[::-1]
    places = np.sort(np.stack([rng.choice(300, 20, replace=False) for _ in range(50)]), axis=1)
    assert np.allclose(gsea.random_scores(places, np.abs(stats)), [running_sum(p, stats) for p in places])


@pytest.mark.parametrize("size", [15, 60])
def test_small_pvalues_agree_with_a_long_plain_run(size):
    rng, draws = np.random.default_rng(size), 100_000
    weights = np.abs(np.sort(rng.normal(size=800))[::-1])
    plain = np.concatenate([gsea.random_scores(np.sort(np.argpartition(rng.random((2000, 800)), size)[:, :size], axis=1), weights) for _ in range(draws // 2000)])
    targets = np.quantile(plain, [0.9, 0.99, 0.999, 0.9998])
    found = np.exp(np.mean([np.log(gsea.tail_shares(targets, size, weights, np.random.default_rng(n))) for n in range(5)], axis=0))
    assert np.all(np.abs(np.log(found / [0.1, 0.01, 0.001, 0.0002])) < [0.3, 0.35, 0.5, 0.8])


@pytest.fixture(scope="module")
def planted(spark):
    """Two comparisons of 600 genes; the set 'up' holds strong genes of the first."""
    rng, rows = np.random.default_rng(3), []
    for comparison in ("a", "b"):
        for n in range(600):
            stat = rng.normal() + (4 if comparison == "a" and n < 40 else 0)
            p = float(np.exp(-stat * stat / 2))
            rows.append((comparison, f"g{n}", float(stat), float(stat), p, min(1.0, p * 3)))
    rows.append(("b", "silent", None, None, None, None))
    results = spark.createDataFrame(rows, "comparison_id string, gene_id string, stat double, log2_fold_change double, pvalue double, padj double")
    symbols = spark.createDataFrame([(f"g{n}", f"S{n}") for n in range(600)] + [("g1", None), ("silent", "S0")], "gene_id string, symbol string")
    sets = {"up": range(30), "random": range(5, 600, 19), "small": range(10)}
    members = spark.createDataFrame([(c, name, f"S{n}") for c in ("x", "y") for name, genes in sets.items() for n in genes],
                                    "collection string, set_name string, symbol string")
    return results, symbols, members


def test_a_planted_set_is_found(planted):
    results, symbols, members = planted
    rank = gsea.ranking(results, symbols, gsea.ALL)
    found = {(r.comparison_id, r.set_name): r for r in gsea.with_pvalues(rank, gsea.enrichment_scores(rank, members)).where("collection = 'x'").collect()}
    assert found.keys() == {(c, s) for c in "ab" for s in ("up", "random")}
    assert found["a", "up"].pval < 1e-8 and found["a", "up"].padj < 1e-7 and found["a", "up"].nes > 2
    assert all(r.pval > 0.01 for key, r in found.items() if key != ("a", "up"))


def test_cuts(planted):
    results, symbols, members = planted
    cuts = {"all": gsea.ALL, "significant": gsea.SIGNIFICANT, "none": gsea.Cut(pvalue=0.0)}
    hits = gsea.under_cuts(results, cuts)
    rank = gsea.ranking(hits, symbols, gsea.ALL).cache()
    scores = gsea.enrichment_scores(rank, members).cache()
    directed = gsea.split_cut(gsea.updown_tables(gsea.with_pvalues(rank, scores))).cache()
    counts = gsea.cut_counts(results, hits, rank, scores, directed, cuts, ["x", "y"])
    rows = {(r.comparison_id, r.cut, r.collection): r for r in counts.collect()}
    assert len(rows) == 12 and {r.set_name for r in directed.collect()} == {"up"}
    hits = results.where("pvalue < 0.05 and abs(log2_fold_change) > 0.7 and comparison_id = 'a'")
    one = rows["a", "significant", "x"]
    assert (one.genes_up, one.genes_down) == (hits.where("log2_fold_change > 0").count(), hits.where("log2_fold_change < 0").count())
    assert (rows["a", "all", "x"].sets_tested, rows["a", "all", "y"].sets_up, rows["a", "all", "x"].n_symbols) == (2, 1, 600)
    assert list(rows["b", "none", "y"][3:]) == [0] * 6
