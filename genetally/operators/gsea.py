"""Gene-set enrichment on a ranking: enrichment scores, null distributions, leading edges.

Only hits are materialised. With N ranked genes and a set of n hits, hit i at rank
r_i with cumulative weight W_i (weights |stat|), the running sum just after hit i
is W_i / W_n - (r_i - i) / (N - n) and just before it (W_i - w_i) / W_n - (r_i - i) / (N - n);
the enrichment score is the larger-magnitude of the maximum after-value and the
minimum before-value. Windows are partitioned by (comparison, collection, set).

Under the null a set holds random genes, so its score depends on the ranking and the set's
size only. One draw of random genes therefore serves all sets of a size, and nothing is
shuffled but one ranking per comparison and block of sizes. Scores that hardly any draw
reaches get their p-values by multilevel splitting: a population of random sets is pushed
through rising score levels, each passed by about half of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from genetally.operators.de import bh_adjust
from genetally.operators.genesets import MAX_SET_SIZE, MIN_SET_SIZE
from genetally.session import ship_package

DEFAULT_DRAWS = 1000
SEED = 20240101
_FEW = 10           # fewer draws than this beyond a score call for splitting
_POPULATION = 400   # random sets that splitting carries from level to level
_MOVES = 30         # attempts to change each of them per level
_LEAST_P = 1e-20
_SIZE_BLOCKS = 16   # tasks per ranking


@dataclass(frozen=True)
class Cut:
    """Which test results count as hits; limits left at None don't apply."""
    pvalue: float | None = None
    padj: float | None = None
    log2_fold_change: float | None = None

    def hits(self) -> Column:
        """True for hits; genes without a p-value never are."""
        hit = F.col("pvalue").isNotNull()
        for name in ("pvalue", "padj"):
            if getattr(self, name) is not None:
                hit &= F.coalesce(F.col(name) < getattr(self, name), F.lit(False))
        return hit if self.log2_fold_change is None else hit & (F.abs("log2_fold_change") > self.log2_fold_change)


ALL = Cut()
SIGNIFICANT = Cut(pvalue=0.05, log2_fold_change=0.7)
STRICT = Cut(padj=0.05, log2_fold_change=1.0)


def ranking(results: DataFrame, symbols: DataFrame, cut: Cut = SIGNIFICANT) -> DataFrame:
    """Per comparison: symbols ranked by the mean Wald statistic of their genes within ``cut``.

    ``symbols`` maps gene_id to every symbol (one row per pair).
    """
    pairs = (results.where(cut.hits()).join(symbols, "gene_id").where(F.col("symbol").isNotNull())
             .select("comparison_id", "symbol", "stat").distinct())
    per = pairs.groupBy("comparison_id", "symbol").agg(F.avg("stat").alias("stat"))
    w = Window.partitionBy("comparison_id").orderBy(F.col("stat").desc(), F.col("symbol"))
    return (per.withColumn("rank", F.row_number().over(w))
            .withColumn("n_ranked", F.count(F.lit(1)).over(Window.partitionBy("comparison_id"))))


def set_hits(rank: DataFrame, members: DataFrame, min_size: int = MIN_SET_SIZE,
             max_size: int = MAX_SET_SIZE) -> DataFrame:
    """Set members found in each comparison's ranking, for sets within the size window."""
    hits = members.select("collection", "set_name", "symbol").join(rank, "symbol")
    size = Window.partitionBy("comparison_id", "collection", "set_name")
    return (hits.withColumn("size", F.count(F.lit(1)).over(size))
            .where(F.col("size").between(min_size, max_size)))


def _running(hits: DataFrame, keys: list[str], rank_col: str, weight_col: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(rank_col)
    cum = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    w = F.abs(F.col(weight_col))
    misses = F.col(rank_col) - F.col("_i")
    gap = (F.col("n_ranked") - F.col("size")).cast("double")
    return (hits.withColumn("_i", F.row_number().over(order))
            .withColumn("_w", F.sum(w).over(cum)).withColumn("_wn", F.sum(w).over(whole))
            .withColumn("after", F.try_divide(F.col("_w"), F.col("_wn")) - F.try_divide(misses, gap))
            .withColumn("before", F.try_divide(F.col("_w") - w, F.col("_wn")) - F.try_divide(misses, gap)))


def _scores(run: DataFrame, keys: list[str], rank_col: str) -> DataFrame:
    agg = run.groupBy(*keys).agg(
        F.max("after").alias("top"), F.min("before").alias("bottom"),
        F.max_by(rank_col, "after").alias("top_rank"), F.min_by(rank_col, "before").alias("bottom_rank"),
        F.first("size").alias("size"))
    pos = F.abs("top") >= F.abs("bottom")
    return agg.select(*keys, "size", F.when(pos, F.col("top")).otherwise(F.col("bottom")).alias("es"),
                      F.when(pos, F.col("top_rank")).otherwise(F.col("bottom_rank")).alias("peak_rank"))


def enrichment_scores(rank: DataFrame, members: DataFrame, min_size: int = MIN_SET_SIZE,
                      max_size: int = MAX_SET_SIZE) -> DataFrame:
    """ES, set size and leading edge per (comparison, collection, set)."""
    keys = ["comparison_id", "collection", "set_name"]
    hits = set_hits(rank, members, min_size, max_size)
    run = _running(hits, keys, "rank", "stat")
    scores = _scores(run, keys, "rank")
    edge_hits = run.join(scores.select(*keys, "es", "peak_rank"), keys).where(
        F.when(F.col("es") >= 0, F.col("rank") <= F.col("peak_rank"))
         .otherwise(F.col("rank") >= F.col("peak_rank")))
    edge = edge_hits.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rank", "symbol"))).alias("e"))
    edge = edge.select(*keys, F.transform("e", lambda x: x["symbol"]).alias("leading_edge_genes"))
    return (scores.join(edge, keys, "left")
            .withColumn("leading_edge", F.array_join("leading_edge_genes", ", ")))


def random_scores(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Enrichment score of each row of ascending places (from 0) in a ranking with these weights."""
    n, missing = places.shape[1], max(len(weights) - places.shape[1], 1)
    own = weights[places]
    reached = np.cumsum(own, axis=1)
    whole = np.maximum(reached[:, -1:], 1e-300)
    passed = (places - np.arange(n)) / missing
    top = (reached / whole - passed).max(axis=1)
    bottom = ((reached - own) / whole - passed).min(axis=1)
    return np.where(np.abs(top) >= np.abs(bottom), top, bottom)


def tail_shares(targets: np.ndarray, size: int, weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Share of random sets of ``size`` genes that score at least each (positive) target.

    Each level is the median score of the population. Sets above it are copied over the others,
    then all of them change by random exchanges of genes that keep them at the level or above.
    """
    places = np.sort(np.stack([rng.choice(len(weights), size, replace=False) for _ in range(_POPULATION)]), axis=1)
    scores, share = random_scores(places, weights), 1.0
    found = np.full(len(targets), _LEAST_P)
    todo = np.ones(len(targets), dtype=bool)
    exchanged = max(1, size // 10)
    while share > _LEAST_P:
        level = np.median(scores)
        now = todo & (targets <= level)
        found[now] = [share * (scores >= target).mean() for target in targets[now]]
        todo &= ~now
        if not todo.any():
            break
        above = np.flatnonzero(scores > level)
        if not len(above):  # no set scores more, so the level is as high as scores go
            found[todo] = [share * max((scores >= target).mean(), 1 / _POPULATION) for target in targets[todo]]
            break
        share *= len(above) / _POPULATION
        chosen = np.concatenate([above, rng.choice(above, _POPULATION - len(above))])
        places, scores = places[chosen], scores[chosen]
        for _ in range(_MOVES):
            tried = places.copy()
            out = rng.integers(0, size, (_POPULATION, exchanged))
            np.put_along_axis(tried, out, rng.integers(0, len(weights), out.shape), axis=1)
            tried.sort(axis=1)
            after = random_scores(tried, weights)
            better = (after > level) & (np.diff(tried, axis=1) > 0).all(axis=1)
            places[better], scores[better] = tried[better], after[better]
    return np.maximum(found, _LEAST_P)


def _null(draws: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for unit in pdf.itertuples(index=False):
                weights = np.abs(np.asarray(unit.stats, dtype=float))
                sets = pd.DataFrame([row.asDict() if hasattr(row, "asDict") else row for row in unit.sets])
                most = int(sets["size"].max())
                rng = np.random.default_rng([seed, len(weights)])
                genes = np.stack([rng.choice(len(weights), most, replace=False) for _ in range(draws)])
                for size, same in sets.groupby("size"):
                    null = random_scores(np.sort(genes[:, :size], axis=1), weights)
                    es = same["es"].to_numpy(dtype=float)
                    p, nes = np.ones(len(es)), np.full(len(es), np.nan)
                    for side in (1, -1):
                        mine = np.flatnonzero(es >= 0 if side == 1 else es < 0)
                        own = null[null >= 0] if side == 1 else -null[null < 0]
                        target = np.abs(es[mine]) - 1e-9  # equal scores may differ in their last digits
                        beyond = (own[None, :] >= target[:, None]).sum(axis=1)
                        p[mine] = (beyond + 1) / (len(own) + 1)
                        if len(own):
                            nes[mine] = target / own.mean() * side
                        rare = mine[beyond < _FEW]
                        if len(rare) and len(own):
                            # Reversing a ranking turns the sign of every score.
                            shares = tail_shares(np.abs(es[rare]) - 1e-9, int(size), weights[::side], np.random.default_rng([seed, int(size), side + 1]))
                            p[rare] = np.minimum(shares * draws / len(own), 1.0)
                    yield pd.DataFrame({"comparison_id": unit.comparison_id, "collection": same["collection"], "set_name": same["set_name"],
                                        "nes": nes, "pval": p})
    return run


def with_pvalues(rank: DataFrame, scores: DataFrame, draws: int = DEFAULT_DRAWS, seed: int = SEED) -> DataFrame:
    """P-values, normalised scores and BH padj of the sets in ``scores``, per comparison and collection.

    A p-value is the share of random sets with a score of the same sign that reach the set's
    score. ``draws`` random sets of each size decide; where fewer than ten reach it, multilevel
    splitting does.
    """
    keys = ["comparison_id", "collection", "set_name"]
    rankings = (rank.groupBy("comparison_id").agg(F.array_sort(F.collect_list(F.struct("rank", "stat"))).alias("r"))
                .select("comparison_id", F.transform("r", lambda x: x["stat"]).alias("stats")))
    units = (scores.where(F.col("es").isNotNull()).groupBy("comparison_id", (F.col("size") % _SIZE_BLOCKS).alias("block"))
             .agg(F.collect_list(F.struct("collection", "set_name", "size", "es")).alias("sets")))
    ship_package(rank.sparkSession)
    tested = (units.join(rankings, "comparison_id").repartition("comparison_id", "block").select("comparison_id", "stats", "sets")
              .mapInPandas(_null(draws, seed), "comparison_id string, collection string, set_name string, nes double, pval double"))
    out = scores.select(*keys, "size", "es", "leading_edge").join(tested, keys, "left").withColumn("grp", F.concat_ws("#", "comparison_id", "collection"))
    return (bh_adjust(out, group="grp", p="pval", out="padj", key="set_name")
            .select(*keys, "size", "es", F.when(~F.isnan("nes"), F.col("nes")).alias("nes"), "pval", "leading_edge", "padj"))


def updown_tables(enrich: DataFrame, fdr: float = 0.25, p: float = 0.01, strong_nes: float = 2.0,
                  top: int = 10) -> DataFrame:
    """UP / DOWN sets at padj < fdr and pval < p, ordered by |NES|, top ones above |NES| strong_nes."""
    hit = enrich.where((F.col("padj") < fdr) & (F.col("pval") < p) & (F.col("es") != 0))
    hit = hit.withColumn("direction", F.when(F.col("es") > 0, "UP").otherwise("DOWN"))
    w = Window.partitionBy("comparison_id", "collection", "direction").orderBy(
        F.abs("nes").desc_nulls_last(), "set_name")
    strong = Window.partitionBy("comparison_id", "collection").orderBy(F.abs("nes").desc_nulls_last(), "set_name")
    ranked = hit.withColumn("order_in_table", F.row_number().over(w))
    tops = (ranked.where(F.abs("nes") > strong_nes)
            .withColumn("_t", F.row_number().over(strong)).where(F.col("_t") <= top)
            .select("comparison_id", "collection", "set_name", F.lit(True).alias("top_strong")))
    return (ranked.join(tops, ["comparison_id", "collection", "set_name"], "left")
            .withColumn("top_strong", F.coalesce("top_strong", F.lit(False))))


def under_cuts(results: DataFrame, cuts: dict[str, Cut]) -> DataFrame:
    """The hits of every cut as comparisons of their own, named ``<comparison_id>TAB<cut>``."""
    parts = [results.where(cut.hits()).withColumn("comparison_id", F.concat("comparison_id", F.lit(f"\t{name}"))) for name, cut in cuts.items()]
    return reduce(DataFrame.unionByName, parts)


def split_cut(df: DataFrame) -> DataFrame:
    """Turn the comparison names of :func:`under_cuts` back into ``comparison_id`` and ``cut``."""
    return df.withColumns({"cut": F.substring_index("comparison_id", "\t", -1), "comparison_id": F.regexp_replace("comparison_id", r"\t[^\t]*$", "")})


def cut_counts(results: DataFrame, hits: DataFrame, rank: DataFrame, scores: DataFrame, directed: DataFrame, cuts: dict[str, Cut],
               collections: list[str]) -> DataFrame:
    """Genes, ranked symbols, tested and found sets for every comparison, cut and collection, with zeros.

    ``hits``, ``rank`` and ``scores`` carry the names of :func:`under_cuts`; ``directed`` holds the
    UP and DOWN sets with their ``cut``.
    """
    lfc, keys = F.col("log2_fold_change"), ["comparison_id", "cut"]
    genes = split_cut(hits.groupBy("comparison_id").agg(F.count_if(lfc > 0).alias("genes_up"), F.count_if(lfc < 0).alias("genes_down")))
    ranked = split_cut(rank.groupBy("comparison_id").agg(F.count("*").alias("n_symbols")))
    tested = split_cut(scores.groupBy("comparison_id", "collection").agg(F.count("*").alias("sets_tested")))
    found = directed.groupBy(*keys, "collection").agg(
        F.count_if(F.col("direction") == "UP").alias("sets_up"), F.count_if(F.col("direction") == "DOWN").alias("sets_down"))
    literal = lambda values: F.explode(F.array(*map(F.lit, values)).cast("array<string>"))
    every = results.select("comparison_id").distinct().withColumn("cut", literal(cuts)).withColumn("collection", literal(collections))
    counts = (every.join(genes, keys, "left").join(ranked, keys, "left")
              .join(tested, [*keys, "collection"], "left").join(found, [*keys, "collection"], "left"))
    return counts.select(*keys, "collection", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in (
        "genes_up", "genes_down", "n_symbols", "sets_tested", "sets_up", "sets_down")))
