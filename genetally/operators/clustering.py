"""Hierarchical clustering of a comparison's top genes and of its samples, as beside a heatmap."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from genetally.session import ship_package

SCHEMA = "comparison_id string, axis string, item string, position int, join_height double, profile array<double>"


def complete_linkage(X: np.ndarray) -> tuple[list[int], list[float | None]]:
    """Order of the rows of ``X`` along their tree, and the distance at which each joins the next one.

    Euclidean distance, complete linkage. Follows chains of nearest clusters until two are
    each other's nearest, so time and memory grow with the square of the rows.
    """
    D = np.zeros((len(X), len(X)))
    for x in X.T:
        D += (x[:, None] - x[None, :]) ** 2
    D = np.sqrt(D)
    np.fill_diagonal(D, np.inf)
    trees = {i: ([i], []) for i in range(len(X))}
    chain: list[int] = []
    while len(trees) > 1:
        chain = chain or [next(iter(trees))]
        a = chain[-1]
        b = int(np.argmin(D[a]))
        if len(chain) == 1 or D[a, chain[-2]] > D[a, b]:
            chain.append(b)
            continue
        b = chain[-2]
        del chain[-2:]
        (left, low), (right, high) = trees[a], trees.pop(b)
        trees[a] = (left + right, low + [float(D[a, b])] + high)
        D[a] = D[:, a] = np.maximum(D[a], D[b])
        D[b] = D[:, b] = np.inf
    order, heights = next(iter(trees.values()))
    return order, [*heights, None]


def _cluster(pdf: pd.DataFrame) -> pd.DataFrame:
    table = pdf.pivot(index="gene_id", columns="sample_id", values="z")
    by_bytes = lambda names: sorted(names, key=lambda name: name.encode())
    table = table.loc[by_bytes(table.index), by_bytes(table.columns)]
    rows = []
    for axis, side in (("gene", table), ("sample", table.T)):
        X = side.to_numpy(dtype=float)
        order, heights = complete_linkage(X)
        rows += [(pdf["comparison_id"].iloc[0], axis, side.index[i], n, h, X[i]) for n, (i, h) in enumerate(zip(order, heights), 1)]
    return pd.DataFrame(rows, columns=["comparison_id", "axis", "item", "position", "join_height", "profile"])


def heatmap_trees(values: DataFrame, genes: DataFrame) -> DataFrame:
    """Order genes and samples of every comparison by similarity, with the heights of both trees.

    ``values`` are the transformed counts (comparison_id, gene_id, sample_id, vst), ``genes``
    the few genes (comparison_id, gene_id) on the heatmap; they are compared by z-scores per
    gene. A gene that doesn't vary, or a missing value, has z-score 0. A comparison is one
    task, which holds samples x samples distances.
    """
    ship_package(values.sparkSession)
    gene = Window.partitionBy("comparison_id", "gene_id")
    z = F.try_divide(F.col("vst") - F.avg("vst").over(gene), F.stddev_samp("vst").over(gene))
    scores = (values.join(genes.select("comparison_id", "gene_id"), ["comparison_id", "gene_id"])
              .select("comparison_id", "gene_id", "sample_id", F.coalesce(F.nanvl(z, F.lit(0.0)), F.lit(0.0)).alias("z")))
    return scores.groupBy("comparison_id").applyInPandas(_cluster, SCHEMA)
