"""Sample embeddings from expression: PCA, nearest samples, UMAP layout.

Principal components come from block power iteration over the distributed gene rows.
Nearest samples and the UMAP layout use the sample x sample Gram matrix of
gene-centred values, G = X'X: each task multiplies its block of gene rows in numpy
(``mapInPandas``) and emits a partial n x n matrix per scope, some rows at a time; Spark sums the partials.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from genetally.operators.nbmodel import gene_blocks as blocks
from genetally.session import ship_package

DEFAULT_NEIGHBOURS = 15


def gene_vectors(values: DataFrame, value: str = "vst", centre: bool = True) -> DataFrame:
    """(scope, gene_id, x ARRAY<DOUBLE>) with samples in id order, gene-centred if asked."""
    per = values.groupBy("scope", "gene_id").agg(
        F.array_sort(F.collect_list(F.struct("sample_id", F.col(value).alias("v")))).alias("e"))
    x = F.transform("e", lambda e: e["v"])
    if centre:
        mean = F.aggregate(x, F.lit(0.0), lambda a, b: a + b) / F.size(x)
        x = F.transform(x, lambda v: v - mean)
    return per.select("scope", "gene_id", x.alias("x"),
                      F.transform("e", lambda e: e["sample_id"]).alias("samples"))


_GRAM_SCHEMA = T.StructType([T.StructField("scope", T.StringType()), T.StructField("i", T.IntegerType()),
                             T.StructField("j", T.IntegerType()), T.StructField("g", T.DoubleType())])


def _partial_gram(batches):
    for pdf in batches:
        for scope, block in pdf.groupby("scope", sort=False):
            X = np.stack(block["x"].to_numpy()).astype(float)
            n = X.shape[1]
            for some in blocks(n, n):  # a few rows of the matrix at a time: the whole one grows with the square of the samples
                G = X[:, some].T @ X
                i, j = np.indices(G.shape, dtype="int32").reshape(2, -1)
                yield pd.DataFrame({"scope": scope, "i": i + np.int32(some.start), "j": j, "g": G.ravel()})


def gram(vectors: DataFrame) -> DataFrame:
    """Sample x sample Gram matrix per scope: (scope, i, j, g), partial products summed."""
    ship_package(vectors.sparkSession)
    return (vectors.select("scope", "x").mapInPandas(_partial_gram, _GRAM_SCHEMA)
            .groupBy("scope", "i", "j").agg(F.sum("g").alias("g")))


def sample_index(vectors: DataFrame) -> DataFrame:
    """(scope, i, sample_id): the sample order of the vectors' arrays."""
    one = vectors.groupBy("scope").agg(F.first("samples").alias("samples"))
    return one.select("scope", F.posexplode("samples").alias("i", "sample_id"))


SPARE = 30       # directions iterated besides those asked for; scopes of up to so many samples take one pass
_ROUNDS = 300


def _products(bases: dict[str, np.ndarray]):
    """X'(X Q) of each scope, summed over a task's gene rows; sample -1 carries the sum of all squares."""
    def run(batches):
        sums, squares = {}, {}
        for pdf in batches:
            for scope, block in pdf.groupby("scope", sort=False):
                X = np.stack(block["x"].to_numpy()).astype(float)
                X = X[np.isfinite(X).all(axis=1)]
                sums[scope] = sums.get(scope, 0) + X.T @ (X @ bases[scope])
                squares[scope] = squares.get(scope, 0.0) + float((X ** 2).sum())
        for scope, Z in sums.items():
            i, c = np.indices(Z.shape).reshape(2, -1)
            yield pd.DataFrame({"scope": scope, "i": np.append(i, -1), "c": np.append(c, 0), "z": np.append(Z.ravel(), squares[scope])})
    return run


def principal_components(vectors: DataFrame, components=(1, 2), tolerance: float = 1e-7) -> DataFrame:
    """Principal-component scores and percent variance of the samples of every scope.

    Block power iteration: each round multiplies a few directions with all gene rows, which stay
    distributed, until the wanted ones stand still. The driver holds samples x directions
    numbers, never samples x samples. Genes with a missing value are left out; a scope
    without variance has scores of 0 and a null share. ``vectors`` is read once a round.
    """
    ship_package(vectors.sparkSession)
    names: dict[str, list[str]] = {r["scope"]: r["samples"] for r in vectors.groupBy("scope").agg(F.first("samples").alias("samples")).collect()}
    rng, most = np.random.default_rng(0), max(components)
    bases = {scope: np.linalg.qr(rng.normal(size=(len(ids), min(len(ids), most + SPARE))))[0] for scope, ids in names.items()}
    rows = []
    for last in reversed(range(_ROUNDS)):
        if not bases:
            break
        found = {scope: np.zeros(Q.shape) for scope, Q in bases.items()}
        total = dict.fromkeys(bases, 0.0)
        sums = (vectors.where(F.col("scope").isin(*bases)).select("scope", "x").mapInPandas(_products(bases), "scope string, i int, c int, z double")
                .groupBy("scope", "i", "c").agg(F.sum("z").alias("z")).toPandas())
        for scope, part in sums.groupby("scope"):
            total[scope] = float(part.loc[part["i"] < 0, "z"].sum())
            part = part[part["i"] >= 0]
            found[scope][part["i"], part["c"]] = part["z"]
        for scope, Z in found.items():
            Q = bases[scope]
            values, turn = np.linalg.eigh((Q.T @ Z + Z.T @ Q) / 2)
            values, turn = np.maximum(values[::-1], 0.0), turn[:, ::-1]
            V, moved = Q @ turn, Z @ turn
            wanted = min(most, len(values))
            error = np.linalg.norm(moved[:, :wanted] - V[:, :wanted] * values[:wanted], axis=0).max()
            if error > tolerance * max(values[0], 1e-300) and total[scope] > 0 and last > 0:
                bases[scope] = np.linalg.qr(moved)[0]
                continue
            del bases[scope]
            for c in (c for c in components if c <= wanted):
                v = V[:, c - 1]
                score = v * math.sqrt(values[c - 1]) * (1 if v[np.argmax(np.abs(v))] >= 0 else -1)
                share = 100.0 * values[c - 1] / total[scope] if total[scope] > 0 else None
                rows += [(scope, name, c, float(x), share if share is None else float(share)) for name, x in zip(names[scope], score)]
    return vectors.sparkSession.createDataFrame(rows, "scope string, sample_id string, component int, score double, pct_variance double")


def nearest_samples(G: DataFrame, index: DataFrame, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """k nearest samples of every sample by Euclidean distance of expression profiles."""
    diag = G.where(F.col("i") == F.col("j")).select("scope", "i", F.col("g").alias("gi"))
    d = (G.where(F.col("i") != F.col("j"))
         .join(diag, ["scope", "i"])
         .join(diag.withColumnRenamed("i", "j").withColumnRenamed("gi", "gj"), ["scope", "j"])
         .withColumn("square", F.col("gi") + F.col("gj") - 2 * F.col("g"))
         .where(F.col("square").isNotNull() & ~F.isnan("square"))  # without values there is no neighbour
         .withColumn("distance", F.sqrt(F.greatest(F.lit(0.0), F.col("square")))))
    names_i = index.select("scope", "i", "sample_id")
    names_j = index.select("scope", F.col("i").alias("j"), F.col("sample_id").alias("neighbour_id"))
    d = d.join(names_i, ["scope", "i"]).join(names_j, ["scope", "j"])
    w = Window.partitionBy("scope", "sample_id").orderBy("distance", "neighbour_id")
    return (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("scope", "sample_id", "rank", "neighbour_id", "distance"))


def umap_layout(dist: np.ndarray, k: int = DEFAULT_NEIGHBOURS, epochs: int = 500, seed: int = 42,
                a: float = 1.577, b: float = 0.895) -> np.ndarray:
    """Two-dimensional UMAP layout of a small set of points from their distance matrix.

    Fuzzy k-nearest-neighbour graph (smooth-kNN calibration to log2 k), spectral
    initialisation, then attractive/repulsive gradient steps with the curve
    1 / (1 + a d^(2b)) (defaults correspond to min_dist 0.1).
    """
    n = dist.shape[0]
    if n <= 2:
        return np.column_stack([np.arange(n, dtype=float), np.zeros(n)])
    k = max(1, min(k, n - 1))
    W = np.zeros((n, n))
    target = math.log2(k) if k > 1 else 1.0
    for i in range(n):
        order = [j for j in np.argsort(dist[i]) if j != i][:k]
        d = dist[i, order]
        rho = d[0]
        lo, hi, sigma = 0.0, np.inf, 1.0
        for _ in range(64):
            s = np.exp(-np.maximum(d - rho, 0.0) / sigma).sum()
            if abs(s - target) < 1e-5:
                break
            if s > target:
                hi = sigma
                sigma = (lo + hi) / 2.0
            else:
                lo = sigma
                sigma = sigma * 2.0 if hi == np.inf else (lo + hi) / 2.0
        W[i, order] = np.exp(-np.maximum(d - rho, 0.0) / max(sigma, 1e-12))
    P = W + W.T - W * W.T
    deg = P.sum(axis=1)
    with np.errstate(divide="ignore"):
        dinv = np.where(deg > 0, 1.0 / np.sqrt(deg), 0.0)
    L = np.eye(n) - dinv[:, None] * P * dinv[None, :]
    _, vecs = np.linalg.eigh(L)
    Y = vecs[:, 1:3].copy()
    Y = 10.0 * (Y - Y.mean(axis=0)) / (np.abs(Y).max() + 1e-12)
    rng = np.random.default_rng(seed)
    Y += rng.normal(0, 1e-4, Y.shape)
    for e in range(epochs):
        lr = 1.0 - e / epochs
        diff = Y[:, None, :] - Y[None, :, :]
        d2 = (diff ** 2).sum(axis=2) + 1e-12
        att = (-2.0 * a * b * d2 ** (b - 1.0)) / (1.0 + a * d2 ** b)
        rep = (2.0 * b) / ((0.001 + d2) * (1.0 + a * d2 ** b))
        coef = P * att + (1.0 - P) * rep
        np.fill_diagonal(coef, 0.0)
        grad = np.clip(coef[:, :, None] * diff, -4.0, 4.0).sum(axis=1)
        Y += lr * 0.05 * grad
    return Y
