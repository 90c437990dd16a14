"""Document scores from a masked language model.

A small network sees two words on either side of a masked one and predicts its class. The most
frequent words of the corpus each have a class of their own, all others share classes by hash. The
probability of a word is that of its class times the word's share of the class, which comes from
the counts of all words, so every word of the corpus is told apart.
Every partition trains on all its windows from the same start, the partitions' weights are
averaged, and the summed log-probability of all words, each masked once, scores a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of, stored
from genetally.llm.words import WHITE_SPACE, slices, word_hashes

FREQUENT = 96            # words with a class of their own
BUCKETS = 32             # classes of all other words, by hash
CLASSES = FREQUENT + BUCKETS
KNOWN = 1 << 17          # at most so many words' counts go with every task; those of rarer words are joined
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
STEP = 0.5               # learning rate
WINDOWS = 2048           # windows of a training step
_SHAPES = ((len(OFFSETS), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
_SIZES = np.cumsum([int(np.prod(shape)) for shape in _SHAPES])


def _parts(weights: np.ndarray) -> list[np.ndarray]:
    return [part.reshape(shape) for part, shape in zip(np.split(weights, _SIZES[:-1]), _SHAPES)]


def initial_weights(counts: np.ndarray) -> np.ndarray:
    """Small random weights, and the classes' frequencies as a first guess."""
    weights = np.random.default_rng(0).normal(0, 0.1, _SIZES[-1]).astype(np.float32)
    _parts(weights)[3][:] = np.log((counts + 1) / (counts + 1).sum())
    return weights


def windows(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of every word, classes of its neighbours (``CLASSES`` beyond the text), where texts begin, and the words' hashes."""
    words, bounds = word_hashes(texts, WHITE_SPACE)
    classes = (FREQUENT + words % np.uint64(BUCKETS)).astype(np.int64)
    if len(frequent):
        order = np.argsort(frequent)
        at = np.minimum(np.searchsorted(frequent, words, sorter=order), len(frequent) - 1)
        known = frequent[order[at]] == words
        classes[known] = order[at[known]]
    reach = max(OFFSETS)
    place = np.arange(len(words)) + reach * (np.repeat(np.arange(len(texts)), np.diff(bounds)) + 1)
    padded = np.full(len(words) + reach * (len(texts) + 1), CLASSES)
    padded[place] = classes
    return classes, padded[place[:, None] + np.array(OFFSETS)], bounds, words


def predict(weights: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer and log-probabilities of all classes for masked words between such neighbours."""
    embed, bias, out, base = _parts(weights)
    hidden = np.tanh(sum(embed[k][around[:, k]] for k in range(len(OFFSETS))) + bias)
    logits = hidden @ out + base
    logits -= logits.max(axis=1, keepdims=True)
    return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def train_step(weights: np.ndarray, words: np.ndarray, around: np.ndarray) -> None:
    """One step of gradient descent on the mean log-loss of a set of windows, in place."""
    embed, bias, out, base = _parts(weights)
    hidden, logs = predict(weights, around)
    error = np.exp(logs)
    error[np.arange(len(words)), words] -= 1
    error *= np.float32(STEP / len(words))
    back = (error @ out.T) * (1 - hidden * hidden)
    out -= hidden.T @ error
    base -= error.sum(axis=0)
    bias -= back.sum(axis=0)
    for k in range(len(OFFSETS)):
        seen = np.zeros((CLASSES + 1, len(words)), dtype=np.float32)
        seen[around[:, k], np.arange(len(words))] = 1
        embed[k] -= seen @ back


def word_shares(counts: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]:
    """What tells words of a shared class apart: a word's share is (its count + 1) / (the class's size).

    Returns the log sizes of the classes, hashes and log counts of the most common words that
    share one, and the counts of all rarer words. A size includes one place for unknown words.
    """
    rest = counts.where(~F.col("word").isin(frequent.view(np.int64).tolist()))
    groups = (rest.groupBy(F.pmod("word", F.lit(BUCKETS)).alias("bucket"), F.length(F.bin("n")).alias("bits"))
              .agg(F.count("*").alias("words"), F.sum(F.col("n") + 1).alias("size")).toPandas())
    sizes = np.ones(BUCKETS)
    np.add.at(sizes, groups["bucket"].to_numpy(dtype=int), groups["size"].to_numpy(dtype=float))
    above = groups.groupby("bits")["words"].sum().sort_index(ascending=False).cumsum()
    least = 1 << int(min(above.index[above <= KNOWN], default=63)) - 1
    common = rest.where(F.col("n") >= least).toPandas()
    hashes = common["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return np.log(sizes), hashes[order], np.log1p(common["n"].to_numpy(dtype=float))[order], rest.where(F.col("n") < least)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, counts = np.unique(word_hashes(part.column("text"), WHITE_SPACE)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _train(start: np.ndarray, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = start.copy(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, around, *_ = windows(part.column("text"), frequent)
                order = np.random.default_rng(seen).permutation(len(words))
                for at in range(0, len(words), WINDOWS):
                    chosen = order[at:at + WINDOWS]
                    train_step(weights, words[chosen], around[chosen])
                seen += len(words)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(weights * np.float64(seen)).tobytes()], pa.binary())], names=["n", "weights"])
    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, total = 0, np.zeros(_SIZES[-1])
    for batch in batches:
        for n, weights in zip(batch.column("n").to_pylist(), batch.column("weights")):
            seen, total = seen + n, total + np.frombuffer(weights.as_py())
    yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([total.tobytes()], pa.binary())], names=["n", "weights"])


def train(documents: DataFrame) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Train on every window of all texts; returns the weights, the hashes of the frequent words and the counts of all words."""
    docs = documents.select(F.col("text").cast("string").alias("text")).where("text is not null")
    counts = stored(docs.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    frequent = top.word.to_numpy(dtype=np.int64).view(np.uint64)
    rest = (counts.agg(F.sum("n")).first()[0] or 0) - int(top.n.sum())
    sizes = np.concatenate([top.n.to_numpy(dtype=float), np.zeros(FREQUENT - len(top)), np.full(BUCKETS, rest / BUCKETS)])
    start = initial_weights(sizes)
    models = stored(docs.mapInArrow(_train(start, frequent), "n long, weights binary"), "local_weights")
    # Summed in two steps, so that neither a task nor the driver gets the weights of all partitions.
    sums = models.repartition(max(1, int(models.count() ** 0.5))).mapInArrow(_add, "n long, weights binary")
    seen, total = 0, np.zeros(_SIZES[-1])
    for n, weights in sums.toLocalIterator():
        seen, total = seen + n, total + np.frombuffer(weights)
    return (total / seen).astype(np.float32) if seen else start, frequent, counts


def pseudo_likelihood(documents: DataFrame, weights: np.ndarray, frequent: np.ndarray, counts: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id``, ``n_tokens``, ``log_likelihood`` (summed) and ``per_token`` (its mean).

    Null and empty texts have no tokens, a sum of 0 and no mean. Other columns are ignored.
    """
    sizes, common, log_counts, rarer = word_shares(counts, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                classes, around, bounds, words = windows(part.column("text"), frequent)
                logs = np.zeros(len(words) + 1)
                for at in range(0, len(words), WINDOWS):
                    some = classes[at:at + WINDOWS]
                    logs[at + 1:at + 1 + len(some)] = predict(weights, around[at:at + WINDOWS])[1][np.arange(len(some)), some]
                shared = np.flatnonzero(classes >= FREQUENT)
                logs[shared + 1] -= sizes[classes[shared] - FREQUENT]
                if len(common):
                    at = np.minimum(np.searchsorted(common, words[shared]), len(common) - 1)
                    known = common[at] == words[shared]
                    logs[shared[known] + 1] += log_counts[at[known]]
                    shared = shared[~known]
                rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(shared, bounds), pa.int32()), pa.array(words[shared].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(np.cumsum(logs)[bounds])), rare],
                                                 names=["doc_id", "n_tokens", "log_likelihood", "rare"])

    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    found = docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, log_likelihood double, rare array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "class_scores")
    rest = (found.select("row", F.explode("rare").alias("word")).join(rarer, "word")
            .groupBy("row").agg(F.sum(F.log1p("n")).alias("rest")))
    return (found.join(rest, "row", "left").select("doc_id", "n_tokens", (F.col("log_likelihood") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("per_token", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of the documents table under a model trained on it."""
    docs = documents_of(spark, folder)
    return pseudo_likelihood(docs, *train(docs))
