"""Importance resampling: draw the documents that look most like a target corpus.

A text's features are its runs of consecutive words, hashed into buckets. The distinct words of a
block of text go into an Aho-Corasick dictionary; each is bounded by delimiters and carries its CRC
and its length. The scan emits these payloads in order, and the CRC of a run of words follows
from the payloads of its words alone. Bucket counts of the corpus and of the target give each
bucket's log ratio, a document's weight is the mean over its features, and random noise on the
weights turns the choice of the highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of, stored
from genetally.llm.words import slices, spaced
from genetally.session import ship_package

BUCKETS = 10_000
RUN = 1             # most consecutive words of a feature
LEAST_WORDS = 20    # of a document that may be drawn
PERCENT = 10        # of those documents, as many are drawn
SEED = 2024
_BLOCK_BYTES = 8 << 20
_LONG = 64          # bytes; longer words are hashed where they stand, so that junk can't fill the dictionary


@lru_cache(maxsize=4096)
def _shift(length: int) -> np.ndarray:
    """What ``length`` more bytes do to each of the 32 bits of a CRC."""
    zeros = bytes(length)
    return np.array([zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)], dtype=np.uint32)


def followed_by(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of strings joined in pairs, from their CRCs and the length of the second ones."""
    lengths, which = np.unique(length, return_inverse=True)
    shifts = np.stack([_shift(int(n)) for n in lengths]) if len(lengths) else np.zeros((0, 32), dtype=np.uint32)
    joined = second.copy()
    for bit in range(32):
        joined ^= np.where(first >> np.uint32(bit) & np.uint32(1), shifts[which, bit], np.uint32(0))
    return joined


def word_payloads(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC and length of every word of each text, in order, by one dictionary of all their words."""
    flat = [b" %b " % spaced(text) for text in texts]
    words = [text.split() for text in flat]
    dictionary = ahocorasick.Automaton()
    for word in set().union(*words):
        if len(word) <= _LONG:
            # One character a byte: no text needs decoding.
            dictionary.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    if len(dictionary):
        dictionary.make_automaton()
    for text, own in zip(flat, words):
        found = np.fromiter(map(itemgetter(1), dictionary.iter(text.decode("latin-1"))) if len(dictionary) else (), dtype=np.int64)
        if len(found) < len(own):
            long = [(at - n, zlib.crc32(word) | len(word) << 32) for n, (at, word) in
                    enumerate((at, word) for at, word in enumerate(own) if len(word) > _LONG)]
            found = np.insert(found, [at for at, _ in long], [payload for _, payload in long])
        yield (found & 0xFFFFFFFF).astype(np.uint32), found >> 32


def feature_hashes(crc: np.ndarray, length: np.ndarray, run: int) -> np.ndarray:
    """CRCs of all runs of 1 to ``run`` consecutive words, joined by one space."""
    space = np.full(len(crc), zlib.crc32(b" "), dtype=np.uint32)
    after_space = followed_by(space, crc, length) if run > 1 else crc
    found = [current := crc]
    for size in range(2, min(run, len(crc)) + 1):
        current = followed_by(current[:-1], after_space[size - 1:], length[size - 1:] + 1)
        found.append(current)
    return np.concatenate(found)


def hashed_features(texts: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> DataFrame:
    """Add ``n_words`` and ``features`` (the bucket of every feature, as packed 32-bit numbers) and drop ``text``.

    Null and empty texts have none.
    """
    kept = [name for name in texts.columns if name != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _BLOCK_BYTES):
                found = list(word_payloads([text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]))
                features = [(feature_hashes(*payloads, run) % np.uint32(buckets)).astype("<u4").tobytes() for payloads in found]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), pa.array([len(crc) for crc, _ in found], pa.int64()),
                                                  pa.array(features, pa.binary())], names=[*kept, "n_words", "features"])

    ship_package(texts.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.drop("text").schema)
    return texts.mapInArrow(scan, ", ".join(filter(None, [schema, "n_words long, features binary"])))


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows lie in each bucket. Every task sends one number a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("features"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), "<u4"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of target to corpus share of each bucket, with one more feature in each, rounded down."""
    buckets, of_corpus, of_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + buckets) / ((s + 1) * (of_target + buckets))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], dtype=np.int64)


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Add ``place`` (1, 2, 3...) in the given order, by a distributed sort and the sizes of its parts."""
    # The number holds the part of the sorted table and the row's position in it.
    placed = stored(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))  # one row a part
    before = F.coalesce(F.sum("_size").over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_before"))
    return (placed.join(starts, part == F.col("_part"))
            .withColumn("place", F.col("_before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("_part", "_before"))


def resample(documents: DataFrame, target: DataFrame, run: int = RUN, buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
             percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh each document by its likeness to ``target`` and draw a share of them.

    Returns ``doc_id``, ``n_features``, ``weight`` (mean log ratio of the features' buckets, in
    thousandths), ``score`` (weight with noise that depends on seed and doc_id only) and ``rank``,
    one row per row of ``documents``. Drawn are the highest scores among documents of at least
    ``least_words`` words, ``percent`` in a hundred of them, rounded down; the others' rank is
    null. Equal scores go to the smaller doc_id, so repeated rows take neighbouring ranks. Null
    and empty texts have no features and the weight 0. Other columns are ignored.
    """
    text = F.col("text").cast("string").alias("text")
    hashed = stored(hashed_features(documents.select("doc_id", text), run, buckets), "features")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_features(target.select(text), run, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(packed.as_buffer(), "<u4") for packed in batch.column("features")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array([len(f) for f in features], pa.int64()),
                 pa.array([int(gains[f].sum()) // max(len(f), 1) for f in features], pa.int64())], names=["doc_id", "n_words", "n_features", "weight"])

    kind = hashed.schema["doc_id"].dataType.simpleString()
    weighed = hashed.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    drawn_from = F.col("n_words") >= least_words
    drawn = hashed.where(drawn_from).count() * percent // 100
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    return (ranked(scored, drawn_from.desc(), F.desc("score"), "doc_id")
            .select("doc_id", "n_features", "weight", "score", F.when(drawn_from & (F.col("place") <= drawn), F.col("place")).alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents table, those most like the benchmark table."""
    return resample(documents_of(spark, folder), documents_of(spark, folder, "benchmark"))
