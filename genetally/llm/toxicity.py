"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on wording that only toxic documents have and one
on wording that only ordinary documents have. Every word of a text is a window; the toxic
dictionary makes it shorter than the ordinary one does if it is worded like toxic text. The
strongest windows decide, against a threshold that is calibrated on documents whose words the
dictionaries have not seen.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of, stored

TOXIC_SAMPLE = 4_000        # labelled documents that the classifier is fitted on, at most
ORDINARY_SAMPLE = 12_000
WORDS = 40_000              # most frequent class-specific words that go into the dictionaries
LEAST_DOCUMENTS = 3         # documents of the class that must have a class-specific word ...
LEAST_SHARE = 0.01          # ... and their share of the class, which keeps the words of a few copied texts out
DICTIONARY_BYTES = 16_384
STRONGEST = 3               # windows that make the score
CACHED_WORDS = 150_000
_LEVEL = 9
_MATCH = 5                  # a window that shares no run of so many bytes with the toxic dictionary gains nothing
_LETTERS = re.compile(r"[^\W\d_]+")
#: Put around a window, as the compressor looks for no match near the end of its input. Both dictionaries have it.
_FRAME = bytes([*range(1, 9), 11, 12, *range(14, 28)])


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    threshold: float = 0.0


def dictionary(counts: dict[str, int]) -> bytes:
    """A dictionary for words that so many documents have: all of them if they fit, else trained."""
    words = [f" {word} ".encode() for word in sorted(counts, key=lambda w: (counts[w], w))]
    if sum(map(len, words)) <= DICTIONARY_BYTES:
        return b"".join(words) + _FRAME
    seen = [word for word in sorted(counts) for _ in range(counts[word])]
    random.Random(0).shuffle(seen)
    samples = [f" {' '.join(seen[at:at + 8])} ".encode() for at in range(0, len(seen), 8)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=14, d=6, level=3).as_bytes() + _FRAME


class Scorer:
    """Measures how much shorter the toxic dictionary makes the windows of a text."""

    def __init__(self, model: Model):
        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(level=_LEVEL)
            return zstandard.ZstdCompressor(level=_LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False)

        self.toxic, self.ordinary = compressor(model.toxic), compressor(model.ordinary)
        self.runs = {model.toxic[at:at + _MATCH] for at in range(len(model.toxic))}
        self.known: dict[str, int] = {}

    def _gain(self, word: str) -> int:
        window = f" {word} ".encode()
        if not any(window[at:at + _MATCH] in self.runs for at in range(len(window) - _MATCH + 1)):
            return 0
        framed = _FRAME + window + _FRAME
        return max(0, len(self.ordinary.compress(framed)) - len(self.toxic.compress(framed)))

    def strength(self, text: str | None) -> float:
        """Mean gain, in bytes, of the text's strongest distinct windows."""
        words, known = set(_LETTERS.findall((text or "").lower())), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words.difference(known):
            known[word] = self._gain(word)
        return sum(sorted((known[word] for word in words), reverse=True)[:STRONGEST]) / STRONGEST


@lru_cache(maxsize=2)
def scorer_of(model: Model) -> Scorer:
    """The worker's scorer of a model, built once."""
    return Scorer(model)


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(set(_LETTERS.findall((text.as_py() or "").lower()))) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("half"), pa.array(words, pa.list_(pa.string()))], names=["toxic", "half", "words"])


def _strengths(models: list[Model]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scorer_of(models[half]).strength(text.as_py()) for half, text in zip(batch.column("half").to_pylist(), batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.float64())], names=["toxic", "strength"])
    return run


def threshold_of(toxic: np.ndarray, strength: np.ndarray, ordinary_weight: float) -> float:
    """The strength that parts the classes with the fewest weighted errors; out of reach if a class is missing."""
    if not toxic.any() or toxic.all():
        return 1e9
    values = np.unique(strength)
    cuts = np.append((values[1:] + values[:-1]) / 2, values[-1] + 1)
    errors = [np.count_nonzero(toxic & (strength < cut)) + ordinary_weight * np.count_nonzero(~toxic & (strength >= cut)) for cut in cuts]
    return float(cuts[int(np.argmin(errors))])


def train(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> Model:
    """Fit dictionaries and threshold on a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null); ``learn`` says, on ``doc_id``,
    which rows may be used. At most ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` documents, in the
    order of a hash of their ids, are read.
    """
    usable = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    usable = usable if learn is None else usable.where(learn)
    sizes = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = (usable.where("toxic = 1").orderBy(order, "doc_id").limit(TOXIC_SAMPLE)
              .union(usable.where("toxic = 0").orderBy(order, "doc_id").limit(ORDINARY_SAMPLE))
              .withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")))
    sample = stored(documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("toxic", "half", "text"), "toxic_sample")

    drawn = {(row["toxic"], row["half"]): row["count"] for row in sample.groupBy("toxic", "half").count().collect()}

    words = sample.mapInArrow(_document_words, "toxic int, half int, words array<string>").select("toxic", "half", F.explode("words").alias("word"))
    cells = {(toxic, half): F.count_if((F.col("toxic") == toxic) & (F.col("half") == half)).alias(f"n{toxic}{half}") for toxic in (0, 1) for half in (0, 1)}
    counts = (words.groupBy("word").agg(*cells.values())
              .where(f"n00 + n01 + n10 + n11 >= {LEAST_DOCUMENTS}").orderBy(F.desc(F.expr("n10 + n11")), F.desc(F.expr("n00 + n01")), "word").limit(WORDS).toPandas())

    def model(halves: tuple[int, ...]) -> Model:
        toxic, ordinary = (counts[[f"n{kind}{half}" for half in halves]].sum(axis=1) for kind in (1, 0))

        def only(own, other, kind: int) -> dict[str, int]:
            rows = (own >= max(LEAST_DOCUMENTS, LEAST_SHARE * sum(drawn.get((kind, half), 0) for half in halves))) & (other == 0)
            return dict(zip(counts.word[rows], own[rows].astype(int)))

        return Model(dictionary(only(toxic, ordinary, 1)), dictionary(only(ordinary, toxic, 0)))

    # Each half is measured with the dictionaries of the other one.
    measured = sample.mapInArrow(_strengths([model((1,)), model((0,))]), "toxic int, strength double").toPandas()
    weight = (sizes.get(0, 0) / max(1, min(sizes.get(0, 0), ORDINARY_SAMPLE))) / (sizes.get(1, 0) / max(1, min(sizes.get(1, 0), TOXIC_SAMPLE)) or 1)
    return model((0, 1))._replace(threshold=threshold_of(measured.toxic.to_numpy() == 1, measured.strength.to_numpy(), max(1.0, weight)))


def _scores(model: Model, texts: pa.Array) -> np.ndarray:
    strengths = np.array([scorer_of(model).strength(text.as_py()) for text in texts], dtype=float)
    return 1 / (1 + np.exp(np.minimum(700, 2 * (model.threshold - strengths))))


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score``, from 0 to 1; from 0.5 on a text counts as toxic.

    Null and empty texts have no windows and get the lowest score. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch.column("text")))], names=["doc_id", "score"])

    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that don't count as toxic, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column("text")) < 0.5))

    return documents.mapInArrow(run, documents.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents table; a fifth of the labels is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents_of(spark, folder)
    found = toxicity(docs, train(docs, documents_of(spark, folder, "labels"), ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
