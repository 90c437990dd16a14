"""Language identification with unigram pieces, summed over all segmentations.

Every language gives the pieces of a fixed vocabulary its own probabilities. A word's
likelihood under a language is the sum over all ways to cut it into pieces, which a forward
pass computes; the probabilities are fitted with the same sums by expectation maximisation.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of

SAMPLE_DOCUMENTS = 1_500   # documents per language that the pieces are fitted on, on average at most
SAMPLE_WORDS = 20_000      # their most frequent words take part
ROUNDS = 2
LONGEST_PIECE = 8
LONGEST_WORD = 32          # longer runs of letters are cut
RARE = 1e-7                # probability of a single letter or piece that a language has not shown
CACHED_WORDS = 300_000
_LETTERS = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
UNKNOWN = "und"


def vocabulary(path: str) -> list[str]:
    """Letter pieces of a sentencepiece model in lower case, with ``▁`` for the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and (p.removeprefix("▁").isalpha() or p == "▁"))


def fit(words: dict[str, int], pieces: set[str]) -> dict[str, float]:
    """Piece probabilities that make the counted words likely under all their segmentations."""
    start = Counter()
    for word, count in words.items():
        marked = f"▁{word}"
        for low in range(len(marked)):
            for high in range(low + 1, min(len(marked), low + LONGEST_PIECE) + 1):
                if high == low + 1 or marked[low:high] in pieces:
                    start[marked[low:high]] += count * (high - low) ** 2
    total = sum(start.values()) or 1
    chance = {piece: count / total for piece, count in start.items()}
    for _ in range(ROUNDS):
        expected: dict[str, float] = defaultdict(float)
        for word, count in words.items():
            marked = f"▁{word}"
            size = len(marked)
            cuts = [(low, high, chance[piece]) for low in range(size) for high in range(low + 1, min(size, low + LONGEST_PIECE) + 1)
                    if (piece := marked[low:high]) in chance]
            ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
            for low, high, p in cuts:
                ahead[high] += ahead[low] * p
            for low, high, p in reversed(cuts):
                behind[low] += behind[high] * p
            if ahead[size]:
                for low, high, p in cuts:
                    expected[marked[low:high]] += count * ahead[low] * p * behind[high] / ahead[size]
        total = sum(expected.values()) or 1
        chance = {piece: count / total for piece, count in expected.items() if count / total > RARE}
    return chance


class Identifier:
    """Scores texts under every learned language."""

    def __init__(self, languages: list[str], chances: list[dict[str, float]]):
        self.languages = languages
        self.pieces = {piece: tuple(chance.get(piece, RARE) for chance in chances) for piece in set().union(*chances)}
        self.rare = (RARE,) * len(languages)
        self.place: dict[str, int] = {}
        self.scores = np.zeros((CACHED_WORDS, len(languages)))

    def _word(self, word: str) -> list[float]:
        """Log-likelihoods of a word: the forward sum over all its segmentations, for each language."""
        marked = f"▁{word}"
        size, count = len(marked), len(self.languages)
        ahead = [[0.0] * count for _ in range(size + 1)]
        ahead[0] = [1.0] * count
        for low in range(size):
            here = ahead[low]
            for high in range(low + 1, min(size, low + LONGEST_PIECE) + 1):
                chance = self.pieces.get(marked[low:high]) or (self.rare if high == low + 1 else None)
                if chance:
                    there = ahead[high]
                    for k in range(count):
                        there[k] += here[k] * chance[k]
        return [math.log(max(p, 1e-300)) for p in ahead[size]]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` without letters or languages."""
        if not any(map(str.isalpha, text or "")):  # number signs such as ½ and Ⅷ are no letters
            return UNKNOWN, 0.0
        words = _LETTERS.findall(text.lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        totals = np.zeros(len(self.languages))
        for at in range(0, len(words), CACHED_WORDS // 2):
            part = words[at:at + CACHED_WORDS // 2]
            new = set(part).difference(self.place)
            if len(self.place) + len(new) > CACHED_WORDS:
                self.place.clear()
                new = set(part)
            for word in new:
                self.scores[len(self.place)] = self._word(word)
                self.place[word] = len(self.place)
            totals += self.scores[[self.place[word] for word in part]].sum(axis=0)
        best = int(totals.argmax())
        return self.languages[best], float(1 / np.exp(totals - totals[best]).sum())


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts[lang].update(_LETTERS.findall((text.as_py() or "").lower()))
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int64())], names=["lang", "word", "n"])


def learn(documents: DataFrame, pieces: str, usable: Column | None = None) -> Identifier:
    """Fit the piece probabilities of every language in ``lang`` on a bounded sample of its documents.

    ``pieces`` is the path of a sentencepiece model whose vocabulary is used. ``usable`` tells,
    on ``doc_id``, which rows may be learned from. Rows without ``lang`` or ``text`` are left out.
    """
    docs = documents.where("lang is not null and text is not null")
    docs = docs if usable is None else docs.where(usable)
    docs = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    share = docs.groupBy("lang").agg((F.lit(SAMPLE_DOCUMENTS) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = docs.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("lang", "text")
    counts = sample.mapInArrow(_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    known = set(vocabulary(pieces))

    def fitted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        top = rows.sort_values(["n", "word"], ascending=[False, True]).head(SAMPLE_WORDS)
        chance = fit(dict(zip(top.word, top.n.astype(int))), known)
        return pd.DataFrame({"lang": key[0], "piece": list(chance), "chance": list(chance.values())})

    table = counts.groupBy("lang").applyInPandas(fitted, "lang string, piece string, chance double").toPandas()
    languages = sorted(table.lang.unique())
    return Identifier(languages, [dict(zip(rows.piece, rows.chance)) for rows in (table[table.lang == lang] for lang in languages)])


def identify(documents: DataFrame, identifier: Identifier) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score``, its posterior probability.

    Null texts and texts without letters are ``und`` with score 0. Other columns are ignored.
    """
    languages, pieces = identifier.languages, identifier.pieces
    model = documents.sparkSession.sparkContext.broadcast((languages, [{p: c[k] for p, c in pieces.items()} for k in range(len(languages))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Identifier(*model.value)
        for batch in batches:
            found = [scorer.identify(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """Languages of the documents table; a quarter of the documents is held out to measure them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents_of(spark, folder)
    model = learn(docs, pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ~held_out)
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
