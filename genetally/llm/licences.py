"""Licences that texts name, by identifier tags and notice phrases.

One Aho-Corasick automaton searches a text's words for all notice phrases and for identifier
tags. The expression behind a tag, such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)
AND BSD-3-Clause``, is evaluated by a shunting-yard parser: of licences joined by OR the mildest
binds, of those joined by AND the strictest, and an exception softens its licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of
from genetally.llm.words import slices, spaced
from genetally.session import ship_package

#: Notices whose places are counted for the documents table.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices that are looked for by default.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
TAG = "spdx license identifier"
#: How far a licence restricts reuse, from 0 (not at all) to 1. Other licences count as UNKNOWN.
STRICTNESS = {"cc0": 0.0, "unlicense": 0.0, "isc": 0.1, "mit": 0.1, "bsd": 0.1, "apache": 0.2, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4,
              "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "agpl": 1.0}
UNKNOWN = 0.5
EXCEPTION = 0.5  # share of a licence's strictness that an exception leaves

_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
_VERSION = re.compile(r"-v?\d.*$|\+$")
_BINDS = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """A licence identifier without its version: ``GPL-2.0-only`` is ``gpl``."""
    return _VERSION.sub("", identifier.lower()) or identifier.lower()


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels in a licence expression and the strictness that binds who reuses the work.

    Reading ends where the text can't continue the expression, so prose may follow. An
    operator without a right side is dropped and an open bracket closes at the end. Without
    any licence there are no labels and the strictness is 0.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min, "and": max, "with": lambda licence, _: licence * EXCEPTION}[operator](left, right))

    at, operand_next = 0, True
    while found := _TOKEN.match(expression, at):
        token, at = found.group(1), found.end()
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
                continue
            if token == ")" or word in _BINDS:
                break
            if not (waiting and waiting[-1] == "with"):
                labels.add(label_of(token))
            values.append(STRICTNESS.get(label_of(token), UNKNOWN))
            operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            break
    while operand_next and waiting:  # what still waits for its right side
        if waiting.pop() != "(":
            break
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return labels, values[0] if values else 0.0


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes, notices: Mapping[str, str]) -> tuple[int, list[dict], list[str]]:
    """Number of words, the places of notices (``label``, ``word``), and the tagged expressions of one text."""
    flat = spaced(text)
    words = flat.split()
    # One character a byte, so that no text needs decoding; phrases are plain ASCII.
    joined = f" {b' '.join(words).decode('latin-1')} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in _automaton((TAG, *notices)).iter(joined)]
    if not hits:
        return len(words), [], []
    gaps = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), dtype=np.uint8) == 32)
    at = np.searchsorted(gaps, [start for start, _ in hits]).tolist()
    places = [{"label": notices[phrase], "word": word} for word, (_, phrase) in zip(at, hits) if phrase in notices]
    expressions = []
    if len(places) < len(hits):
        letters = np.frombuffer(b" " + flat + b" ", dtype=np.uint8) != 32
        ends = np.flatnonzero(letters[:-1] & ~letters[1:])  # where each word of the text ends
        for word in (word for word, (_, phrase) in zip(at, hits) if phrase == TAG):
            begin = int(ends[word + 2])
            line = text[begin:].split(b"\n", 1)[0] if text[begin:begin + 1] == b":" else b""
            expressions.append(line[1:].decode("utf-8", "replace").strip())
    return len(words), places, [e for e in expressions if e]


def find_licences(documents: DataFrame, notices: Mapping[str, str] | None = None) -> DataFrame:
    """Notices, tagged expressions, labels and strictness of each document.

    ``notices`` maps phrases of lower-case words to labels. Returns ``doc_id``, ``n_words``,
    ``places`` (label and first word of every notice), ``expressions`` (as written behind
    identifier tags), ``labels`` (distinct, sorted) and ``strictness`` (the highest of all
    notices and expressions, 0 without any), one row per row of ``documents``. Null and empty
    texts have no words and no labels. Other columns are ignored.
    """
    notices = {**NOTICES, **MORE_NOTICES} if notices is None else dict(notices)
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [scan(text or b"", notices) for text in part.column("text").cast(pa.binary()).to_pylist()]
                labels, strictness = [], []
                for _, places, expressions in rows:
                    values = [evaluate(e) for e in expressions]
                    named = {p["label"] for p in places}
                    strictness.append(max([STRICTNESS.get(label, UNKNOWN) for label in named] + [value for _, value in values], default=0.0))
                    labels.append(sorted(named.union(*(found for found, _ in values))))
                n_words, places, expressions = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(places, place), pa.array(expressions, pa.list_(pa.string())),
                     pa.array(labels, pa.list_(pa.string())), pa.array(strictness, pa.float64())],
                    names=["doc_id", "n_words", "places", "expressions", "labels", "strictness"])

    ship_package(documents.sparkSession)
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words long, places array<struct<label:string,word:long>>, expressions array<string>, "
                                "labels array<string>, strictness double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of the documents table, with the places of the four most common notices."""
    found = find_licences(documents_of(spark, folder))
    base = F.filter("places", lambda p: p["label"].isin(*NOTICES.values()))
    words = F.transform(base, lambda p: p["word"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda p: p["label"]))), ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), F.col("strictness").alias("score"))
