"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

The patterns are all windows of consecutive words of the benchmark items. A shift table over
pairs of words tells how far a search may jump, buckets keyed by a hash of the pattern select
the candidates where it may not, and a word-by-word comparison confirms each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of
from genetally.llm.words import NOT_ALPHANUMERIC, mix, slices, word_hashes

WINDOW = 10              # words of a pattern; shorter items are one pattern
BLOCK_WORDS = 1 << 20    # benchmark words searched at once; larger benchmarks take several passes over a batch
_SLOTS = 18              # bits of a shift table's index
_LANE = 64               # search positions that one pointer covers
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Patterns:
    """Patterns of one length: distinct windows, the items each belongs to, and the search tables."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.length, self.block = length, min(2, length)
        table = words[starts[:, None] + np.arange(length)]
        table, which = np.unique(table, axis=0, return_inverse=True)
        keys = self._keys(table, np.zeros(len(table), dtype=np.int64), flat=False)
        order = np.argsort(keys, kind="stable")
        self.table, self.keys = table[order], keys[order]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[which.ravel()], items], axis=1), axis=0)
        self.items, self.bounds = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(order) + 1))
        self.shift = np.full(1 << _SLOTS, length - self.block + 1, dtype=np.int64)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slots(table[:, end], table[:, end - 1]), length - 1 - end)

    def _slots(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        pair = last * _FACTOR + (before if self.block == 2 else np.uint64(0))
        return (mix(pair) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def _keys(self, words: np.ndarray, starts: np.ndarray, flat: bool = True) -> np.ndarray:
        key = np.zeros(len(starts), dtype=np.uint64)
        for step in range(self.length):
            key = key * _FACTOR + (words[starts + step] if flat else words[:, step])
        return mix(key)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all occurrences inside one text, and the pattern of each."""
        at = np.arange(self.length - 1, len(words), _LANE)
        stop = np.minimum(at + _LANE, len(words))
        ends = []
        while len(at):
            jump = self.shift[self._slots(words[at], words[at - 1])]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        starts = np.concatenate([np.zeros(0, dtype=np.int64), *ends]) - self.length + 1
        inside = np.searchsorted(bounds, starts, side="right") == np.searchsorted(bounds, starts + self.length - 1, side="right")
        starts = starts[inside]
        keys = self._keys(words, starts)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        found = [(np.zeros(0, dtype=np.int64),) * 2]
        while (open_ := low < high).any():  # more than one pass only when two patterns share a hash
            starts, low, high = starts[open_], low[open_], high[open_]
            same = (self.table[low] == words[starts[:, None] + np.arange(self.length)]).all(axis=1)
            found.append((starts[same], low[same]))
            low = low + 1
        return tuple(np.concatenate(x) for x in zip(*found))


def patterns_of(texts: pa.Array, window: int) -> list[Patterns]:
    """Search tables for the items' windows, one per pattern length that occurs."""
    words, bounds = word_hashes(texts, NOT_ALPHANUMERIC)
    counts = np.diff(bounds)
    found = []
    for length in np.unique(np.minimum(counts[counts > 0], window)):
        rows = np.flatnonzero(counts == length if length < window else counts >= window)
        repeat = counts[rows] - length + 1
        items = np.repeat(rows, repeat)
        starts = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat(bounds[rows], repeat)
        found.append(Patterns(words, starts, items, int(length)))
    return found


def _blocks(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """The benchmark in blocks of bounded size, each shipped to the executors by itself."""
    blocks, ids, texts, size = [], [], [], 0
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text) // 2 + 1  # at least as many as there are words
        if size >= BLOCK_WORDS:
            blocks.append(context.broadcast((ids, texts)))
            ids, texts, size = [], [], 0
    return [*blocks, context.broadcast((ids, texts))] if ids else blocks


def _search(blocks: list[Broadcast], window: int, keep_clean: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compiled(block):
            ids, texts = block.value
            return np.array(ids, dtype=object), patterns_of(pa.array(texts, pa.string()), window)

        only = compiled(blocks[0]) if len(blocks) == 1 else None
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = word_hashes(part.column("text"), NOT_ALPHANUMERIC)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                items: dict[int, set[str]] = {}
                for block in blocks:
                    ids, tables = only or compiled(block)
                    for patterns in tables:
                        starts, which = patterns.find(words, bounds)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + patterns.length, -1)
                        rows = np.searchsorted(bounds, starts, side="right") - 1
                        for row, pattern in set(zip(rows.tolist(), which.tolist())):
                            items.setdefault(row, set()).update(ids[patterns.items[patterns.bounds[pattern]:patterns.bounds[pattern + 1]]])
                if keep_clean:
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[list(items)] = False
                    yield part.filter(pa.array(clean))
                    continue
                hits = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[bounds]
                named = [sorted(items.get(row, ())) for row in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(hits)), pa.array(named, pa.list_(pa.string()))],
                    names=["doc_id", "n_words", "n_hit", "items"])
    return run


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window of
    ``window`` words) and ``items`` (item_ids with an occurring window, sorted as strings),
    one row per row of ``documents``. Words are lower-cased (A-Z) runs of letters and digits.
    Null and empty texts have no words and no hits; benchmark rows without id or text are
    left out; repeated item_ids count once. Other columns are ignored.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_search(_blocks(benchmark, window), window, False), f"doc_id {kind}, n_words long, n_hit long, items array<string>")


def without_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with all their columns."""
    return documents.mapInArrow(_search(_blocks(benchmark, window), window, True), documents.schema)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the documents table by the benchmark table, with a digest of the item list."""
    found = contamination(documents_of(spark, folder), documents_of(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
