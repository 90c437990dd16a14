"""Word and shingle hashes of whole Arrow text columns, computed in numpy.

Texts are cut into words bytewise over UTF-8: A-Z is lower-cased and every byte that is
not a separator belongs to a word. All work is vectorised over the texts of a slice, and
slices hold a bounded number of bytes, so memory follows the longest text and not the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Separators as 256 flags: white space only, and everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[0x00:0x30] = NOT_ALPHANUMERIC[0x3A:0x61] = NOT_ALPHANUMERIC[0x7B:0x80] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each (one row at least)."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0)), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word and, per text, where its words begin.

    The second array has one more entry than there are texts. Null texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=size, offset=int(offsets[0]))
    offsets = offsets - offsets[0]
    inside = ~separator[_LOWER[data]]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]  # words never cross from one text to the next
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at, block = 0, 1 << 18
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + block, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = _powers(1 << max(18, (high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((_LOWER[data[low:high]].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=sums[1:])
        begin, end = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[end] - sums[begin]) * down[begin]
        at = to
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words per text, sorted, and where each set begins.

    A text with words, but fewer than ``size``, has its whole word sequence as one shingle.
    """
    words, bounds = word_hashes(texts, separator)
    counts = np.diff(bounds)
    found = np.zeros(len(words), dtype=np.uint64)
    for step in range(size):
        found[:len(words) - step] += words[step:] * np.uint64((2 * step + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
    keep = np.ones(len(words), dtype=bool)
    for step in range(1, size):
        tails = bounds[1:][counts >= size] - step
        keep[tails] = False
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        low, high = bounds[row], bounds[row + 1]
        keep[low + 1:high] = False
        found[low] = np.bitwise_xor.reduce(mix(words[low:high] + np.arange(1, high - low + 1, dtype=np.uint64)))
    kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
    found = mix(found[keep])
    new = np.ones(len(found), dtype=bool)
    for low, high in zip(kept[:-1], kept[1:]):
        found[low:high].sort()
    new[1:] = found[1:] != found[:-1]
    new[kept[:-1][np.diff(kept) > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[kept]


def spaced(text: bytes, separator: np.ndarray = NOT_ALPHANUMERIC) -> bytes:
    """The text with A-Z lower-cased and a space for every separating byte; offsets stay as they are."""
    return text.translate(_spacing(separator.tobytes()))


@lru_cache
def _spacing(separator: bytes) -> bytes:
    return np.where(np.frombuffer(separator, dtype=bool)[_LOWER], np.uint8(32), _LOWER).tobytes()
