"""Byte-pair encoding of long texts by tree concatenation, and decoding.

A long text is halved until the pieces are short; the pieces are encoded by themselves and
joined pairwise. Only tokens near a cut can differ from those of the whole text, so a window
around the cut is encoded anew and grows until it agrees with both sides at its edges.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of

LEAF = 16_384   # characters that are encoded in one go
OVERLAP = 8     # tokens on either side of a cut that the first window takes
AGREE = 2       # tokens at each edge of a window that must be those of its side
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TreeEncoder:
    """Encoder and decoder of a byte-level BPE vocabulary, given as a ``tokenizers`` JSON file."""

    def __init__(self, path: str, leaf: int = LEAF):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
        self.codec = tiktoken.Encoding("tree", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special, self.leaf = list(special), leaf
        self.names = {rank: str(rank) for rank in (*ranks.values(), *special.values())}

    def _short(self, text: str) -> list[int]:
        return self.codec.encode(text, allowed_special="all")

    def encode(self, text: str) -> list[int]:
        """Token ids of the text, the same as those of the whole text encoded at once."""
        if len(text) <= self.leaf:
            return self._short(text)
        middle = len(text) // 2
        for name in self.special:  # a special token is never cut
            if (at := text.find(name, max(0, middle - len(name) + 1), middle + len(name) - 1)) >= 0:
                middle = at
        return self._join(self.encode(text[:middle]), self.encode(text[middle:]), text) if middle else self._short(text)

    def _join(self, left: list[int], right: list[int], text: str) -> list[int]:
        size = OVERLAP
        while size < max(len(left), len(right)):
            a, b = min(size, len(left)), min(size, len(right))
            try:
                window = self._short(self.codec.decode_bytes(left[len(left) - a:] + right[:b]).decode("utf-8"))
            except UnicodeDecodeError:  # an edge lies inside a letter
                size += 1
                continue
            starts = a == len(left) or window[:AGREE] == left[len(left) - a:][:AGREE]
            stops = b == len(right) or window[-AGREE:] == right[:b][-AGREE:]
            if starts and stops and len(window) >= 2 * AGREE:
                return left[:len(left) - a] + window + right[b:]
            size *= 2
        return self._short(text)

    def decode(self, ids: list[int]) -> bytes:
        """UTF-8 bytes of the text that the ids stand for."""
        return self.codec.decode_bytes(ids).decode("utf-8", "replace").encode()


@lru_cache(maxsize=1)
def encoder_at(path: str) -> TreeEncoder:
    """The worker's encoder of a vocabulary, built once."""
    return TreeEncoder(path)


def _encode(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_at(tokenizer)
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids))
                digests.append(hashlib.sha256(",".join(map(encoder.names.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _ids(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_at(tokenizer)
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                ids = pa.array([encoder.encode(text.as_py() or "")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, 1), ids], names=["doc_id", "ids"])
    return run


def encoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids``. Null texts count as empty and have no ids."""
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_ids(tokenizer), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every document and return digests of both.

    One row per row of ``documents``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas) and ``decoded_sha256`` (of the decoded text). Null texts count as
    empty. Other columns are ignored.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_encode(tokenizer), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Round trip of the documents table through the byte-level vocabulary."""
    return round_trip(documents_of(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
