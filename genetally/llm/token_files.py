"""Token ids as Arrow stream files of equal-length sequences.

Documents are laid end to end in the order of their ids and cut into sequences of one length.
A file holds record batches whose columns are fixed-size lists, so the ids and the mask of
sequence i are found by arithmetic and read from the memory-mapped file without a copy.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from genetally.llm.storage import documents_of, stored
from genetally.session import work_dir

SEQUENCE = 1024          # ids of a sequence
BATCH = 256              # sequences of a record batch
END_ID = 2               # appended to every document
CACHED_WORDS = 400_000   # encoded words that a worker remembers, and as many parts of words
_FILES = "path string, first long, n_tokens long"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoded(dict):
    """Remembers the ids of every string that it was asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = self.encode(text)
        return ids


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, so that each word is encoded by itself, once.

    Words of Latin letters and plain punctuation go straight to the tokenizer's model, in runs of
    either that many words share; all others take its whole pipeline. Texts come back as little-endian 32-bit ids.
    """

    _PLAIN = re.compile(r"[a-zß-öø-ÿ]+|[!#$%&()*+,./:;<=>?@\\^_`{|}~\[\]\"-]+")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [chr(c) for c in (*range(0x21, 0x7F), *range(0xDF, 0x100)) if c != 0xF7]
        self.letters = str.maketrans({c: "".join(piece for piece, _ in split(c)) for c in letters})
        special = [re.escape(str(t.content)) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.known, self.parts = _Encoded(self._encode), _Encoded(self._encode_part)

    def _encode(self, word: str) -> bytes:
        if not self.special.search(word):
            lower = word.lower()
            if word.isascii() and word.isalpha():
                return self.parts[lower]
            parts = self._PLAIN.findall(lower)
            if "".join(parts) == lower:
                return b"".join([self.parts[part] for part in parts])
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _encode_part(self, part: str) -> bytes:
        return _packed([t.id for t in self.model.tokenize(part.translate(self.letters))])

    def encode(self, text: str) -> bytes:
        for known in (self.known, self.parts):
            if len(known) > CACHED_WORDS:
                known.clear()
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> WordTokenizer:
    """The worker's tokenizer of a file, loaded once."""
    return WordTokenizer(path)


def _schema(kind: pa.DataType, length: int) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("ends", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64()))])


def _sequences(tokens: np.ndarray, filled: int, ends: np.ndarray, ids: list, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of whole sequences; ``ends`` are the positions of the documents' last tokens in it."""
    length = schema.field("tokens").type.list_size
    rows = len(tokens) // length
    cuts = pa.array(np.searchsorted(ends, np.arange(rows + 1) * length), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.FixedSizeListArray.from_arrays(pa.array(tokens), length), pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(tokens)) < filled), length),
        pa.ListArray.from_arrays(cuts, pa.array(ends % length, pa.int32())), pa.ListArray.from_arrays(cuts, pa.array(ids, pa.int64()))], schema=schema)


def _write(folder: str, tokenizer: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_at(tokenizer)
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        schema, store, root = _schema(pa.from_numpy_dtype(kind), length), *fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, end = f"{root}/{uuid4().hex}.arrow", np.array([END_ID], dtype=kind)
        held, size, ends, ids, first, total = [], 0, [], [], None, 0  # what isn't written yet
        sink = None
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if sink is None:
                    stream = store.open_output_stream(name)
                    sink, first = pa.ipc.new_stream(stream, schema), doc_id
                held += [np.frombuffer(encoder.encode(text.as_py()), dtype="<u4").astype(kind), end]
                size += len(held[-2]) + 1
                total += len(held[-2]) + 1
                ends.append(size - 1)
                ids.append(doc_id)
                while size >= BATCH * length:
                    tokens, at = np.concatenate(held), np.array(ends)
                    full, done = tokens[:BATCH * length], int(np.searchsorted(at, BATCH * length))
                    sink.write_batch(_sequences(full, len(full), at[:done], ids[:done], schema))
                    held, size, ends, ids = [tokens[len(full):]], size - len(full), (at[done:] - len(full)).tolist(), ids[done:]
        if sink:
            if size:
                tokens = np.concatenate([*held, np.zeros(-size % length, dtype=kind)])
                sink.write_batch(_sequences(tokens, size, np.array(ends, dtype=np.int64), ids, schema))
            sink.close()
            stream.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([first], pa.int64()), pa.array([total])], names=["path", "first", "n_tokens"])
    return run


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE) -> DataFrame:
    """Encode all documents and write them in ascending doc_id order; one file per range of ids.

    Every text gets ``END_ID`` behind it; null texts count as empty. The last sequence of a
    file is padded, and its mask is false there. Returns the list of files in order: ``path``,
    ``n_tokens`` and ``start``, the number of ids in all files before. Only files of tasks that
    ended well are listed, so repeated attempts leave no doubles. An empty table has no files.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    placed = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(placed.mapInArrow(_write(folder, tokenizer, length), _FILES), "token_files")
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return stored(files.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")), "token_index")


def open_sequences(folder: str, path: str) -> Iterator[pa.RecordBatch]:
    """The record batches of a token file, memory-mapped where the store is a local or shared folder."""
    store, _ = fs.FileSystem.from_uri(folder)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    with source, pa.ipc.open_stream(source) as reader:
        yield from reader


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                crc, size = 0, 0  # of the document that goes on in the next batch
                for part in open_sequences(folder, path):
                    length = part.schema.field("tokens").type.list_size
                    tokens = np.asarray(part.column("tokens").flatten())[np.asarray(part.column("mask").flatten())].astype("<u4")
                    rows = np.repeat(np.arange(part.num_rows), np.asarray(part.column("ends").value_lengths()))
                    stops = rows * length + np.asarray(part.column("ends").flatten()) + 1
                    found, at = [], 0
                    for stop in stops.tolist():
                        found.append((start, size + stop - at, zlib.crc32(tokens[at:stop], crc)))
                        start, crc, size, at = start + found[-1][1], 0, 0, stop
                    crc, size = zlib.crc32(tokens[at:], crc), size + len(tokens) - at
                    columns = [pa.array([x[k] for x in found], pa.int64()) for k in range(3)]
                    yield pa.RecordBatch.from_arrays([part.column("doc_ids").flatten(), *columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` among all ids, ``n_tokens`` and ``ids_crc32``."""
    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as token files in the shared folder and read every document back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = work_dir(spark, "tokens")
    return read_token_files(write_token_files(documents_of(spark, folder), tokenizer, files), files)
