"""How the wording of sources of one language differs, from exact term counts.

Blocks of text are reduced to the counts of their terms, by language and source, where they
are read. Only these counts are shuffled, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of, stored
from genetally.llm.words import slices, spaced
from genetally.session import ship_package

NOT_LETTER = np.zeros(256, dtype=bool)  # bytes that part terms, once A-Z are lower-cased
NOT_LETTER[0x00:0x61] = NOT_LETTER[0x7B:0x80] = True
LEAST_DOCUMENTS = 30   # of a language that must hold a term
PRIOR = 5              # added to every count
SCALE = 1_000_000_000  # shares are whole billionths
TOP_TERMS = 50
_BLOCK_BYTES = 24 << 20  # the larger, the fewer counts of the same chunk
_ROWS_AT_ONCE = 100_000
_BLOCK_TERMS = 2000    # compared by one call, for all sources of a language


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches to blocks of about ``_BLOCK_BYTES`` of text."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", _BLOCK_BYTES):
            held.append(part)
            size += part.column("text").nbytes
            if size >= _BLOCK_BYTES:
                block, held, size = pa.concat_batches(held), [], 0
                yield block
    if held:
        yield pa.concat_batches(held)


def _terms(texts: pa.Array) -> pa.Array:
    """The terms of every text, with empty ones at edges."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    letters = pa.py_buffer(spaced(data.to_pybytes() if data else b"", NOT_LETTER))
    return pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), offsets, letters, offset=texts.offset))


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a block of text: each term with its documents, and its occurrences by source."""
    for block in _blocks(batches):
        pieces = _terms(block.column("text"))
        langs, sources, terms = (column.dictionary_encode() for column in (block.column("lang"), block.column("source"), pieces.flatten()))
        dictionary, known, places = terms.dictionary, max(1, len(terms.dictionary)), len(sources.dictionary)
        lang, source = (np.asarray(codes.indices, dtype=np.int64) for codes in (langs, sources))
        # One entry for each document and term, in the order of language, term and source.
        pairs = np.repeat(np.arange(block.num_rows) * known, np.diff(np.asarray(pieces.offsets)))
        pairs += np.asarray(terms.indices)
        del pieces, terms  # the largest arrays, no longer needed
        empty = pc.index(dictionary, pa.scalar("", dictionary.type)).as_py()
        pairs, times = np.unique(pairs[pairs % known != empty], return_counts=True)
        if not len(pairs):
            continue
        row, term = pairs // known, pairs % known
        key = (lang[row] * known + term) * places + source[row]
        order = np.argsort(key, kind="stable")
        key, times = key[order], times[order]
        by_source = np.flatnonzero(np.diff(key, prepend=-1))
        first = np.flatnonzero(np.diff(key // places, prepend=-1))
        lists = lambda bounds, values: pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)
        per_source = np.append(np.searchsorted(by_source, first), len(by_source))
        found = pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(key[first] // places // known)), dictionary.take(pa.array(key[first] // places % known)).cast(pa.string()),
             pa.array(np.diff(first, append=len(key))), lists(per_source, sources.dictionary.take(pa.array(key[by_source] % places))),
             lists(per_source, pa.array(np.add.reduceat(times, by_source)))],
            names=["lang", "term", "documents", "sources", "occurrences"])
        yield from (found.slice(at, _ROWS_AT_ONCE) for at in range(0, found.num_rows, _ROWS_AT_ONCE))


def term_counts(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences of terms per language and source: ``lang``, ``source``, ``term``, ``n``.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased. A language keeps
    the terms that ``least_documents`` of its documents hold; every row is a document, repeated
    ones too. Null texts, languages and sources count as empty. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    docs = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = docs.mapInArrow(_block_counts, "lang string, term string, documents long, sources array<string>, occurrences array<long>")
    # A document lies in one block, so the blocks' numbers of documents add up. All that follows needs the rows of a term together, once.
    return (counts.withColumn("documents", F.sum("documents").over(W.partitionBy("lang", "term"))).where(F.col("documents") >= least_documents)
            .select("lang", "term", F.inline(F.arrays_zip("sources", "occurrences")).alias("source", "n"))
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))


def _distances(shares: pd.DataFrame) -> pd.DataFrame:
    """Sum of absolute differences over one block of terms for all pairs of sources of a language.

    Rows without a term give the share of each source's missing terms.
    """
    missing, found = shares[shares.term.isna()], shares[shares.term.notna()]
    sources = pd.Index(missing.source)
    terms, term = np.unique(found.term.to_numpy(dtype=object), return_inverse=True)
    table = np.repeat(missing.p.to_numpy(dtype=np.int64)[:, None], len(terms), axis=1)
    table[sources.get_indexer(found.source), term] = found.p
    return pd.concat([pd.DataFrame({"lang": shares.lang.iloc[0], "source": source, "item": sources, "value": np.abs(table - own).sum(axis=1)})
                      for source, own in zip(sources, table)])


def compare_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    A term's share in a group is 1 + floor(10^9 * (count + 5) / (all counts + 5 * terms)), in
    whole numbers; all kept terms of the language (see ``term_counts``) have one in each of its
    sources and in the language as a whole. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: in part ``pair`` the summed share differences to each other source
    of the language, in part ``term`` the ``top_terms`` terms whose share exceeds the language's
    by the most. Equal values are ranked by item. Sources without terms are compared too; where
    a language keeps no terms all distances are 0.
    """
    counts = stored(term_counts(documents, least_documents), "term_counts")
    sources = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("all_lang"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    sizes = stored(sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["all", "terms", "all_lang"]), "sizes")

    def share(count, total):  # decimals: a billion times a large corpus's count is more than a long holds
        part = (count + PRIOR).cast("decimal(19,0)") * SCALE
        return F.lit(1) + F.call_function("div", part, F.greatest(total + PRIOR * F.col("terms"), F.lit(1)).cast("decimal(19,0)"))

    shares = stored(counts.join(sizes, ["lang", "source"]).join(whole, ["lang", "term"])
                    .select("lang", "source", "term", share(F.col("n"), F.col("all")).alias("p"), share(F.col("n_lang"), F.col("all_lang")).alias("q")), "shares")
    best = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))
    blocks = 1 + (sizes.agg(F.max("terms")).first()[0] or 0) // _BLOCK_TERMS
    missing = sizes.select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "source", F.lit(None).cast("string").alias("term"),
                           share(F.lit(0), F.col("all")).alias("p"))
    pairs = (shares.select("lang", F.pmod(F.hash("term"), F.lit(blocks)).alias("block"), "source", "term", "p").unionByName(missing)
             .groupBy("lang", "block").applyInPandas(_distances, "lang string, source string, item string, value long")
             .where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best)))
    return pairs.unionByName(marking)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of the documents table."""
    return compare_sources(documents_of(spark, folder))
