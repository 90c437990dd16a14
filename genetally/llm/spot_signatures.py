"""Document fingerprints from spot signatures.

A signature starts at a common word, the anchor, and is the chain of the next content words.
Running text has many anchors, while navigation and lists have few, so the signatures follow
the prose. Every text also has its word pairs of the lowest hashes, so that texts with few
anchors have enough signatures, of the same kind as all others. Fingerprints are sets of hashed signatures and compared by Jaccard similarity; sets
whose sizes are too far apart can't be alike and are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of, stored

#: Common words of English, German, French and Spanish.
ANCHORS = ("a", "and", "in", "is", "of", "that", "the", "to", "das", "den", "der", "die", "ist", "und", "zu",
           "des", "et", "la", "le", "les", "un", "une", "de", "el", "en", "los", "que", "y")
PAIRS = 16              # word pairs, those of the lowest hashes, that every text has besides its chains
_ANCHOR = rf" (?:{'|'.join(ANCHORS)})(?= )"
_CHAIN = "#(?=[# ]*([^# ]+[# ]+[^# ]+))"


def signatures(text: Column) -> Column:
    """Distinct hashed signatures of a text, sorted.

    They are those of all anchored chains and of the ``PAIRS`` word pairs with the lowest hashes.
    The last word counts as a pair; a text without words has itself.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    chains = F.regexp_extract_all(F.regexp_replace(words, _ANCHOR, "#"), F.lit(_CHAIN), F.lit(1))
    pairs = F.regexp_extract_all(F.regexp_replace(F.lower(text), r"\s+", " "), F.lit(r"(?<!\S)(?=(\S+(?: \S+)?))"), F.lit(1))
    hashes = lambda values: F.transform(values, lambda x: F.xxhash64(x))
    lowest = F.slice(F.sort_array(F.array_distinct(hashes(pairs))), 1, PAIRS)
    # The one-element array has the signatures computed once and not again in each branch.
    found = F.transform(F.array(F.array_union(hashes(chains), lowest)), lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.xxhash64(text))))[0]
    return F.sort_array(found)


def fingerprint(values: Column) -> Column:
    """The signatures as text, 16 hexadecimal digits each."""
    return F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def with_next(documents: DataFrame) -> DataFrame:
    """Each row with its signatures, and text and signatures of the next one in descending doc_id order; the last is followed by the first.

    Rows are dealt into as many buckets of neighbouring ids as a bucket has rows and put in order there; only the first row
    of every bucket is handed on to the bucket before it.
    """
    docs = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("own", signatures(F.col("text")))
    low, high, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    buckets = max(1, int((rows or 0) ** 0.5))
    width = ((high or 0) - (low or 0)) // buckets + 1
    placed = docs.withColumn("bucket", F.floor((F.lit(high or 0) - F.coalesce("doc_id", F.lit(low or 0))) / width))
    order = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("doc_id"), "text")
    inside = placed.select("*", F.lead("text").over(order).alias("after"), F.lead("own").over(order).alias("after_own"))
    heads = placed.groupBy("bucket").agg(F.min(F.struct(-F.coalesce("doc_id", F.lit(low or 0)), "text")).alias("x")).select("bucket", F.col("x.text").alias("head"))
    line = Window.orderBy("bucket")
    first = F.first("bucket").over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    follows = stored(heads.select("bucket", F.coalesce(F.lag("bucket").over(line), F.lit(-1)).alias("before"), first.alias("first"), "head"), "bucket_heads")
    last = follows.agg(F.max("bucket")).first()[0]
    follows = follows.select(F.when(F.col("before") < 0, F.lit(last)).otherwise(F.col("before")).alias("bucket"), "head")
    return inside.join(follows, "bucket").select("doc_id", "text", "own", F.coalesce("after", "head").alias("next"),
                                                 F.coalesce("after_own", signatures(F.col("head"))).alias("next_own"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and measure how alike they and the next text are.

    The edited copy has its second half replaced by the beginning of the next text in descending
    doc_id order. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts count as empty. Equal
    texts have equal fingerprints. Other columns are ignored.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half))
    texts = with_next(documents).select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                                        "own", signatures(edited).alias("changed"), F.col("next_own").alias("other"))
    return texts.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("other")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table and of edited copies."""
    return compare_edited(documents_of(spark, folder))
