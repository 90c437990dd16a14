"""Secrets in text versions, scanned once per distinct text and rule version.

A version's text is a blob named by the hash of its content. A ledger keeps what each rule
version has found in each blob, so a scan reads only blobs that the ledger doesn't list under
that rule version; findings are then joined back to every path that ever held the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genetally.llm.storage import documents_of
from genetally.session import work_dir

RULE_VERSION = "1"
#: Kind, pattern, the group whose length counts, and the least length. In the order in which kinds are listed.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 0, 40),
)
KINDS = tuple(rule[0] for rule in RULES)
BASE_KINDS = KINDS[:3]
_FINDING = "array<struct<kind:string,start:long,end:long>>"
_LONG_HEX = re.compile(r"[0-9a-f]{32}")


def spans_of(text: str) -> list[dict]:
    """Matches of every rule in code points, end exclusive, by start and then kind."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        if kind == "hex":  # a run of 32 begins where its maximal run begins, so the quick search loses none
            matches, at = [], 0
            while hit := _LONG_HEX.search(text, at):
                matches.append(whole := pattern.match(text, hit.start()))
                at = whole.end()
        else:
            matches = pattern.finditer(text)
        found += [(m.start(), order, m.end(), kind) for m in matches if m.end(group) - m.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = pa.array([spans_of(text.as_py()) for text in batch.column("text")], kind)
        yield pa.RecordBatch.from_arrays([batch.column("blob"), found], names=["blob", "spans"])


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan all texts that the ledger doesn't know yet and return every version's findings.

    ``versions`` has one row per historical version: ``path`` and ``text``. ``ledger`` is a
    folder in a store that all executors share; it is created when missing and grows by the
    new blobs. Returns ``path``, ``blob`` (SHA-256 of the text) and ``spans`` (kind, start,
    end), one row per row of ``versions``; null texts count as empty. A rule change takes a
    new ``RULE_VERSION``, which has every blob scanned again. Other columns are ignored.
    """
    spark = versions.sparkSession
    texts = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    schema = f"blob string, spans {_FINDING}, rules string"
    known = spark.createDataFrame([], schema)
    found = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found):
        known = spark.read.schema(schema).parquet(ledger)
    seen = known.where(F.col("rules") == RULE_VERSION).select("blob")
    unseen = texts.join(seen, "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text"))
    unseen.mapInArrow(_scan, f"blob string, spans {_FINDING}").withColumn("rules", F.lit(RULE_VERSION)).write.mode("append").parquet(ledger)
    findings = spark.read.schema(schema).parquet(ledger).where((F.col("rules") == RULE_VERSION) & (F.size("spans") > 0))
    findings = findings.groupBy("blob").agg(F.first("spans").alias("spans"))
    return texts.select("path", "blob").join(findings, "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast(_FINDING)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the documents table: counts per kind and all spans as text, with a fresh ledger."""
    docs = documents_of(spark, folder).select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, work_dir(spark, "ledger"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("path").alias("doc_id"), *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(written(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
