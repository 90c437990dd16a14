"""Trimmer text logs: sections, metric values, the per-sample/mate QC table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from genetally.functions import names

# Metric line prefixes of a log section and the column names they become.
METRICS = (("total reads", "total_reads"), ("total bases", "total_bases"),
           ("Q20 bases", "q20_bases"), ("Q30 bases", "q30_bases"))
PHASES = ("before", "after")
_HEADER = r"^Read([12]) (before|after) filtering:\s*$"


def log_values(qc_logs: DataFrame) -> DataFrame:
    """Long metric values of '.txt' logs: sample, mate, phase, metric, raw text value.

    Each line is assigned to the section opened by the last header line before it
    (by line_no): a window per log file carries the header down. The first value of
    a metric within a section wins.
    """
    logs = qc_logs.where(F.col("log_path").endswith(".txt")).select("log_path", "line_no", "line")
    header = F.col("line").rlike(_HEADER)
    w = (Window.partitionBy("log_path").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = logs.withColumn(
        "section", F.last(F.when(header, F.regexp_extract("line", _HEADER, 0)), ignorenulls=True).over(w))
    metric = F.lit(None).cast("string")
    for prefix, name in reversed(METRICS):
        metric = F.when(F.col("line").startswith(prefix), F.lit(name)).otherwise(metric)
    values = (tagged.where(F.col("section").isNotNull())
              .select(names.log_sample(F.col("log_path")).alias("sample"), "line_no",
                      F.regexp_extract("section", _HEADER, 1).cast("int").alias("mate"),
                      F.regexp_extract("section", _HEADER, 2).alias("phase"),
                      metric.alias("metric"),
                      F.regexp_replace(F.expr("substr(line, instr(line, ':') + 1)"), r"^\s+|\s+$", "").alias("raw"),
                      F.instr("line", ":").alias("colon"))
              .where(F.col("metric").isNotNull() & (F.col("colon") > 0)).drop("colon"))
    return (values.groupBy("sample", "mate", "phase", "metric")
            .agg(F.min_by("raw", "line_no").alias("raw")))


def qc_table(qc_logs: DataFrame) -> DataFrame:
    """One row per sample and mate with before/after reads, bases, Q20 and Q30 as text."""
    vals = log_values(qc_logs).withColumn("key", F.concat_ws("_", "phase", "metric"))
    keys = [f"{p}_{m}" for p in PHASES for _, m in METRICS]
    wide = vals.groupBy("sample", "mate").pivot("key", keys).agg(F.first("raw"))
    headers = qc_logs.where(F.col("log_path").endswith(".txt") & F.col("line").rlike(_HEADER))
    sections = headers.select(names.log_sample(F.col("log_path")).alias("sample"),
                              F.regexp_extract("line", _HEADER, 1).cast("int").alias("mate")).distinct()
    wide = sections.join(wide, ["sample", "mate"], "left")  # a section without values keeps its row
    return wide.select(F.concat_ws("_", "sample", F.col("mate").cast("string")).alias("sample_name"),
                       *[F.col(k).alias(k) for k in keys])


def qc_values(qc_logs: DataFrame) -> DataFrame:
    """Typed metric values: leading integer count and the percentage in '(p%)'."""
    vals = log_values(qc_logs)
    count = F.when(F.col("raw").rlike("^[0-9]"), F.regexp_extract("raw", "^([0-9]+)", 1).try_cast("bigint"))
    pct_text = F.regexp_extract("raw", r"\(([^()]*)%\)", 1)
    pct = F.when(F.col("raw").rlike(r"\([^()]*%\)"), pct_text.try_cast("double"))
    pct = F.when(F.abs(pct) < F.lit(float("inf")), pct)
    return vals.select(F.concat_ws("_", "sample", F.col("mate").cast("string")).alias("sample_name"),
                       "phase", "metric", "raw", count.alias("count"), pct.alias("pct"))
