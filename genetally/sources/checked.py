"""Raw text files read in one pass into typed rows and malformed lines.

A malformed line must neither stop a run over many files nor vanish, as a lost exon or read
changes counts. Each reader here parses a file type once, writes typed rows and malformed lines
apart, and returns both parts read back: later steps work on typed columns only, and the
malformed lines can be looked at, mended and delivered again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from genetally.sources import files

_CIGAR = r"^(\*|([0-9]+[MIDNSHPX=])+)$"


@dataclass
class Checked:
    """``rows`` in the schema of the table they stand for and their number; ``malformed``: file_path and line."""
    rows: DataFrame
    malformed: DataFrame
    n_rows: int


def _set_apart(parsed: DataFrame, columns: list[str], out: str) -> Checked:
    """Write ``parsed`` (columns, file_path, line, malformed) once and return its two parts.

    One folder holds both, as a folder for each would have every task sort its lines. The rows are
    counted while they are written, so that nobody needs to read them for their number.
    """
    line = F.when(F.col("malformed"), F.col("line")).alias("line")
    apart = parsed.select(*columns, F.col("file_path").alias("_file"), line, "malformed")
    written = Observation()
    apart.observe(written, F.count_if(~F.col("malformed")).alias("n_rows")).write.parquet(out)
    back = parsed.sparkSession.read.schema(apart.schema).parquet(out)
    return Checked(back.where(~F.col("malformed")).select(*columns),
                   back.where("malformed").select(F.col("_file").alias("file_path"), "line"), written.get["n_rows"])


def _file_path() -> Column:
    """Path of the file a row is read from, as it was given."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _lines(spark: SparkSession, path: str | list[str], comment: str, glob: str | None = None) -> DataFrame:
    """Lines that are neither empty nor comments, with their file. Large files are split across tasks."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path).select(_file_path().alias("file_path"), F.col("value").alias("line"))
    return lines.where((F.length("line") > 0) & ~F.startswith("line", F.lit(comment)))


def read_gtf(spark: SparkSession, path: str | list[str], out: str, glob: str | None = None) -> Checked:
    """GTF records as ``gene_features``.

    A line is malformed unless it has nine fields, whole numbers as positions with the start
    not beyond the end, and a strand of '+', '-' or '.'.
    """
    fields = F.split("line", "\t", -1)
    names = files.GTF_SCHEMA.fieldNames()
    typed = [F.get(fields, i).try_cast(field.dataType).alias(field.name) for i, field in enumerate(files.GTF_SCHEMA)]
    parsed = _lines(spark, path, "#", glob).select("file_path", "line", *typed, F.size(fields).alias("_fields"))
    fine = (F.col("_fields") == len(names)) & (F.col("start") <= F.col("end")) & F.col("strand").isin("+", "-", ".")
    return _set_apart(parsed.withColumn("malformed", ~F.coalesce(fine, F.lit(False))), names, out)


def read_sam(spark: SparkSession, path: str | list[str], out: str) -> Checked:
    """SAM text records as ``alignments``; header lines ('@') are skipped.

    ``x.sam`` counts as the text form of ``x.bam``, and ``bam_path`` names the latter. A line is
    malformed unless it has the eleven mandatory fields, whole numbers as flag, position
    and mapping quality, and a valid CIGAR. ``nh`` is null without an NH:i tag.
    """
    fields = F.split("line", "\t", -1)
    column = lambda i, kind: F.get(fields, i).try_cast(kind)
    nh = F.regexp_extract("line", r"\tNH:i:([0-9]+)(\t|$)", 1)
    parsed = _lines(spark, path, "@").select(
        "file_path", "line", F.regexp_replace("file_path", r"\.sam$", ".bam").alias("bam_path"), column(0, "string").alias("qname"),
        column(1, "int").alias("flag"), column(2, "string").alias("rname"), column(3, "bigint").alias("pos"),
        column(4, "int").alias("mapq"), column(5, "string").alias("cigar"), nh.try_cast("int").alias("nh"), F.size(fields).alias("_fields"))
    fine = (F.col("_fields") >= 11) & (F.col("flag") >= 0) & (F.col("pos") >= 0) & (F.col("mapq") >= 0) & F.col("cigar").rlike(_CIGAR)
    return _set_apart(parsed.withColumn("malformed", ~F.coalesce(fine, F.lit(False))),
                      ["bam_path", "qname", "flag", "rname", "pos", "mapq", "cigar", "nh"], out)


def read_fastq(spark: SparkSession, listing: DataFrame, out: str) -> Checked:
    """FASTQ records of the files in ``listing.path`` as ``fastq_records``.

    A line where a record should begin, but doesn't, is malformed; reading goes on with the next
    line, so one bad line costs no other record.
    """
    parsed = files.fastq_lines(spark, listing).withColumn("malformed", F.col("line").isNotNull())
    return _set_apart(parsed, files.FASTQ_SCHEMA.fieldNames(), out)
