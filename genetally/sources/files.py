"""Readers for the workflow's raw text files, giving the same tables the jobs take.

Each reader returns a DataFrame with the schema of one input table, so every job
runs unchanged on raw files:

* GTF annotation and per-sample transcript GTFs -> ``gene_features`` / ``transcript_quant``
* SAM text alignments -> ``alignments``
* FASTQ (plain or gzip) -> ``fastq_records``; a folder listing -> ``fastq_files``
* trimmer logs, gene-set (GMT) files, comparison sheets -> line tables with line numbers
* sample sheets, id dictionaries, descriptions -> text tables, every cell a string
* a counter's tab-separated count matrix -> long (gene_id, sample_id, read_count)

Line-oriented files whose line order matters and that are small (logs, gene sets,
sheets) are read whole, one file per row, and split into numbered lines. FASTQ
files, which are large and often gzip-compressed (not splittable), are read one
file per task by a Python function over Arrow batches; SAM and GTF lines are
independent and are read by Spark's splittable text and CSV sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

GTF_SCHEMA = T.StructType([
    T.StructField("seqname", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("feature", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("score", T.StringType()),
    T.StructField("strand", T.StringType()), T.StructField("frame", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

FASTQ_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("rec_no", T.LongType()),
    T.StructField("header", T.StringType()), T.StructField("seq", T.StringType()),
    T.StructField("qual", T.StringType()),
])

# Rows per Arrow batch handed back by the FASTQ reader.
_FASTQ_BATCH = 50_000


def _gtf_reader(spark: SparkSession):
    # Attribute values carry double quotes; quoting is switched off so they stay verbatim.
    # A malformed line stops the read with its text: a lost exon would change counts silently.
    return (spark.read.schema(GTF_SCHEMA).option("sep", "\t").option("comment", "#")
            .option("quote", "\u0000").option("header", False).option("mode", "FAILFAST"))


def read_gtf(spark: SparkSession, path: str) -> DataFrame:
    """GTF records (nine columns, '#' comment lines skipped) as ``gene_features``."""
    return _gtf_reader(spark).csv(path)


def read_transcript_gtfs(spark: SparkSession, path: str) -> DataFrame:
    """Per-sample transcript GTFs under ``path`` (searched recursively) as ``transcript_quant``.

    Only files named ``transcript.gtf`` are read; ``file_path`` names the file, so the
    sample is the folder that holds it.
    """
    df = (_gtf_reader(spark).option("recursiveFileLookup", True)
          .option("pathGlobFilter", "transcript.gtf").csv(path))
    return df.select(F.col("_metadata.file_path").alias("file_path"), *GTF_SCHEMA.fieldNames())


def read_numbered_lines(spark: SparkSession, path: str, path_column: str = "file_path",
                        glob: str | None = None) -> DataFrame:
    """Every line of every file under ``path`` with its 1-based number: (path, line_no, line).

    Each file is read whole (one row per file) and split on line breaks, which keeps
    the exact order and numbering; meant for small text files. A final line break
    does not add an empty last line.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias(path_column), "value")
    lines = files.select(path_column, F.posexplode(F.split(
        F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)).alias("i", "line"))
    return lines.select(path_column, (F.col("i") + 1).cast("int").alias("line_no"), "line")


def read_qc_logs(spark: SparkSession, path: str) -> DataFrame:
    """Trimmer logs under ``path`` as ``qc_logs`` (log_path, line_no, line)."""
    return read_numbered_lines(spark, path, "log_path")


def read_gmt(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Gene-set (GMT) file lines as ``gene_set_lines`` (collection, line_no, line)."""
    lines = read_numbered_lines(spark, path).where(F.col("line") != "")
    return lines.select(F.lit(collection).alias("collection"), "line_no", "line")


def read_comparison_sheet(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Comparison sheet exported as text, leading lines included, as ``contrasts``.

    Every line keeps its number; the first four fields become control cell type,
    control group, treated cell type and treated group (empty fields are null).
    """
    lines = read_numbered_lines(spark, path)
    fields = F.split("line", sep, -1)
    names = ["ctrl_cell_type", "ctrl_group", "treat_cell_type", "treat_group"]
    return lines.select("line_no", *[F.nullif(F.trim(F.get(fields, i)), F.lit("")).alias(name)
                                     for i, name in enumerate(names)])


def read_text_table(spark: SparkSession, path: str, columns: list[str], sep: str = "\t",
                    header: bool = True) -> DataFrame:
    """Delimited text with the given column names, every cell a string (no type inference)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("enforceSchema", True).csv(path))


def read_sample_sheet(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Sample sheet (sample_name, cell_type, treatment) as ``seq_samples``."""
    return read_text_table(spark, path, ["sample_name", "cell_type", "treatment"], sep)


def read_sam(spark: SparkSession, path: str) -> DataFrame:
    """SAM text alignments as ``alignments``; '@' header lines are skipped.

    ``bam_path`` is the file the record comes from; ``nh`` is the NH:i tag (null when
    absent). Lines are independent, so large files are split across tasks.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("bam_path"), "value")
    body = lines.where(~F.col("value").startswith("@") & (F.length("value") > 0))
    f = F.split("value", "\t")
    nh = F.regexp_extract("value", r"\tNH:i:([0-9]+)", 1)
    return body.select(
        "bam_path", F.get(f, 0).alias("qname"), F.get(f, 1).try_cast("int").alias("flag"),
        F.get(f, 2).alias("rname"), F.get(f, 3).try_cast("bigint").alias("pos"),
        F.get(f, 4).try_cast("int").alias("mapq"), F.get(f, 5).alias("cigar"),
        F.when(nh != "", nh.try_cast("int")).alias("nh"))


def list_read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of a raw-read folder as ``fastq_files`` (path, size_bytes, modified_at).

    Only file metadata is read: the binary source skips file contents when the
    content column is not selected.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select("path", F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def _fastq_lines(batches):
    import io

    import pandas as pd
    from pyarrow import fs as pafs

    def table(path, rows):
        return pd.DataFrame(rows, columns=["rec_no", "header", "seq", "qual", "line"]).assign(file_path=path)

    for listing in batches:
        for path in listing["path"]:
            filesystem, inner = pafs.FileSystem.from_uri(path)
            rows, rec_no = [], 0
            # Compression is taken from the extension ('.gz' streams are inflated).
            with filesystem.open_input_stream(inner, compression="detect") as raw:
                lines = (line.rstrip("\r\n") for line in io.TextIOWrapper(raw, encoding="utf-8"))
                held: list[str] = []
                while True:
                    held += [line for _, line in zip(range(4 - len(held)), lines)]
                    if not held:
                        break
                    if held[0].startswith("@") and len(held) == 4 and held[2].startswith("+"):
                        rec_no += 1
                        rows.append((rec_no, held[0], held[1], held[3], None))
                        held = []
                    else:
                        rows.append((None, None, None, None, held.pop(0)))
                    if len(rows) == _FASTQ_BATCH:
                        yield table(path, rows)
                        rows = []
            if rows:
                yield table(path, rows)


def fastq_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """FASTQ records of the files in ``files.path``, and in ``line`` each line that belongs to none.

    One task per file (gzip streams cannot be split); records are numbered from 1
    in file order. Paths must be readable from the executors (a shared store).
    """
    from genetally.session import ship_package

    ship_package(spark)
    paths = files.select("path").distinct()
    n = max(1, paths.count())
    schema = T.StructType([*FASTQ_SCHEMA, T.StructField("line", T.StringType())])
    return paths.repartition(n, "path").mapInPandas(_fastq_lines, schema)


def read_fastq(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Records of the FASTQ files listed in ``files.path`` as ``fastq_records``, without malformed lines."""
    return fastq_lines(spark, files).where(F.col("line").isNull()).drop("line")


def read_count_matrix(spark: SparkSession, path: str) -> DataFrame:
    """A counter's count matrix (comment line, then Geneid, Chr, Start, End, Strand, Length,
    one column per alignment file) as long (gene_id, sample_id, read_count).

    Sample ids are the column names with the folder and a trailing '.sorted.bam' removed.
    """
    wide = (spark.read.option("sep", "\t").option("header", True).option("comment", "#")
            .option("inferSchema", False).csv(path))
    samples = wide.columns[6:]
    long = wide.unpivot("Geneid", [F.col(f"`{c}`") for c in samples], "column", "read_count")
    sample = F.regexp_replace(F.substring_index("column", "/", -1), r"\.sorted\.bam$", "")
    return long.select(F.col("Geneid").alias("gene_id"), sample.alias("sample_id"),
                       F.col("read_count").try_cast("bigint").alias("read_count"))


def read_published_counts(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """A published count table (gene id, gene name, one column per sample) as long
    (gene_id, gene_name, sample_id, read_count)."""
    wide = spark.read.option("sep", sep).option("header", True).option("inferSchema", False).csv(path)
    gene_col, name_col, samples = wide.columns[0], wide.columns[1], wide.columns[2:]
    long = wide.unpivot([gene_col, name_col], [F.col(f"`{c}`") for c in samples], "sample_id", "read_count")
    return long.select(F.col(f"`{gene_col}`").alias("gene_id"), F.col(f"`{name_col}`").alias("gene_name"),
                       "sample_id", F.col("read_count").try_cast("bigint").alias("read_count"))
