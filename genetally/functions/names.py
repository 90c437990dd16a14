"""Sample identifiers from file paths and sample-sheet cells."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def bam_sample_id(bam_path: Column) -> Column:
    """Sample of an alignment file: base name with a trailing '.sorted.bam' removed."""
    return F.regexp_replace(base_name(bam_path), r"\.sorted\.bam$", "")


def strip_replicate_tag(sample_id: Column) -> Column:
    """Remove a trailing '_REP', '_rep' or '_Rep'."""
    return F.regexp_replace(sample_id, r"_(REP|rep|Rep)$", "")


def group_name(sample_id: Column) -> Column:
    """Group of a sample: trailing digits removed, then trailing '_' characters removed."""
    return F.regexp_replace(F.regexp_replace(sample_id, r"[0-9]+$", ""), r"_+$", "")


def trimmed(text: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def sheet_sample_id(sample_name: Column) -> Column:
    """Sample id of a sheet cell: trimmed, then trailing .fq/.gz/.fastq/.txt removed repeatedly."""
    return F.regexp_replace(trimmed(sample_name), r"(\.fq|\.gz|\.fastq|\.txt)+$", "")


# File name of a raw read file: '<stem>_<mate>.<extension>'.
_READ_FILE = r"^(.+)_([12])\.(.+)$"
# Raw read files the workflow picks up: mate 1 or 2, extension exactly .fastq or .fq.gz.
_LISTED_READ_FILE = r"^(.+)_([12])\.(fastq|fq\.gz)$"


def read_file_stem(path: Column, strict: bool = False) -> Column:
    """Stem of a raw read file name (null when the name does not have the read-file shape)."""
    pattern = _LISTED_READ_FILE if strict else _READ_FILE
    name = base_name(path)
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))


def read_file_mate(path: Column, strict: bool = False) -> Column:
    """Mate number (1 or 2) of a raw read file name, null when it has no mate suffix."""
    pattern = _LISTED_READ_FILE if strict else _READ_FILE
    name = base_name(path)
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 2).cast("int"))


def log_sample(log_path: Column) -> Column:
    """Sample of a trimmer log: base name up to its first '.'."""
    return F.substring_index(base_name(log_path), ".", 1)


def quant_sample(file_path: Column) -> Column:
    """Sample of a transcript quantification: the folder right before '/transcript.gtf'."""
    return F.regexp_extract(file_path, r"([^/]*)/transcript\.gtf$", 1)
