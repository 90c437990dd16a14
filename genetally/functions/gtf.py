"""Parsing the packed 'key "value";' attribute column of GTF records, by key."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def attr(attributes: Column, key: str) -> Column:
    """Value of ``key`` (exact, case-sensitive) in a GTF attribute string; null when absent.

    The first occurrence wins, so repeated keys (such as several ``tag`` entries)
    are fine.
    """
    pattern = r'(?:^|;)\s*' + re.escape(key) + r'\s+"([^"]*)"'
    return F.when(attributes.rlike(pattern), F.regexp_extract(attributes, pattern, 1))


def gene_id(attributes: Column) -> Column:
    return attr(attributes, "gene_id")


def transcript_id(attributes: Column) -> Column:
    return attr(attributes, "transcript_id")


def gene_name(attributes: Column) -> Column:
    """Gene name of a record: ``ref_gene_name`` (quantifier output), else ``gene_name``."""
    return F.coalesce(attr(attributes, "ref_gene_name"), attr(attributes, "gene_name"))


def numeric_attr(attributes: Column, key: str, dtype: str = "double") -> Column:
    """Numeric attribute value; text that is not a finite number gives null, never an error."""
    value = attr(attributes, key).try_cast(dtype)
    return F.when(F.abs(value) < F.lit(float("inf")), value)
