"""Reference blocks of an alignment from its CIGAR string, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A CIGAR that parses: one or more '<length><op>' items.
CIGAR_PATTERN = r"^([0-9]+[MIDNSHP=X])+$"
# The most common CIGAR: one match run ('100M'), a single block.
_SINGLE_MATCH = r"^[0-9]+M$"

_BLOCK_TYPE = "array<struct<block_start:bigint,block_end:bigint>>"


def _op_length(op: Column) -> Column:
    return F.substring(op, 1, F.length(op) - 1).try_cast("bigint")


def aligned_blocks(cigar: str = "cigar", pos: str = "pos") -> Column:
    """Array of ``struct(block_start, block_end)`` (1-based, inclusive) covered by the CIGAR.

    Ops M, = and X form one block each; D and N skip reference bases; I, S, H, P
    cover none. Unparseable CIGARs and '*' give an empty array.

    A single match run takes a direct path; other CIGARs are split into ops once and
    folded left to right, carrying the reference offset and the blocks found so far.
    """
    c, p = F.col(cigar), F.col(pos)
    single = F.array(F.struct(p.alias("block_start"),
                              (p + _op_length(c) - 1).alias("block_end")))
    ops = F.regexp_extract_all(c, F.lit("([0-9]+[MIDNSHP=X])"), 1)
    start = F.struct(F.lit(0).cast("bigint").alias("off"), F.array().cast(_BLOCK_TYPE).alias("blocks"))

    def step(acc: Column, op: Column) -> Column:
        kind, n = F.substring(op, -1, 1), _op_length(op)
        block = F.struct((p + acc["off"]).alias("block_start"),
                         (p + acc["off"] + n - 1).alias("block_end"))
        return F.struct(
            (acc["off"] + F.when(kind.isin("M", "=", "X", "D", "N"), n).otherwise(F.lit(0))).alias("off"),
            F.when(kind.isin("M", "=", "X"), F.array_append(acc["blocks"], block))
             .otherwise(acc["blocks"]).alias("blocks"))

    general = F.aggregate(ops, start, step, lambda acc: acc["blocks"])
    return (F.when(c.rlike(_SINGLE_MATCH), single)
            .when(c.rlike(CIGAR_PATTERN), general)
            .otherwise(F.array().cast(_BLOCK_TYPE)))


_GAP_TYPE = "array<struct<intron_start:bigint,intron_end:bigint>>"


def skipped_regions(cigar: str = "cigar", pos: str = "pos") -> Column:
    """Array of ``struct(intron_start, intron_end)`` (1-based, inclusive) skipped by N ops.

    These are the introns a spliced alignment spans. CIGARs without an N, '*' and
    unparseable ones give an empty array.
    """
    c, p = F.col(cigar), F.col(pos)
    ops = F.regexp_extract_all(c, F.lit("([0-9]+[MIDNSHP=X])"), 1)
    start = F.struct(F.lit(0).cast("bigint").alias("off"), F.array().cast(_GAP_TYPE).alias("gaps"))

    def step(acc: Column, op: Column) -> Column:
        kind, n = F.substring(op, -1, 1), _op_length(op)
        gap = F.struct((p + acc["off"]).alias("intron_start"), (p + acc["off"] + n - 1).alias("intron_end"))
        return F.struct(
            (acc["off"] + F.when(kind.isin("M", "=", "X", "D", "N"), n).otherwise(F.lit(0))).alias("off"),
            F.when(kind == "N", F.array_append(acc["gaps"], gap)).otherwise(acc["gaps"]).alias("gaps"))

    return (F.when(c.contains("N") & c.rlike(CIGAR_PATTERN), F.aggregate(ops, start, step, lambda acc: acc["gaps"]))
            .otherwise(F.array().cast(_GAP_TYPE)))
