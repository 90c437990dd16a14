"""Plain SQL statements of what the count, QC and annotation jobs return.

Each constant is a self-contained query over the input tables registered as views
under their own names (``alignments``, ``gene_features`` ...). They are written
for a single-node SQL engine (DuckDB dialect) and state the result the Spark jobs
must reproduce, so the two can be compared row for row on small data. They are
not used by the jobs themselves.
"""

from __future__ import annotations

# Distinct alignment records with their sample id.
_RECORDS = r"""
records AS (
  SELECT DISTINCT
    regexp_replace(regexp_replace(bam_path, '^.*/', ''), '\.sorted\.bam$', '') AS sample_id,
    bam_path, qname, flag, rname, pos, mapq, cigar, nh
  FROM alignments
)"""

# CIGAR operations of aligned records, in order, with the reference offset of each.
_CIGAR_OPS = r"""
ops AS (
  SELECT r.*, t.op_no,
         CAST(regexp_extract(t.tok, '^([0-9]+)', 1) AS BIGINT) AS len,
         right(t.tok, 1) AS op
  FROM records r,
       LATERAL (SELECT unnest(regexp_extract_all(r.cigar, '[0-9]+[MIDNSHP=X]')) AS tok,
                       unnest(range(1, len(regexp_extract_all(r.cigar, '[0-9]+[MIDNSHP=X]')) + 1)) AS op_no) t
  WHERE r.flag & 4 = 0 AND r.cigar <> '*' AND regexp_full_match(r.cigar, '([0-9]+[MIDNSHP=X])+')
),
walked AS (
  SELECT *,
         coalesce(sum(CASE WHEN op IN ('M', '=', 'X', 'D', 'N') THEN len ELSE 0 END) OVER (
           PARTITION BY bam_path, qname, flag, rname, pos, mapq, cigar, nh
           ORDER BY op_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ref_offset
  FROM ops
),
blocks AS (
  SELECT sample_id, bam_path, qname, flag, rname, pos, mapq, cigar, nh,
         row_number() OVER (PARTITION BY bam_path, qname, flag, rname, pos, mapq, cigar, nh
                            ORDER BY op_no) AS block_no,
         pos + ref_offset AS block_start, pos + ref_offset + len - 1 AS block_end
  FROM walked WHERE op IN ('M', '=', 'X')
)"""

ALIGNMENT_FILTER_SORT = f"""
WITH {_RECORDS}
SELECT sample_id, qname, flag, rname, pos, mapq, cigar, nh
FROM records WHERE flag & 4 = 0
"""

MAPPING_RATE = f"""
WITH {_RECORDS}
SELECT sample_id,
       count(*) AS total_records,
       count(*) FILTER (WHERE flag & 4 = 0) AS mapped,
       count(*) FILTER (WHERE flag & 4 = 0 AND (nh IS NULL OR nh = 1)) AS "unique",
       count(*) FILTER (WHERE flag & 4 = 0 AND nh > 1) AS multi,
       100.0 * count(*) FILTER (WHERE flag & 4 = 0) / nullif(count(*), 0) AS mapped_pct
FROM records WHERE flag & 256 = 0
GROUP BY sample_id
"""

CIGAR_BLOCKS = f"""
WITH {_RECORDS}, {_CIGAR_OPS}
SELECT sample_id, qname, flag, rname, CAST(block_no AS INTEGER) AS block_no, block_start, block_end
FROM blocks
"""

# Exons of the annotation with their gene id.
_EXONS = r"""
exons AS (
  SELECT seqname, start, "end", strand,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id
  FROM gene_features
  WHERE feature = 'exon' AND regexp_matches(attributes, 'gene_id "')
)"""


def _record_hits(strand_rule: str) -> str:
    """CTEs deciding, per distinct record, its hit genes and assignment status."""
    return f"""
{_RECORDS}, {_CIGAR_OPS}, {_EXONS},
hits AS (
  SELECT b.bam_path, b.qname, b.flag, b.rname, b.pos, b.mapq, b.cigar, b.nh, e.gene_id
  FROM blocks b JOIN exons e
    ON e.seqname = b.rname AND b.block_start <= e."end" AND b.block_end >= e.start
  WHERE b.flag & 256 = 0 AND (b.nh IS NULL OR b.nh = 1) {strand_rule}
),
per_record AS (
  SELECT bam_path, qname, flag, rname, pos, mapq, cigar, nh,
         count(DISTINCT gene_id) AS n_genes, min(gene_id) AS gene_id
  FROM hits GROUP BY ALL
),
status AS (
  SELECT r.sample_id, r.bam_path,
         CASE WHEN r.flag & 4 <> 0 THEN 'unmapped'
              WHEN r.flag & 256 <> 0 OR r.nh > 1 THEN 'multi_mapping'
              WHEN coalesce(p.n_genes, 0) = 0 THEN 'no_features'
              WHEN p.n_genes = 1 THEN 'assigned'
              ELSE 'ambiguous' END AS status,
         p.gene_id
  FROM records r LEFT JOIN per_record p
    ON p.bam_path = r.bam_path AND p.qname = r.qname AND p.flag = r.flag AND p.rname = r.rname
   AND p.pos = r.pos AND p.mapq = r.mapq AND p.cigar = r.cigar AND p.nh IS NOT DISTINCT FROM r.nh
),
gene_ids AS (SELECT DISTINCT gene_id FROM exons),
sample_ids AS (SELECT DISTINCT sample_id FROM records),
counts AS (
  SELECT g.gene_id, s.sample_id, CAST(count(st.gene_id) AS BIGINT) AS read_count
  FROM gene_ids g CROSS JOIN sample_ids s
  LEFT JOIN status st ON st.status = 'assigned' AND st.gene_id = g.gene_id AND st.sample_id = s.sample_id
  GROUP BY g.gene_id, s.sample_id
)"""


# Reverse-stranded rule: first-in-pair or unpaired reads opposite to the exon, second-in-pair equal.
_REVERSE_STRAND = """
  AND (CASE WHEN b.flag & 16 <> 0 THEN '-' ELSE '+' END) =
      (CASE WHEN b.flag & 64 <> 0 OR b.flag & 1 = 0
            THEN (CASE WHEN e.strand = '+' THEN '-' ELSE '+' END)
            WHEN b.flag & 128 <> 0 THEN e.strand END)"""

GENE_FEATURE_COUNTS = f"""
WITH {_record_hits('')}
SELECT gene_id, sample_id, read_count FROM counts
"""

STRANDED_GENE_COUNTS = f"""
WITH {_record_hits(_REVERSE_STRAND)}
SELECT gene_id, sample_id, read_count FROM counts
"""

ASSIGNMENT_SUMMARY = f"""
WITH {_record_hits('')},
statuses AS (SELECT * FROM (VALUES ('assigned'), ('ambiguous'), ('no_features'),
                                   ('multi_mapping'), ('unmapped')) v(status))
SELECT s.sample_id, t.status, CAST(count(st.status) AS BIGINT) AS n_records
FROM sample_ids s CROSS JOIN statuses t
LEFT JOIN status st ON st.sample_id = s.sample_id AND st.status = t.status
GROUP BY s.sample_id, t.status
"""

LIBRARY_SIZE = f"""
WITH {_record_hits('')}
SELECT sample_id, CAST(sum(read_count) AS BIGINT) AS library_size,
       count(*) FILTER (WHERE read_count > 0) AS n_genes_detected
FROM counts GROUP BY sample_id
"""

# Human gene names: least non-null name per id.
_HUMAN_NAMES = """
gene_names AS (
  SELECT gene_stable_id AS gene_id, min(gene_name) AS gene_name
  FROM gene_symbols WHERE organism = 'hsapiens_gene_ensembl' AND gene_name IS NOT NULL
  GROUP BY gene_stable_id
)"""

COUNT_POSTPROCESS = f"""
WITH {_record_hits('')}, {_HUMAN_NAMES},
kept AS (SELECT gene_id FROM counts GROUP BY gene_id HAVING sum(read_count) > 0)
SELECT c.gene_id, n.gene_name, c.sample_id, c.read_count
FROM counts c JOIN kept k USING (gene_id) LEFT JOIN gene_names n USING (gene_id)
"""

# Distinct exon bases per gene via gaps-and-islands over sorted exons.
_GENE_LENGTHS = """
ex_sorted AS (
  SELECT gene_id, seqname, start, "end", n,
         max("end") OVER (PARTITION BY gene_id, seqname ORDER BY start, "end"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM (SELECT gene_id, seqname, start, "end", count(*) AS n FROM exons GROUP BY ALL)
),
ex_islands AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY gene_id, seqname ORDER BY start, "end"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM ex_sorted
),
cover AS (
  SELECT gene_id, seqname, island, min(start) AS s, max("end") AS e, count(*) AS n
  FROM ex_islands GROUP BY gene_id, seqname, island
),
lengths AS (
  SELECT c.gene_id, CAST(sum(e - s + 1) AS BIGINT) AS length,
         (SELECT count(*) FROM (SELECT DISTINCT seqname, start, "end" FROM exons x
                                 WHERE x.gene_id = c.gene_id)) AS n_exons
  FROM cover c GROUP BY c.gene_id
)"""

GENE_LENGTHS = f"""
WITH {_EXONS}, {_GENE_LENGTHS}
SELECT gene_id, length, CAST(n_exons AS BIGINT) AS n_exons FROM lengths
"""

EXON_MERGE = f"""
WITH {_EXONS},
ex_sorted AS (
  SELECT gene_id, seqname, start, "end", n,
         max("end") OVER (PARTITION BY gene_id, seqname ORDER BY start, "end"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM (SELECT gene_id, seqname, start, "end", count(*) AS n FROM exons GROUP BY ALL)
),
ex_islands AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY gene_id, seqname ORDER BY start, "end"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM ex_sorted
)
SELECT gene_id, seqname, min(start) AS island_start, max("end") AS island_end,
       CAST(sum(n) AS BIGINT) AS n_exons
FROM ex_islands GROUP BY gene_id, seqname, island
"""

EXON_LISTS = f"""
WITH {_EXONS},
d AS (SELECT DISTINCT gene_id, seqname, start, "end", strand FROM exons)
SELECT gene_id,
       string_agg(seqname, ';' ORDER BY seqname, start, "end", strand) AS chr_list,
       string_agg(CAST(start AS VARCHAR), ';' ORDER BY seqname, start, "end", strand) AS start_list,
       string_agg(CAST("end" AS VARCHAR), ';' ORDER BY seqname, start, "end", strand) AS end_list,
       string_agg(strand, ';' ORDER BY seqname, start, "end", strand) AS strand_list
FROM d GROUP BY gene_id
"""

SPLICE_JUNCTIONS = r"""
WITH tx_exons AS (
  SELECT seqname, start, "end", strand,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id
  FROM gene_features
  WHERE feature = 'exon' AND regexp_matches(attributes, 'transcript_id "')
),
pairs AS (
  SELECT seqname, strand, transcript_id, "end" AS a_end,
         lead(start) OVER (PARTITION BY transcript_id ORDER BY start, "end") AS b_start
  FROM tx_exons
)
SELECT seqname, a_end + 1 AS intron_start, b_start - 1 AS intron_end, strand,
       CAST(count(DISTINCT transcript_id) AS BIGINT) AS n_transcripts
FROM pairs WHERE b_start > a_end + 1
GROUP BY seqname, a_end + 1, b_start - 1, strand
"""

GENE_LABELS = f"""
WITH {_EXONS},
genes AS (SELECT DISTINCT regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id
          FROM gene_features WHERE regexp_matches(attributes, 'gene_id "')),
names AS (
  SELECT gene_stable_id AS gene_id, min(gene_name) AS symbol,
         CAST(count(DISTINCT gene_name) AS BIGINT) AS n_names
  FROM gene_symbols WHERE organism = 'hsapiens_gene_ensembl' GROUP BY gene_stable_id
)
SELECT g.gene_id, n.symbol, coalesce(n.symbol, g.gene_id) AS label, coalesce(n.n_names, 0) AS n_names
FROM genes g LEFT JOIN names n USING (gene_id)
"""

ORGANISM_DETECT = """
WITH ids AS (
  SELECT gene_stable_id,
         CASE WHEN starts_with(gene_stable_id, 'ENSMUSG') THEN 'mouse'
              WHEN starts_with(gene_stable_id, 'ENSG') THEN 'human' ELSE 'unknown' END AS organism,
         bool_or(CASE WHEN starts_with(gene_stable_id, 'ENSMUSG') THEN organism <> 'mmusculus_gene_ensembl'
                      WHEN starts_with(gene_stable_id, 'ENSG') THEN organism <> 'hsapiens_gene_ensembl'
                      ELSE false END) AS mismatch
  FROM gene_symbols GROUP BY gene_stable_id
)
SELECT organism, CAST(count(*) AS BIGINT) AS n_ids, CAST(count(*) FILTER (WHERE mismatch) AS BIGINT) AS n_mismatch
FROM ids GROUP BY organism
"""

SAMPLE_GROUPS = r"""
WITH p AS (
  SELECT DISTINCT bam_path,
         regexp_replace(regexp_replace(regexp_replace(bam_path, '^.*/', ''), '\.sorted\.bam$', ''),
                        '_(REP|rep|Rep)$', '') AS sample_id
  FROM alignments
)
SELECT bam_path, sample_id, regexp_replace(regexp_replace(sample_id, '[0-9]+$', ''), '_+$', '') AS group_name
FROM p
"""

DUPLICATE_GENE_CHECK = """
SELECT gene_stable_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT gene_name) AS BIGINT) AS n_names
FROM gene_symbols WHERE organism = 'hsapiens_gene_ensembl'
GROUP BY gene_stable_id HAVING count(*) > 1
"""

# Cleaned sample-sheet ids; ``sheet`` keeps every row, ``sheet_kept`` the usable ones.
_SHEET = r"""
sheet AS (
  SELECT regexp_replace(trim(sample_name), '(\.fq|\.gz|\.fastq|\.txt)+$', '') AS sample_id,
         cell_type, treatment
  FROM seq_samples
),
sheet_kept AS (
  SELECT sample_id, min(cell_type) AS cell_type, min(treatment) AS treatment
  FROM (SELECT DISTINCT * FROM sheet WHERE cell_type IS NOT NULL AND treatment IS NOT NULL)
  GROUP BY sample_id
  HAVING count(DISTINCT cell_type) = 1 AND count(DISTINCT treatment) = 1
)"""

SAMPLE_MISMATCH_CHECK = f"""
WITH {_RECORDS}, {_SHEET},
c AS (SELECT DISTINCT sample_id FROM records),
s AS (SELECT DISTINCT sample_id FROM sheet)
SELECT sample_id, 'not_in_sheet' AS problem FROM c WHERE sample_id NOT IN (SELECT sample_id FROM s WHERE sample_id IS NOT NULL)
UNION ALL
SELECT sample_id, 'no_counts' AS problem FROM s WHERE sample_id NOT IN (SELECT sample_id FROM c)
"""

FASTQ_SAMPLE_DISCOVERY = f"""
WITH {_SHEET},
files AS (
  SELECT path, modified_at,
         regexp_extract(regexp_replace(path, '^.*/', ''), '^(.+)_([12])\\.(fastq|fq\\.gz)$', 1) AS stem,
         CAST(regexp_extract(regexp_replace(path, '^.*/', ''), '^(.+)_([12])\\.(fastq|fq\\.gz)$', 2) AS INTEGER) AS mate
  FROM fastq_files
  WHERE regexp_full_match(regexp_replace(path, '^.*/', ''), '(.+)_([12])\\.(fastq|fq\\.gz)')
),
best AS (
  SELECT stem, mate, arg_max(path, (modified_at, path)) AS path FROM files GROUP BY stem, mate
)
SELECT k.sample_id, k.cell_type, k.treatment, b1.path AS fq1, b2.path AS fq2,
       CASE WHEN b2.path IS NULL THEN 'SE' ELSE 'PE' END AS layout
FROM sheet_kept k
JOIN best b1 ON b1.stem = k.sample_id AND b1.mate = 1
LEFT JOIN best b2 ON b2.stem = k.sample_id AND b2.mate = 2
"""

COMPARISON_CELLS = f"""
WITH {_RECORDS}, {_SHEET},
comparisons AS (
  SELECT DISTINCT trim(ctrl_cell_type) AS cc, trim(ctrl_group) AS cg,
         trim(treat_cell_type) AS tc, trim(treat_group) AS tg
  FROM contrasts
  WHERE line_no > 2 AND ctrl_cell_type IS NOT NULL AND ctrl_group IS NOT NULL
    AND treat_cell_type IS NOT NULL AND treat_group IS NOT NULL
),
samples AS (
  SELECT * FROM sheet_kept WHERE sample_id IN (SELECT sample_id FROM records)
)
SELECT cc || '_' || cg || '_vs_' || tc || '_' || tg AS comparison_id, 'ctrl' AS side,
       s.sample_id, s.cell_type, s.treatment
FROM comparisons c JOIN samples s ON s.cell_type = c.cc AND s.treatment = c.cg
UNION
SELECT cc || '_' || cg || '_vs_' || tc || '_' || tg, 'treat', s.sample_id, s.cell_type, s.treatment
FROM comparisons c JOIN samples s ON s.cell_type = c.tc AND s.treatment = c.tg
"""

# Raw read records with sample, mate and per-record quality figures.
_READS = r"""
reads AS (
  SELECT file_path, rec_no, seq, qual,
         regexp_extract(regexp_replace(file_path, '^.*/', ''), '^(.+)_([12])\.(.+)$', 1) AS sample_id,
         CAST(regexp_extract(regexp_replace(file_path, '^.*/', ''), '^(.+)_([12])\.(.+)$', 2) AS INTEGER) AS mate,
         length(seq) AS read_len,
         length(seq) - length(replace(seq, 'N', '')) AS n_bases,
         CASE WHEN length(qual) = length(seq)
              THEN len(list_filter(split(qual, ''), lambda c: ascii(c) - 33 < 15)) END AS low_qual_bases,
         len(list_filter(split(qual, ''), lambda c: ascii(c) - 33 >= 20)) AS q20,
         len(list_filter(split(qual, ''), lambda c: ascii(c) - 33 >= 30)) AS q30
  FROM (SELECT DISTINCT * FROM fastq_records)
),
own AS (
  SELECT *,
         CASE WHEN length(qual) <> length(seq) THEN 'malformed'
              WHEN read_len < 15 THEN 'too_short'
              WHEN n_bases > 5 THEN 'too_many_n'
              WHEN low_qual_bases * 100 > 40 * read_len THEN 'low_quality'
              ELSE 'ok' END AS own_reason
  FROM reads
),
decided AS (
  SELECT a.*,
         CASE WHEN a.own_reason = 'ok' AND EXISTS (
                SELECT 1 FROM own b WHERE b.sample_id = a.sample_id AND b.rec_no = a.rec_no
                  AND b.mate <> a.mate AND b.own_reason <> 'ok')
              THEN 'mate_failed' ELSE a.own_reason END AS reason
  FROM own a
)"""

READ_QUALITY_FILTER = f"""
WITH {_READS}
SELECT file_path, rec_no, sample_id, mate, CAST(read_len AS INTEGER) AS read_len,
       CAST(n_bases AS INTEGER) AS n_bases, CAST(low_qual_bases AS INTEGER) AS low_qual_bases,
       reason, reason = 'ok' AS passed
FROM decided
"""

READ_QC_SUMMARY = f"""
WITH {_READS},
groups AS (SELECT DISTINCT sample_id, mate FROM decided WHERE reason <> 'malformed'),
phases AS (SELECT * FROM (VALUES ('before'), ('after')) v(phase)),
rows_ AS (
  SELECT d.*, p.phase FROM decided d, phases p
  WHERE d.reason <> 'malformed' AND (p.phase = 'before' OR d.reason = 'ok')
),
agg AS (
  SELECT sample_id, mate, phase, count(*) AS total_reads, sum(read_len) AS total_bases,
         sum(q20) AS q20_bases, sum(q30) AS q30_bases
  FROM rows_ GROUP BY sample_id, mate, phase
)
SELECT g.sample_id, g.mate, p.phase,
       CAST(coalesce(a.total_reads, 0) AS BIGINT) AS total_reads,
       CAST(coalesce(a.total_bases, 0) AS BIGINT) AS total_bases,
       CAST(coalesce(a.q20_bases, 0) AS BIGINT) AS q20_bases,
       CAST(coalesce(a.q30_bases, 0) AS BIGINT) AS q30_bases,
       100.0 * a.q20_bases / nullif(a.total_bases, 0) AS q20_pct,
       100.0 * a.q30_bases / nullif(a.total_bases, 0) AS q30_pct
FROM groups g CROSS JOIN phases p
LEFT JOIN agg a ON a.sample_id = g.sample_id AND a.mate = g.mate AND a.phase = p.phase
"""

READ_LENGTH_DISTRIBUTION = f"""
WITH {_READS}
SELECT sample_id, mate, 'before' AS phase, CAST(read_len AS INTEGER) AS read_len, CAST(count(*) AS BIGINT) AS n_reads
FROM decided WHERE reason <> 'malformed' GROUP BY ALL
UNION ALL
SELECT sample_id, mate, 'after', CAST(read_len AS INTEGER), CAST(count(*) AS BIGINT)
FROM decided WHERE reason = 'ok' GROUP BY ALL
"""

PER_CYCLE_QUALITY = f"""
WITH {_READS},
bases AS (
  SELECT sample_id, mate, CAST(generate_subscripts(split(qual, ''), 1) AS INTEGER) AS position,
         ascii(unnest(split(qual, ''))) - 33 AS q
  FROM reads WHERE length(qual) = length(seq) AND length(qual) > 0
)
SELECT sample_id, mate, position, CAST(count(*) AS BIGINT) AS n_bases, avg(q) AS mean_quality,
       100.0 * count(*) FILTER (WHERE q < 20) / count(*) AS pct_below_20
FROM bases GROUP BY sample_id, mate, position
"""

GC_CONTENT = f"""
WITH {_READS},
per_read AS (
  SELECT sample_id, mate,
         length(seq) - length(replace(replace(seq, 'G', ''), 'C', '')) AS gc,
         length(seq) - n_bases AS called
  FROM reads WHERE length(qual) = length(seq)
)
SELECT sample_id, mate, CAST(floor(100.0 * gc / called + 0.5) AS INTEGER) AS gc_pct, CAST(count(*) AS BIGINT) AS n_reads
FROM per_read WHERE called > 0 GROUP BY ALL
"""

DUPLICATION_LEVEL = f"""
WITH {_READS},
well AS (SELECT * FROM reads WHERE length(qual) = length(seq)),
per_seq AS (SELECT sample_id, mate, seq, count(*) AS k FROM well GROUP BY ALL),
rate AS (SELECT sample_id, mate, 100.0 * (1 - count(*) / sum(k)) AS dup_rate_pct FROM per_seq GROUP BY ALL)
SELECT p.sample_id, p.mate, CAST(p.k AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS n_sequences,
       CAST(p.k * count(*) AS BIGINT) AS n_reads, r.dup_rate_pct
FROM per_seq p JOIN rate r USING (sample_id, mate)
GROUP BY p.sample_id, p.mate, p.k, r.dup_rate_pct
"""

FREQUENT_SEQUENCES = f"""
WITH {_READS},
per_seq AS (
  SELECT d.sample_id, d.mate, f.seq, count(*) AS n_reads
  FROM decided d JOIN (SELECT DISTINCT file_path, rec_no, seq FROM fastq_records) f USING (file_path, rec_no)
  WHERE d.reason = 'ok' GROUP BY ALL),
total AS (SELECT sample_id, mate, sum(n_reads) AS n FROM per_seq GROUP BY ALL),
spread AS (SELECT seq, count(DISTINCT sample_id) AS n_samples FROM per_seq GROUP BY seq)
SELECT p.sample_id, p.mate, p.seq, CAST(p.n_reads AS BIGINT) AS n_reads, 100.0 * p.n_reads / t.n AS pct,
       CAST(s.n_samples AS BIGINT) AS n_samples
FROM per_seq p JOIN total t USING (sample_id, mate) JOIN spread s USING (seq)
WHERE 1000 * p.n_reads > t.n
"""

READ_QUALITY_REPORT = f"""
WITH {_READS},
passing AS MATERIALIZED (SELECT sample_id, mate, seq, qual FROM decided WHERE reason = 'ok'),
bases AS (
  SELECT sample_id, mate, generate_subscripts(split(qual, ''), 1) AS position,
         ascii(unnest(split(qual, ''))) - 33 AS q, unnest(split(seq, '')) AS b
  FROM passing),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sample_id, mate, position ORDER BY q) AS r,
                  count(*) OVER (PARTITION BY sample_id, mate, position) AS n FROM bases),
positions AS (
  SELECT sample_id, mate, position, max(q) FILTER (WHERE r = (n + 1) // 2) AS median, max(q) FILTER (WHERE r = (n + 3) // 4) AS quartile,
         100.0 * count(*) FILTER (WHERE b = 'N') / count(*) AS n_pct,
         coalesce(100.0 * greatest(abs(count(*) FILTER (WHERE b = 'A') - count(*) FILTER (WHERE b = 'T')),
                                   abs(count(*) FILTER (WHERE b = 'G') - count(*) FILTER (WHERE b = 'C')))
                  / nullif(count(*) FILTER (WHERE b IN ('A', 'C', 'G', 'T')), 0), 0) AS balance
  FROM ranked GROUP BY ALL),
copies AS (SELECT sample_id, mate, seq, count(*) AS n FROM passing GROUP BY ALL),
checks AS (
  SELECT sample_id, mate, 'median_quality' AS check_name, CAST(min(median) AS DOUBLE) AS value, -25.0 AS warn, -20.0 AS fail FROM positions GROUP BY ALL
  UNION ALL SELECT sample_id, mate, 'quartile_quality', min(quartile), -10, -5 FROM positions GROUP BY ALL
  UNION ALL SELECT sample_id, mate, 'base_balance', max(balance), 10, 20 FROM positions GROUP BY ALL
  UNION ALL SELECT sample_id, mate, 'n_content', max(n_pct), 5, 20 FROM positions GROUP BY ALL
  UNION ALL SELECT sample_id, mate, 'unique_reads', 100.0 * count(*) / sum(n), -70, -50 FROM copies GROUP BY ALL
  UNION ALL SELECT sample_id, mate, 'frequent_sequence', 100.0 * max(n) / sum(n), 0.1, 1 FROM copies GROUP BY ALL)
SELECT sample_id, mate, check_name, value,
       CASE WHEN value * sign(fail) > fail THEN 'fail' WHEN value * sign(warn) > warn THEN 'warn' ELSE 'pass' END AS status
FROM checks
"""

FASTQ_PAIR_CHECK = f"""
WITH {_READS},
m1 AS (SELECT DISTINCT sample_id, rec_no, split_part(h.header, ' ', 1) AS name
       FROM reads r JOIN (SELECT DISTINCT file_path, rec_no, header FROM fastq_records) h USING (file_path, rec_no)
       WHERE mate = 1),
m2 AS (SELECT DISTINCT sample_id, rec_no, split_part(h.header, ' ', 1) AS name
       FROM reads r JOIN (SELECT DISTINCT file_path, rec_no, header FROM fastq_records) h USING (file_path, rec_no)
       WHERE mate = 2),
both_ AS (SELECT DISTINCT sample_id FROM m1 INTERSECT SELECT DISTINCT sample_id FROM m2),
n AS (SELECT sample_id, count(*) FILTER (WHERE mate = 1) AS n_mate1, count(*) FILTER (WHERE mate = 2) AS n_mate2
      FROM reads GROUP BY sample_id),
ids AS (
  SELECT coalesce(a.sample_id, b.sample_id) AS sample_id,
         (a.rec_no IS NULL OR b.rec_no IS NULL) AS unpaired,
         (a.rec_no IS NOT NULL AND b.rec_no IS NOT NULL AND a.name <> b.name) AS mismatch
  FROM (SELECT DISTINCT sample_id, rec_no, name FROM m1) a
  FULL JOIN (SELECT DISTINCT sample_id, rec_no, name FROM m2) b
    ON a.sample_id = b.sample_id AND a.rec_no = b.rec_no
)
SELECT s.sample_id, CAST(n.n_mate1 AS BIGINT) AS n_mate1, CAST(n.n_mate2 AS BIGINT) AS n_mate2,
       CAST((SELECT count(*) FROM ids i WHERE i.sample_id = s.sample_id AND i.unpaired) AS BIGINT) AS unpaired,
       CAST((SELECT count(*) FROM ids i WHERE i.sample_id = s.sample_id AND i.mismatch) AS BIGINT) AS name_mismatch
FROM both_ s JOIN n USING (sample_id)
"""

# Trimmer-log values: one row per (sample, mate, phase, metric) in a '.txt' log.
_LOG_VALUES = r"""
lines AS (
  SELECT DISTINCT log_path, line_no, line FROM qc_logs WHERE ends_with(log_path, '.txt')
),
marked AS (
  SELECT *,
         regexp_extract(line, '^Read([12]) (before|after) filtering:', 1) AS h_mate,
         regexp_extract(line, '^Read([12]) (before|after) filtering:', 2) AS h_phase
  FROM lines
),
sectioned AS (
  SELECT *,
         last_value(nullif(h_mate, '') IGNORE NULLS) OVER w AS mate,
         last_value(nullif(h_phase, '') IGNORE NULLS) OVER w AS phase
  FROM marked
  WINDOW w AS (PARTITION BY log_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
log_values AS (
  SELECT split_part(regexp_replace(log_path, '^.*/', ''), '.', 1) AS sample, mate, phase,
         CASE WHEN starts_with(line, 'total reads') THEN 'total_reads'
              WHEN starts_with(line, 'total bases') THEN 'total_bases'
              WHEN starts_with(line, 'Q20 bases') THEN 'q20_bases'
              WHEN starts_with(line, 'Q30 bases') THEN 'q30_bases' END AS metric,
         trim(substr(line, strpos(line, ':') + 1)) AS raw
  FROM sectioned
  WHERE mate IS NOT NULL AND h_mate = ''
    AND (starts_with(line, 'total reads') OR starts_with(line, 'total bases')
         OR starts_with(line, 'Q20 bases') OR starts_with(line, 'Q30 bases'))
)"""

QC_LOG_TABLE = f"""
WITH {_LOG_VALUES},
sections AS (SELECT DISTINCT split_part(regexp_replace(log_path, '^.*/', ''), '.', 1) AS sample, mate
             FROM sectioned WHERE mate IS NOT NULL)
SELECT s.sample || '_' || s.mate AS sample_name,
       max(raw) FILTER (WHERE phase = 'before' AND metric = 'total_reads') AS before_total_reads,
       max(raw) FILTER (WHERE phase = 'before' AND metric = 'total_bases') AS before_total_bases,
       max(raw) FILTER (WHERE phase = 'before' AND metric = 'q20_bases') AS before_q20_bases,
       max(raw) FILTER (WHERE phase = 'before' AND metric = 'q30_bases') AS before_q30_bases,
       max(raw) FILTER (WHERE phase = 'after' AND metric = 'total_reads') AS after_total_reads,
       max(raw) FILTER (WHERE phase = 'after' AND metric = 'total_bases') AS after_total_bases,
       max(raw) FILTER (WHERE phase = 'after' AND metric = 'q20_bases') AS after_q20_bases,
       max(raw) FILTER (WHERE phase = 'after' AND metric = 'q30_bases') AS after_q30_bases
FROM sections s LEFT JOIN log_values v ON v.sample = s.sample AND v.mate = s.mate
GROUP BY s.sample, s.mate
"""

QC_VALUE_PARSE = f"""
WITH {_LOG_VALUES}
SELECT sample || '_' || mate AS sample_name, phase, metric, raw,
       TRY_CAST(nullif(regexp_extract(raw, '^([0-9]+)', 1), '') AS BIGINT) AS count,
       TRY_CAST(nullif(regexp_extract(raw, '\\(([^()]*)%\\)', 1), '') AS DOUBLE) AS pct
FROM log_values
"""

# Parsed transcript quantification rows.
_QUANT = r"""
quant AS (
  SELECT regexp_extract(file_path, '([^/]*)/transcript\.gtf$', 1) AS sample_id,
         seqname, feature, start, "end", strand,
         nullif(regexp_extract(attributes, '(^|; *)gene_id "([^"]*)"', 2), '') AS gene_id_raw,
         CASE WHEN regexp_matches(attributes, '(^|; *)gene_id "') THEN regexp_extract(attributes, '(^|; *)gene_id "([^"]*)"', 2) END AS gene_id,
         CASE WHEN regexp_matches(attributes, '(^|; *)transcript_id "') THEN regexp_extract(attributes, '(^|; *)transcript_id "([^"]*)"', 2) END AS transcript_id,
         coalesce(
           CASE WHEN regexp_matches(attributes, '(^|; *)ref_gene_name "') THEN regexp_extract(attributes, '(^|; *)ref_gene_name "([^"]*)"', 2) END,
           CASE WHEN regexp_matches(attributes, '(^|; *)gene_name "') THEN regexp_extract(attributes, '(^|; *)gene_name "([^"]*)"', 2) END) AS gene_name,
         TRY_CAST(regexp_extract(attributes, '(^|; *)exon_number "([^"]*)"', 2) AS INTEGER) AS exon_number,
         TRY_CAST(regexp_extract(attributes, '(^|; *)cov "([^"]*)"', 2) AS DOUBLE) AS cov,
         TRY_CAST(regexp_extract(attributes, '(^|; *)FPKM "([^"]*)"', 2) AS DOUBLE) AS fpkm,
         TRY_CAST(regexp_extract(attributes, '(^|; *)TPM "([^"]*)"', 2) AS DOUBLE) AS tpm
  FROM transcript_quant
)"""

GTF_ATTRIBUTES = f"""
WITH {_QUANT}
SELECT sample_id, seqname, feature, start, "end", strand, gene_id, transcript_id, gene_name,
       exon_number, cov, fpkm, tpm
FROM quant
"""

# Transcripts present in every sample, with no null FPKM and a non-zero mean.
_KEPT_TRANSCRIPTS = """
tx AS (SELECT DISTINCT * FROM (SELECT transcript_id, gene_id, gene_name, start, "end", sample_id, fpkm
                               FROM quant WHERE feature = 'transcript')),
n_samples AS (SELECT count(DISTINCT sample_id) AS n FROM quant),
kept_keys AS (
  SELECT transcript_id, gene_id, gene_name, start, "end"
  FROM tx GROUP BY transcript_id, gene_id, gene_name, start, "end"
  HAVING count(DISTINCT sample_id) = (SELECT n FROM n_samples)
     AND count(fpkm) = count(*) AND avg(fpkm) <> 0
),
kept AS (
  SELECT t.* FROM tx t JOIN kept_keys k
    ON t.transcript_id IS NOT DISTINCT FROM k.transcript_id AND t.gene_id IS NOT DISTINCT FROM k.gene_id
   AND t.gene_name IS NOT DISTINCT FROM k.gene_name AND t.start = k.start AND t."end" = k."end"
)"""

FPKM_MERGE_TRANSCRIPTS = f"""
WITH {_QUANT}, {_KEPT_TRANSCRIPTS}
SELECT k.transcript_id, k.gene_id, k.gene_name, k.start, k."end", k.sample_id, k.fpkm, d.description
FROM kept k JOIN descriptions d ON d.ensembl_id = k.transcript_id
"""

FPKM_MERGE_GENES = f"""
WITH {_QUANT}, {_KEPT_TRANSCRIPTS},
genes AS (SELECT gene_id, gene_name, sample_id, sum(fpkm) AS fpkm FROM kept GROUP BY gene_id, gene_name, sample_id)
SELECT g.gene_id, g.gene_name, g.sample_id, g.fpkm, d.description
FROM genes g JOIN descriptions d ON d.ensembl_id = g.gene_id
"""

TPM_MATRIX = f"""
WITH {_record_hits('')}, {_GENE_LENGTHS},
kept AS (SELECT gene_id FROM counts GROUP BY gene_id HAVING sum(read_count) > 0),
rates AS (SELECT c.gene_id, c.sample_id, c.read_count / l.length AS rate
          FROM counts c JOIN kept USING (gene_id) JOIN lengths l USING (gene_id))
SELECT gene_id, sample_id, 1e6 * rate / nullif(sum(rate) OVER (PARTITION BY sample_id), 0) AS tpm
FROM rates
"""

FPKM_FROM_COUNTS = f"""
WITH {_record_hits('')}, {_GENE_LENGTHS},
lib AS (SELECT sample_id, sum(read_count) AS n FROM counts GROUP BY sample_id)
SELECT c.gene_id, c.sample_id, c.read_count * 1e9 / (l.length * nullif(lib.n, 0)) AS fpkm
FROM counts c JOIN lengths l USING (gene_id) JOIN lib USING (sample_id)
"""

GENE_SET_PARSE = """
WITH fields AS (
  SELECT collection, line_no, string_split(line, chr(9)) AS f FROM (SELECT DISTINCT * FROM gene_set_lines)
),
members AS (
  SELECT collection, line_no, f[1] AS set_name, f[2] AS url, unnest(f[3:]) AS symbol
  FROM fields WHERE len(f) >= 3
),
urls AS (
  SELECT collection, set_name, arg_min(url, line_no) AS url FROM members GROUP BY ALL
)
SELECT DISTINCT m.collection, m.set_name, m.symbol, u.url
FROM members m JOIN urls u USING (collection, set_name)
WHERE m.symbol <> ''
"""

GENE_SET_SIZES = r"""
WITH fields AS (
  SELECT collection, string_split(line, chr(9)) AS f FROM (SELECT DISTINCT * FROM gene_set_lines)
),
members AS (
  SELECT DISTINCT collection, f[1] AS set_name, unnest(f[3:]) AS symbol FROM fields WHERE len(f) >= 3
),
universe AS (
  SELECT DISTINCT regexp_extract(attributes, 'gene_name "([^"]*)"', 1) AS symbol
  FROM gene_features WHERE regexp_matches(attributes, 'gene_name "')
),
sets AS (SELECT DISTINCT collection, f[1] AS set_name FROM fields WHERE len(f) >= 1)
SELECT s.collection, s.set_name,
       CAST(count(m.symbol) AS BIGINT) AS n_listed,
       CAST(count(u.symbol) AS BIGINT) AS n_in_universe,
       count(u.symbol) BETWEEN 15 AND 500 AS in_window
FROM sets s LEFT JOIN members m ON m.collection = s.collection AND m.set_name = s.set_name AND m.symbol <> ''
LEFT JOIN universe u ON u.symbol = m.symbol
GROUP BY s.collection, s.set_name
"""

MANIFEST_UPSERT = """
SELECT path,
       arg_max(size_bytes, (modified_at, size_bytes)) AS size_bytes,
       max(modified_at) AS modified_at,
       min(modified_at) AS first_seen,
       CAST(count(DISTINCT (size_bytes, modified_at)) AS BIGINT) AS versions
FROM fastq_files GROUP BY path
"""

# Comparisons resolved to their samples, as in COMPARISON_CELLS (needs records and the sheet).
_CELLS = """
comparisons AS (
  SELECT DISTINCT trim(ctrl_cell_type) AS cc, trim(ctrl_group) AS cg,
         trim(treat_cell_type) AS tc, trim(treat_group) AS tg
  FROM contrasts
  WHERE line_no > 2 AND ctrl_cell_type IS NOT NULL AND ctrl_group IS NOT NULL
    AND treat_cell_type IS NOT NULL AND treat_group IS NOT NULL
),
cell_samples AS (SELECT * FROM sheet_kept WHERE sample_id IN (SELECT sample_id FROM records)),
cells AS (
  SELECT cc || '_' || cg || '_vs_' || tc || '_' || tg AS comparison_id, s.sample_id
  FROM comparisons c JOIN cell_samples s
    ON (s.cell_type = c.cc AND s.treatment = c.cg) OR (s.cell_type = c.tc AND s.treatment = c.tg)
)"""

# Median-of-ratios factors per scope ('all' and every comparison).
_SIZE_FACTORS = """
scope_samples AS (
  SELECT 'all' AS scope, sample_id FROM sample_ids
  UNION SELECT comparison_id, sample_id FROM cells
),
scoped AS (SELECT s.scope, c.gene_id, c.sample_id, c.read_count FROM scope_samples s JOIN counts c USING (sample_id)),
used AS (SELECT scope, gene_id, avg(ln(read_count)) AS g FROM scoped GROUP BY scope, gene_id HAVING min(read_count) > 0),
ratios AS (SELECT s.scope, s.sample_id, ln(s.read_count) - u.g AS r FROM scoped s JOIN used u USING (scope, gene_id)),
per_sample AS (SELECT scope, sample_id, exp(median(r)) AS size_factor, count(*) AS n FROM ratios GROUP BY ALL),
factors AS (
  SELECT s.scope, s.sample_id, p.size_factor, CAST(coalesce(p.n, 0) AS BIGINT) AS n_genes_used
  FROM scope_samples s LEFT JOIN per_sample p USING (scope, sample_id)
)"""

SIZE_FACTORS = f"""
WITH {_record_hits('')}, {_SHEET}, {_CELLS}, {_SIZE_FACTORS}
SELECT scope, sample_id, size_factor, n_genes_used FROM factors
"""

NORMALIZED_COUNTS = f"""
WITH {_record_hits('')}, {_SHEET}, {_CELLS}, {_SIZE_FACTORS},
normed AS (
  SELECT s.scope, s.gene_id, s.sample_id, s.read_count / f.size_factor AS norm_count
  FROM scoped s JOIN factors f USING (scope, sample_id)
)
SELECT scope, gene_id, sample_id, norm_count,
       avg(norm_count) OVER (PARTITION BY scope, gene_id) AS base_mean,
       var_samp(norm_count) OVER (PARTITION BY scope, gene_id) AS base_var
FROM normed
"""

QC_ROLLUP = f"""
WITH {_record_hits('')}, {_READS},
reads_part AS (
  SELECT sample_id,
         CAST(count(*) FILTER (WHERE reason <> 'malformed') AS BIGINT) AS raw_reads,
         CAST(count(*) FILTER (WHERE reason = 'ok') AS BIGINT) AS passed_reads
  FROM decided WHERE mate = 1 GROUP BY sample_id
  HAVING count(*) FILTER (WHERE reason <> 'malformed') > 0
),
map_part AS (
  SELECT sample_id, 100.0 * count(*) FILTER (WHERE flag & 4 = 0) / count(*) AS mapped_pct
  FROM records WHERE flag & 256 = 0 GROUP BY sample_id
),
asg_part AS (
  SELECT sample_id, CAST(count(*) FILTER (WHERE status = 'assigned') AS BIGINT) AS assigned,
         100.0 * count(*) FILTER (WHERE status = 'assigned') / count(*) AS assigned_pct
  FROM status GROUP BY sample_id
),
ids AS (SELECT sample_id FROM reads_part UNION SELECT sample_id FROM map_part UNION SELECT sample_id FROM asg_part)
SELECT i.sample_id, r.raw_reads, r.passed_reads, m.mapped_pct, a.assigned, a.assigned_pct
FROM ids i LEFT JOIN reads_part r USING (sample_id) LEFT JOIN map_part m USING (sample_id)
LEFT JOIN asg_part a USING (sample_id)
"""

# The end-to-end runs return the rows of their last table.
COUNT_RUN = COUNT_POSTPROCESS
FULL_RUN = QC_ROLLUP

STREAMING_GENE_COUNTS = f"""
WITH {_record_hits('')}
SELECT gene_id, sample_id, read_count FROM counts WHERE read_count > 0
"""

STREAMING_QC_INGEST = QC_LOG_TABLE

JUNCTION_READS = f"""
WITH {_RECORDS}, {_CIGAR_OPS},
gaps AS (
  SELECT sample_id, rname AS seqname, pos + ref_offset AS intron_start, pos + ref_offset + len - 1 AS intron_end
  FROM walked
  WHERE op = 'N' AND flag & 256 = 0 AND (nh IS NULL OR nh = 1)
),
known AS (
  SELECT DISTINCT seqname, intron_start, intron_end
  FROM ({SPLICE_JUNCTIONS})
)
SELECT g.sample_id, g.seqname, g.intron_start, g.intron_end, CAST(count(*) AS BIGINT) AS n_reads,
       bool_or(k.seqname IS NOT NULL) AS annotated
FROM gaps g LEFT JOIN known k USING (seqname, intron_start, intron_end)
GROUP BY g.sample_id, g.seqname, g.intron_start, g.intron_end
"""
