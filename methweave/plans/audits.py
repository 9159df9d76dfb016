"""Data quality checks to run on a study's input before imputation."""

from pyspark.sql import DataFrame, SparkSession

from methweave.operators.coverage import observed_sites
from methweave.plans import sql
from methweave.plans.study import Study
from methweave.reports import audits
from methweave.sources.parquet import write_table

# Directory within an archived delivery that holds the samples to impute.
INBOX = "inbox"

# Each archived line with its sample ID (null if the pipeline ignores the file), parsed fields and validation error.
VALIDATED_LINES_SQL = r"""
    SELECT *, CASE WHEN content = '' THEN NULL
                   WHEN len(f) < 11 THEN 'too_few_fields'
                   WHEN f[1] = '' THEN 'bad_chr'
                   WHEN NOT (f[2] SIMILAR TO '[0-9]{1,18}' AND f[3] SIMILAR TO '[0-9]{1,18}') THEN 'bad_position'
                   WHEN NOT f[10] SIMILAR TO '[0-9]{0,18}' THEN 'bad_coverage'
                   WHEN NOT f[11] SIMILAR TO '([0-9]{1,18}(\.[0-9]+)?)?' THEN 'bad_percent' END AS reason
    FROM (SELECT *, nullif(regexp_extract(file_path, '^inbox/([^./][^/]*)\.bed$', 1), '') AS sample_id,
                 line_no = min(line_no) OVER (PARTITION BY file_path) AS is_first,
                 regexp_replace(line_text, '\r$', '') AS content, string_split(content, chr(9)) AS f
          FROM bed_lines)"""


def bed_quarantine(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archived delivery's malformed lines and their rejection reasons to a quarantine table and return it."""
    study = Study(spark, study_dir)
    return write_table(
        audits.find_malformed_lines(study.bed_lines, INBOX),
        study.output(output_dir, "quarantine"),
    )


BED_QUARANTINE_SQL = f"""
    SELECT file_path, line_no, line_text, reason FROM ({VALIDATED_LINES_SQL})
    WHERE sample_id IS NOT NULL AND NOT is_first AND reason IS NOT NULL"""


def bed_file_manifest(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report the ingestion status each file in the archived delivery would get: accepted, rejected, ignored or empty."""
    return audits.build_file_manifest(Study(spark, study_dir).bed_lines, INBOX)


BED_FILE_MANIFEST_SQL = f"""
    SELECT file_path, n_lines,
           CASE WHEN sample_id IS NULL THEN 'ignored' WHEN malformed > 0 THEN 'rejected'
                WHEN calls = 0 THEN 'empty' ELSE 'accepted' END AS status,
           sample_id, if(sample_id IS NULL, NULL, calls) AS n_calls,
           if(sample_id IS NULL, NULL, malformed) AS n_malformed,
           if(sample_id IS NULL, NULL, lost) AS first_line_is_call
    FROM (SELECT file_path, sample_id, count(*) AS n_lines,
                 count(*) FILTER (NOT is_first AND content <> '' AND reason IS NULL) AS calls,
                 count(reason) FILTER (NOT is_first) AS malformed,
                 bool_or(is_first AND content <> '' AND reason IS NULL) AS lost
          FROM ({VALIDATED_LINES_SQL}) GROUP BY ALL)"""


def calls_audit(spark: SparkSession, study_dir: str) -> DataFrame:
    """Count each sample's duplicate and conflicting calls, and those with an invalid length, strand or value."""
    return audits.audit_calls(Study(spark, study_dir).calls)


CALLS_AUDIT_SQL = f"""
    SELECT sample_id, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeated,
           count(*) FILTER (rival = 2) AS n_conflicts,
           count(*) FILTER (end_pos <> start_pos + 1) AS n_not_one_base,
           count(*) FILTER (strand IS NULL OR strand NOT IN ('+', '-')) AS n_unknown_strand,
           count(*) FILTER (coverage IS NULL OR coverage = 0) AS n_no_coverage,
           count(*) FILTER (percent_methylated IS NULL) AS n_null_percent,
           count(*) FILTER (percent_methylated > 100) AS n_over_100
    FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, {sql.BARE_CHR}, start_pos, strand) AS rival
          FROM (SELECT *, count(*) AS copies FROM meth_calls GROUP BY ALL))
    GROUP BY sample_id"""


def chromosome_name_audit(spark: SparkSession, study_dir: str) -> DataFrame:
    """List each sample's raw chromosome names and flag those with no match in the catalogue after normalization."""
    study = Study(spark, study_dir)
    return audits.audit_chromosome_names(study.calls, study.catalogue)


CHROMOSOME_NAME_AUDIT_SQL = f"""
    SELECT *, CASE WHEN bare_chr IN ('X', 'Y') THEN 'excluded'
                   WHEN bare_chr IN (SELECT chr FROM cpg_sites) THEN 'known' ELSE 'unknown' END AS status
    FROM (SELECT sample_id, chr, {sql.BARE_CHR} AS bare_chr, count(*) AS n_rows FROM meth_calls GROUP BY ALL)"""


def catalogue_audit(spark: SparkSession, study_dir: str) -> DataFrame:
    """Reconcile the catalogue with the blacklist and count the sites too isolated to impute, per chromosome."""
    study = Study(spark, study_dir)
    return audits.audit_catalogue(study.catalogue, study.blacklist)


CATALOGUE_AUDIT_SQL = f"""
    WITH listed AS (SELECT DISTINCT chr, start_pos FROM site_blacklist),
         sites AS (SELECT DISTINCT chr, start_pos FROM cpg_sites),
         overlap AS (SELECT coalesce(s.chr, l.chr) AS chr, count(s.start_pos) AS n_sites,
                            count(s.start_pos + l.start_pos) AS n_blacklisted,
                            count(l.start_pos) FILTER (s.start_pos IS NULL) AS n_unmatched
                     FROM sites s FULL JOIN listed l ON s.chr = l.chr AND s.start_pos = l.start_pos GROUP BY 1),
         gaps AS (SELECT chr, start_pos - lag(start_pos) OVER w AS b, lead(start_pos) OVER w - start_pos AS f
                  FROM ({sql.SITES}) WINDOW w AS (PARTITION BY chr ORDER BY start_pos))
    SELECT overlap.*, count(gaps.chr) AS n_eligible, max(f) AS max_gap,
           count(gaps.chr) FILTER (NOT coalesce(b <= 1000 AND f <= 1000, false)) AS n_isolated
    FROM overlap LEFT JOIN gaps ON gaps.chr = overlap.chr WHERE overlap.chr IS NOT NULL GROUP BY ALL"""


def off_catalogue_sites(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find positions that pass the coverage filter but are dropped because they are not in the catalogue."""
    study = Study(spark, study_dir)
    return audits.find_off_catalogue_sites(
        observed_sites(study.cohort), study.catalogue
    )


OFF_CATALOGUE_SITES_SQL = f"""
    SELECT chr, start_pos, count(*) AS n_samples, sum(total_coverage)::BIGINT AS total_coverage, avg(avg) AS mean_avg
    FROM ({sql.observed()}) ANTI JOIN cpg_sites USING (chr, start_pos) GROUP BY chr, start_pos"""
