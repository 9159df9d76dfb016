"""Quality control reports for a study under the default settings."""

from pyspark.sql import DataFrame, SparkSession

from methweave.operators.imputation import align_cohort
from methweave.operators.strands import merge_strands
from methweave.plans import sql
from methweave.plans.preparation import COVERAGE_CAP_SQL
from methweave.plans.study import Study
from methweave.reports import quality
from methweave.settings import NO_LIMIT, Settings


def sample_qc_funnel(spark: SparkSession, study_dir: str) -> DataFrame:
    """Count the sites retained, dropped and imputed at each stage of the default pipeline, per sample."""
    study = Study(spark, study_dir)
    return quality.qc_funnel(study.cohort, study.sites)


SAMPLE_QC_FUNNEL_SQL = f"""
    WITH calls AS (SELECT sample_id, count(*) AS n_calls FROM (SELECT DISTINCT * FROM meth_calls) GROUP BY ALL),
         filtered AS (SELECT sample_id, n_calls, count(total_coverage) AS n_sites,
                             count(*) FILTER (total_coverage < 10) AS n_low,
                             count(*) FILTER (total_coverage >= 10 AND total_coverage >= cap) AS n_capped,
                             count(*) FILTER (total_coverage >= 10 AND total_coverage < cap) AS n_observed
                      FROM calls LEFT JOIN ({sql.merged_sites()}) USING (sample_id)
                      LEFT JOIN (SELECT sample_id, cap FROM ({COVERAGE_CAP_SQL})) USING (sample_id) GROUP BY ALL)
    SELECT filtered.*, count(*) FILTER (NOT is_imputed) AS n_used, count(*) FILTER (is_imputed) AS n_imputed,
           (SELECT count(*) FROM ({sql.SITES})) - count(is_imputed) AS n_unfilled
    FROM filtered LEFT JOIN ({sql.imputed()}) USING (sample_id) GROUP BY 1, 2, 3, 4, 5, 6"""


def coverage_histogram(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each sample's full coverage distribution to assess sequencing depth and choose thresholds."""
    return quality.coverage_histogram(merge_strands(Study(spark, study_dir).calls))


COVERAGE_HISTOGRAM_SQL = f"""
    SELECT *, (sum(n_sites) OVER (PARTITION BY sample_id ORDER BY total_coverage DESC))::BIGINT AS n_at_least,
           n_at_least / sum(n_sites) OVER (PARTITION BY sample_id) AS share_at_least
    FROM (SELECT sample_id, total_coverage, count(*) AS n_sites FROM ({sql.merged_sites()}) GROUP BY ALL)"""


def strand_concordance(spark: SparkSession, study_dir: str) -> DataFrame:
    """Measure the agreement between each sample's two strands to check whether merging them is valid."""
    return quality.strand_concordance(Study(spark, study_dir).calls)


STRAND_CONCORDANCE_SQL = f"""
    SELECT sample_id, count(*) AS n_pairs, avg(p.avg) AS mean_plus, avg(m.avg) AS mean_minus,
           avg(abs(p.avg - m.avg)) AS mean_abs_diff, {sql.pearson("p.avg", "m.avg")} AS corr
    FROM ({sql.merged_sites(sql.ALL_CALLS + " WHERE strand = '+'")}) p
    JOIN ({sql.merged_sites(sql.ALL_CALLS + " WHERE strand = '-'")}) m USING (sample_id, chr, start_pos)
    WHERE p.total_coverage >= 10 AND m.total_coverage >= 10 GROUP BY sample_id"""


def chromosome_dosage(spark: SparkSession, study_dir: str) -> DataFrame:
    """Normalize each chromosome's depth by the sample's autosomal median to detect chromosome loss and check sex."""
    study = Study(spark, study_dir)
    return quality.chromosome_dosage(study.cohort, study.catalogue)


CHROMOSOME_DOSAGE_SQL = f"""
    WITH reads AS (SELECT sample_id, {sql.BARE_CHR} AS chr, start_pos - coalesce(strand = '-', false)::INT AS start_pos,
                          sum(coverage) AS n_reads
                   FROM (SELECT DISTINCT * FROM meth_calls) GROUP BY 1, 2, 3)
    SELECT *,
           mean_coverage / median(mean_coverage) FILTER (chr NOT IN ('X', 'Y') AND mean_coverage > 0) OVER w AS dosage
    FROM (SELECT sample_id, chr, count(*) AS n_sites, avg(coalesce(n_reads, 0)) AS mean_coverage
          FROM (SELECT DISTINCT unnest((SELECT list(sample_id) FROM ({sql.SAMPLES}))) AS sample_id, * FROM cpg_sites)
          LEFT JOIN reads USING (sample_id, chr, start_pos) GROUP BY ALL)
    WINDOW w AS (PARTITION BY sample_id)"""


def sample_sex_check(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compare each sample's sex, inferred from Y chromosome depth, with its donor's recorded sex.

    A mismatch suggests a sample swap or a data entry error.
    """
    study = Study(spark, study_dir)
    return quality.sex_check(
        chromosome_dosage(spark, study_dir), study.sample_sheet, study.donor_sheet
    )


def imputation_yield(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute completeness per sample and chromosome, before and after imputation."""
    study = Study(spark, study_dir)
    return quality.imputation_yield(study.imputed, study.cohort, study.sites)


IMPUTATION_YIELD_SQL = f"""
    SELECT *, n_observed / n_eligible AS share_before, (n_observed + n_imputed) / n_eligible AS share_after
    FROM (SELECT sample_id, chr, count(*) AS n_eligible, count(avg) AS n_observed,
                 count(*) FILTER (avg IS NULL AND b_dist <= 1000 AND f_dist <= 1000) AS n_imputed
          FROM ({sql.neighbours()}) GROUP BY ALL)"""


def gap_runs(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find each sample's runs of consecutive missing sites and count the imputable sites in each run."""
    study = Study(spark, study_dir)
    return quality.gap_runs(
        align_cohort(study.cohort, study.sites, Settings(max_distance=NO_LIMIT))
    )


GAP_RUNS_SQL = f"""
    SELECT sample_id, chr, min(start_pos) AS first_pos, max(start_pos) AS last_pos, count(*) AS n_sites,
           max(f_start - b_start) AS flank_distance, count(*) FILTER (b_dist <= 1000 AND f_dist <= 1000) AS n_imputable
    FROM (SELECT *, count(avg) OVER (PARTITION BY sample_id, chr ORDER BY start_pos) AS run FROM ({sql.neighbours()}))
    WHERE avg IS NULL GROUP BY sample_id, chr, run"""


def site_missingness(spark: SparkSession, study_dir: str) -> DataFrame:
    """Count the samples in which each eligible site is observed, imputed or missing, to find systematic dropouts."""
    study = Study(spark, study_dir)
    return quality.site_missingness(study.imputed, study.cohort, study.sites)


SITE_MISSINGNESS_SQL = f"""
    SELECT chr, start_pos, count(*) FILTER (NOT is_imputed) AS n_observed, count(*) FILTER (is_imputed) AS n_imputed,
           (SELECT count(*) FROM ({sql.SAMPLES})) - count(is_imputed) AS n_unfilled,
           avg(avg) FILTER (NOT is_imputed) AS mean_observed, avg(avg) FILTER (is_imputed) AS mean_imputed
    FROM ({sql.SITES}) LEFT JOIN ({sql.imputed()}) USING (chr, start_pos) GROUP BY chr, start_pos"""


def value_distribution(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute histograms of each sample's observed and imputed values to show how much imputation smooths extremes."""
    return quality.value_distribution(Study(spark, study_dir).imputed)


VALUE_DISTRIBUTION_SQL = f"""
    SELECT *, n_sites / sum(n_sites) OVER (PARTITION BY sample_id, is_imputed) AS share
    FROM (SELECT sample_id, is_imputed, least(floor(avg / 10 + 1e-9), 9)::INT AS band, count(*) AS n_sites
          FROM ({sql.imputed()}) GROUP BY ALL)"""
