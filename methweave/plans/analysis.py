"""Downstream analyses of a study imputed with the default settings."""

from pyspark.sql import DataFrame, SparkSession

from methweave.operators.segments import segment_methylation
from methweave.plans import sql
from methweave.plans.study import Study
from methweave.reports import analysis
from methweave.reports.mixtures import estimate_tissue_mixtures
from methweave.sources.parquet import write_table

# Subdirectory of the matrix output that maps each index of ``avgs`` to its sample.
SAMPLE_ORDER_FOLDER = "_sample_order"


def cohort_matrix(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the site-by-sample matrix, partitioned by chromosome, along with its sample order; return the matrix."""
    study = Study(spark, study_dir)
    output_path = study.output(output_dir, "matrix")
    matrix = write_table(
        analysis.cohort_matrix(study.imputed, study.cohort), output_path, split_by="chr"
    )
    study.cohort.roster().write.parquet(f"{output_path}/{SAMPLE_ORDER_FOLDER}")
    return matrix


COHORT_MATRIX_SQL = f"""
    SELECT chr, start_pos, count(value) AS n_values, count(value) - count(avg) AS n_imputed,
           list(value ORDER BY sample_id) AS avgs
    FROM (SELECT *, coalesce(avg, CASE WHEN b_dist <= 1000 AND f_dist <= 1000 THEN {sql.INTERPOLATION_EXPR} END) AS value
          FROM ({sql.neighbours()}))
    GROUP BY chr, start_pos HAVING count(value) > 0"""


def sample_correlation(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute pairwise correlations between imputed samples to detect swaps, duplicates and outliers."""
    study = Study(spark, study_dir)
    return analysis.sample_correlation(study.imputed, study.cohort)


SAMPLE_CORRELATION_SQL = f"""
    WITH sites AS ({sql.imputed()})
    SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_sites,
           avg(abs(a.avg - b.avg)) AS mean_abs_diff, {sql.pearson("a.avg", "b.avg")} AS corr
    FROM sites a JOIN sites b USING (chr, start_pos) WHERE a.sample_id < b.sample_id GROUP BY 1, 2"""


def region_methylation(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate each sample's methylation over CpG islands, promoters and all other annotated regions."""
    study = Study(spark, study_dir)
    return analysis.region_methylation(study.imputed, study.regions)


REGION_METHYLATION_SQL = f"""
    SELECT sample_id, region_id, kind, count(*) FILTER (NOT is_imputed) AS n_observed,
           count(*) FILTER (is_imputed) AS n_imputed, avg(avg) FILTER (NOT is_imputed) AS mean_observed,
           avg(avg) AS mean_all
    FROM ({sql.imputed()}) s
    JOIN genome_regions r ON s.chr = r.chr AND s.start_pos >= r.start_pos AND s.start_pos < r.end_pos
    GROUP BY 1, 2, 3"""


def most_variable_sites(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the 100 sites with the highest methylation variance across the imputed cohort."""
    study = Study(spark, study_dir)
    return analysis.most_variable_sites(study.imputed, study.cohort, top=100)


MOST_VARIABLE_SITES_SQL = f"""
    SELECT chr, start_pos, (row_number() OVER (ORDER BY round(variance, 6) DESC, chr, start_pos))::INT AS site_rank,
           n_samples, mean_avg, variance
    FROM (SELECT chr, start_pos, count(*) AS n_samples, avg(avg) AS mean_avg, var_samp(avg) AS variance
          FROM ({sql.imputed()}) GROUP BY ALL)
    WHERE n_samples >= 2 AND 2 * n_samples >= (SELECT count(*) FROM ({sql.SAMPLES}))
    QUALIFY site_rank <= 100"""


def group_differences(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compare cases with controls at each site of the imputed cohort using Welch's t-statistic."""
    study = Study(spark, study_dir)
    return analysis.group_differences(study.imputed, study.cohort, study.sample_sheet)


GROUP_DIFFERENCES_SQL = f"""
    SELECT * EXCLUDE (spread), CASE WHEN spread >= 1e-6 THEN (mean_case - mean_control) / spread END AS t_stat
    FROM (SELECT chr, start_pos, count(x) AS n_case, count(y) AS n_control, avg(x) AS mean_case,
                 avg(y) AS mean_control, sqrt(var_samp(x) / count(x) + var_samp(y) / count(y)) AS spread
          FROM (SELECT chr, start_pos, CASE WHEN lower(trim(study_group, ' ')) = 'case' THEN avg END AS x,
                       CASE WHEN lower(trim(study_group, ' ')) = 'control' THEN avg END AS y
                FROM ({sql.imputed()}) JOIN sample_sheet USING (sample_id))
          GROUP BY chr, start_pos)
    WHERE n_case >= 2 AND n_control >= 2"""


def differential_regions(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find regions of three or more nearby sites where cases differ from controls in the same direction."""
    return analysis.differential_regions(
        group_differences(spark, study_dir), min_t=2.0, max_gap=1000, min_sites=3
    )


DIFFERENTIAL_REGIONS_SQL = f"""
    SELECT chr, min(start_pos) AS first_pos, max(start_pos) AS last_pos, count(*) AS n_sites,
           avg(mean_case - mean_control) AS mean_difference, sum(t_stat) AS total_t_stat
    FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY chr ORDER BY start_pos) AS run
          FROM (SELECT *, lag(direction) OVER w = direction AND start_pos - lag(start_pos) OVER w <= 1000 AS continues
                FROM (SELECT *, if(abs(t_stat) >= 2, sign(t_stat), 0) AS direction FROM ({GROUP_DIFFERENCES_SQL}))
                WINDOW w AS (PARTITION BY chr ORDER BY start_pos)))
    WHERE direction <> 0 GROUP BY chr, run HAVING count(*) >= 3"""


def sample_components(spark: SparkSession, study_dir: str) -> DataFrame:
    """Project the imputed samples onto the first three principal components to reveal tissue and batch effects."""
    study = Study(spark, study_dir)
    return analysis.sample_components(study.imputed, study.cohort, n_components=3)


def methylation_segments(spark: SparkSession, study_dir: str) -> DataFrame:
    """Segment each imputed sample into low- and high-methylation regions, tolerating isolated noisy sites."""
    return segment_methylation(Study(spark, study_dir).imputed, max_gap=1000)


def tissue_deconvolution(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate each imputed sample's tissue proportions, using the other samples as the reference.

    Use this to identify the tissue of origin and detect contamination.
    """
    study = Study(spark, study_dir)
    return estimate_tissue_mixtures(study.imputed, study.sample_sheet)
