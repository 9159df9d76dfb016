"""Preprocessing stages: strand merging, coverage filtering, eligible site selection and neighbour lookup."""

from pyspark.sql import DataFrame, SparkSession

from methweave.operators import coverage
from methweave.operators.imputation import align_cohort
from methweave.operators.neighbours import observed_as_own_neighbours
from methweave.operators.strands import merge_strands
from methweave.plans import sql
from methweave.plans.study import Study
from methweave.settings import NO_LIMIT, Settings
from methweave.sources.parquet import write_table


def strand_collapse(spark: SparkSession, study_dir: str) -> DataFrame:
    """Merge both strands into one coverage-weighted value per sample and site."""
    return merge_strands(Study(spark, study_dir).calls)


STRAND_COLLAPSE_SQL = sql.merged_sites()


def coverage_cap(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each sample's coverage cap (the threshold for read pile-ups) and count the sites at or above it."""
    counts = coverage.coverage_counts(merge_strands(Study(spark, study_dir).calls))
    return coverage.coverage_summary(counts).select(
        "sample_id", "n_sites", "cap", "n_capped"
    )


COVERAGE_CAP_SQL = f"""
    WITH sites AS ({sql.merged_sites()}),
         caps AS (SELECT sample_id, {sql.nearest_quantile("total_coverage", 0.999)} AS cap FROM sites GROUP BY ALL)
    SELECT sample_id, count(*) AS n_sites, cap, count(*) FILTER (total_coverage >= cap) AS n_capped
    FROM sites JOIN caps USING (sample_id) GROUP BY ALL"""


def observed_sites(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the strand-merged sites that pass the coverage filter, before the join with the catalogue."""
    return coverage.observed_sites(Study(spark, study_dir).cohort)


OBSERVED_SITES_SQL = sql.observed()


def observed_calls_unmerged(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the individual calls that pass the coverage filter, for data that is unstranded or was merged upstream."""
    return coverage.observed_sites(
        Study(spark, study_dir).cohort, Settings(merge_strands=False)
    )


_UNMERGED_CALLS_SQL = f"""
    SELECT sample_id, {sql.BARE_CHR} AS chr, start_pos, strand, coverage AS total_coverage, percent_methylated AS avg
    FROM (SELECT DISTINCT * FROM meth_calls)"""

OBSERVED_CALLS_UNMERGED_SQL = f"""
    SELECT * FROM ({sql.observed(_UNMERGED_CALLS_SQL)}) WHERE avg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sample_id, chr, start_pos
                               ORDER BY total_coverage DESC, avg DESC, strand NULLS LAST) = 1"""


def eligible_sites(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue, excluding sex chromosomes and blacklisted positions, and return the written table."""
    study = Study(spark, study_dir)
    return write_table(study.sites, study.output(output_dir, "eligible-sites"))


ELIGIBLE_SITES_SQL = sql.SITES


def site_neighbours(spark: SparkSession, study_dir: str) -> DataFrame:
    """For each sample and eligible site, find the nearest observed site at or before it and at or after it."""
    study = Study(spark, study_dir)
    return observed_as_own_neighbours(
        align_cohort(study.cohort, study.sites, Settings(max_distance=NO_LIMIT))
    )


SITE_NEIGHBOURS_SQL = sql.neighbours()
