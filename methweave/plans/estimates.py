"""Approximate study statistics for quick checks on large datasets."""

from pyspark.sql import DataFrame, SparkSession

from methweave.operators.coverage import observed_sites
from methweave.operators.neighbours import predict_leave_one_out
from methweave.operators.strands import merge_strands
from methweave.plans.study import Study
from methweave.reports import estimates


def approx_coverage_quantiles(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate each sample's median and upper coverage quantiles, including the coverage cap."""
    return estimates.estimate_coverage_quantiles(
        merge_strands(Study(spark, study_dir).calls), (500, 900, 990, 999)
    )


def approx_error_limit(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate each sample's error limit in a single pass, and the number of training sites it would retain."""
    study = Study(spark, study_dir)
    return estimates.estimate_error_limit(
        predict_leave_one_out(study.linked), study.cohort
    )


def approx_distinct_sites(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the number of distinct sites per sample, per tissue and for the whole cohort."""
    study = Study(spark, study_dir)
    return estimates.estimate_distinct_sites(study.calls, study.sample_sheet)


def approx_sample_overlap(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the pairwise overlap of samples' observed sites. Comparisons outside the overlap rely on imputation."""
    study = Study(spark, study_dir)
    return estimates.estimate_sample_overlap(observed_sites(study.cohort), study.cohort)
