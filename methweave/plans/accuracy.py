"""Queries that evaluate imputation accuracy."""

from pyspark.sql import DataFrame, SparkSession

from methweave.operators.imputation import interpolate_cohort, usable_sites
from methweave.operators.neighbours import predict_leave_one_out
from methweave.plans import sql
from methweave.plans.study import Study
from methweave.reports import accuracy, analysis

MIN_COVERAGES = (1, 5, 10, 20, 30)
MAX_DISTANCES = (50, 200, 500, 1000, 2000, 5000, 0)
DEPTH_DIVISORS = (2, 4, 8)
HOLDOUT_BLOCK_BASES = 500


def min_coverage_sweep(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each sample's observed site count and interpolation error at each minimum coverage threshold."""
    study = Study(spark, study_dir)
    return accuracy.min_coverage_sweep(study.cohort, study.sites, MIN_COVERAGES)


MIN_COVERAGE_SWEEP_SQL = " UNION ALL ".join(
    f"""
    SELECT sample_id, {min_coverage} AS min_coverage, n_observed, n_imputed, coalesce(n_tested, 0) AS n_tested, mae
    FROM (SELECT sample_id, count(*) FILTER (NOT is_imputed) AS n_observed, count(*) FILTER (is_imputed) AS n_imputed
          FROM ({sql.SAMPLES}) LEFT JOIN ({sql.imputed_calls(sql.ALL_CALLS, min_coverage=min_coverage)}) USING (sample_id)
          GROUP BY ALL)
    LEFT JOIN (SELECT sample_id, count(*) AS n_tested, avg(error) AS mae
               FROM ({sql.leave_one_out(sql.observed(min_coverage=min_coverage))})
               WHERE b_dist <= 1000 AND f_dist <= 1000 GROUP BY ALL) USING (sample_id)"""
    for min_coverage in MIN_COVERAGES
)


def max_distance_sweep(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each sample's imputed site count and interpolation error at each distance limit (0 means no limit)."""
    study = Study(spark, study_dir)
    return accuracy.max_distance_sweep(study.cohort, study.sites, MAX_DISTANCES)


MAX_DISTANCE_SWEEP_SQL = f"""
    WITH flanked AS (SELECT sample_id, b_dist, f_dist, NULL AS error, true AS missing
                     FROM ({sql.neighbours()}) WHERE avg IS NULL
                     UNION ALL SELECT sample_id, b_dist, f_dist, error, false FROM ({sql.leave_one_out()}))
    SELECT sample_id, max_distance, count(*) FILTER (reached AND missing) AS n_imputed,
           count(error) FILTER (reached) AS n_tested, avg(error) FILTER (reached) AS mae,
           sqrt(avg(error * error) FILTER (reached)) AS rmse
    FROM (SELECT *, b_dist + f_dist > 0 AND (max_distance = 0 OR greatest(b_dist, f_dist) <= max_distance) AS reached
          FROM (SELECT *, unnest({list(MAX_DISTANCES)}) AS max_distance FROM ({sql.SAMPLES}))
          LEFT JOIN flanked USING (sample_id))
    GROUP BY sample_id, max_distance"""


def error_by_distance(spark: SparkSession, study_dir: str) -> DataFrame:
    """Aggregate the cohort's interpolation error by the binned distances to both neighbours."""
    return accuracy.error_by_distance(
        predict_leave_one_out(Study(spark, study_dir).linked)
    )


ERROR_BY_DISTANCE_SQL = f"""
    SELECT {sql.distance_bin("least(b_dist, f_dist)")} AS near_bin,
           {sql.distance_bin("greatest(b_dist, f_dist)")} AS far_bin,
           count(*) AS n_sites, avg(error) AS mae, sqrt(avg(error * error)) AS rmse
    FROM ({sql.leave_one_out()}) WHERE error IS NOT NULL GROUP BY 1, 2"""


def imputation_uncertainty(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each interpolated value with its sample's leave-one-out RMSE at similar neighbour distances."""
    study = Study(spark, study_dir)
    return accuracy.imputation_uncertainty(study.cohort, study.sites)


_DISTANCE_BUCKET_SQL = (
    "floor(log2(greatest(b_dist * f_dist // (b_dist + f_dist), 1))) AS remoteness"
)

IMPUTATION_UNCERTAINTY_SQL = f"""
    SELECT sample_id, chr, start_pos, {sql.INTERPOLATION_EXPR} AS avg, coalesce(n_tested, 0) AS n_tested, expected_rmse
    FROM (SELECT *, {_DISTANCE_BUCKET_SQL} FROM ({sql.neighbours()}) WHERE avg IS NULL AND b_dist <= 1000 AND f_dist <= 1000)
    LEFT JOIN (SELECT sample_id, {_DISTANCE_BUCKET_SQL}, count(*) AS n_tested, sqrt(avg(error * error)) AS expected_rmse
               FROM ({sql.leave_one_out()}) WHERE b_dist <= 1000 AND f_dist <= 1000 GROUP BY ALL)
    USING (sample_id, remoteness)"""


def block_holdout_accuracy(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each sample's interpolation error when 500-base blocks are held out."""
    study = Study(spark, study_dir)
    return accuracy.block_holdout_accuracy(
        usable_sites(study.cohort, study.sites), HOLDOUT_BLOCK_BASES
    )


BLOCK_HOLDOUT_ACCURACY_SQL = f"""
    WITH usable AS (SELECT *, start_pos // {HOLDOUT_BLOCK_BASES} * {HOLDOUT_BLOCK_BASES} AS block_start,
                           block_start + {HOLDOUT_BLOCK_BASES} AS block_end
                    FROM ({sql.observed()}) SEMI JOIN ({sql.SITES}) USING (chr, start_pos)),
         flanked AS (
            SELECT s.sample_id, s.avg, b.avg AS b_meth, f.avg AS f_meth,
                   s.start_pos - b.start_pos AS b_dist, f.start_pos - s.start_pos AS f_dist
            FROM usable s
            ASOF LEFT JOIN usable b ON s.sample_id = b.sample_id AND s.chr = b.chr AND s.block_start > b.start_pos
            ASOF LEFT JOIN usable f ON s.sample_id = f.sample_id AND s.chr = f.chr AND s.block_end <= f.start_pos)
    SELECT sample_id, count(*) AS n_hidden, count(miss) AS n_filled, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT *, CASE WHEN b_dist <= 1000 AND f_dist <= 1000 THEN {sql.INTERPOLATION_EXPR} - avg END AS miss FROM flanked)
    GROUP BY sample_id"""


def low_depth_accuracy(spark: SparkSession, study_dir: str) -> DataFrame:
    """Evaluate imputation after downsampling each sample to 1/2, 1/4 and 1/8 of its read depth."""
    study = Study(spark, study_dir)
    return accuracy.low_depth_accuracy(study.cohort, study.sites, DEPTH_DIVISORS)


LOW_DEPTH_ACCURACY_SQL = " UNION ALL ".join(f"""
    SELECT sample_id, {divisor} AS divisor, count(start_pos) AS n_lost, count(miss) AS n_recovered,
           avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM ({sql.SAMPLES}) LEFT JOIN (
        SELECT sample_id, start_pos, thin.avg - deep.avg AS miss
        FROM (SELECT * FROM ({sql.observed()}) SEMI JOIN ({sql.SITES}) USING (chr, start_pos)) deep
        LEFT JOIN ({sql.imputed(sql.neighbours(sql.observed(sql.merged_sites(divisor=divisor))))}) thin
            USING (sample_id, chr, start_pos)
        WHERE thin.is_imputed IS DISTINCT FROM false) USING (sample_id)
    GROUP BY sample_id""" for divisor in DEPTH_DIVISORS)


def replicate_concordance(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compare each sample's imputed and observed values with those observed in a replicate of the same specimen."""
    study = Study(spark, study_dir)
    replicates = analysis.find_replicates(study.cohort, study.sample_sheet)
    return analysis.replicate_concordance(
        interpolate_cohort(study.cohort.only(replicates), study.sites), replicates
    )


REPLICATE_CONCORDANCE_SQL = f"""
    WITH sites AS (SELECT * FROM ({sql.imputed()}) JOIN sample_sheet USING (sample_id))
    SELECT a.sample_id, b.sample_id AS replicate_id, a.is_imputed, count(*) AS n_sites,
           avg(abs(a.avg - b.avg)) AS mae, {sql.pearson("a.avg", "b.avg")} AS corr
    FROM sites a JOIN sites b USING (donor_id, tissue, chr, start_pos)
    WHERE a.sample_id <> b.sample_id AND NOT b.is_imputed GROUP BY 1, 2, 3"""
