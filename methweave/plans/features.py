"""Feature engineering stages that turn observed sites into model input."""

from pyspark.sql import DataFrame, SparkSession

from methweave.functions import exprs
from methweave.functions.genome import SAMPLE_SITE
from methweave.functions.methylation import within_max_distance
from methweave.operators import features
from methweave.operators.features import PREDICTORS
from methweave.operators.imputation import usable_sites
from methweave.operators.neighbours import predict_leave_one_out, missing_sites
from methweave.operators.spikes import find_spikes
from methweave.plans import sql
from methweave.plans.study import Study
from methweave.settings import DEFAULTS, NO_LIMIT
from methweave.workspace import materialize

_NEIGHBOUR_COLUMNS = ["b_meth", "f_meth", "b_dist", "f_dist"]


def leave_one_out_errors(spark: SparkSession, study_dir: str) -> DataFrame:
    """Interpolate each usable site from its two neighbours and compute the absolute error against its observed value."""
    errors = predict_leave_one_out(Study(spark, study_dir).linked)
    return errors.selectExpr(
        *SAMPLE_SITE, "avg", *_NEIGHBOUR_COLUMNS, "fast_res", "error"
    )


LEAVE_ONE_OUT_ERRORS_SQL = sql.leave_one_out()


def error_trim(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute each sample's exact error limit and count the sites below it, in total and within the distance limit."""
    errors = materialize(
        leave_one_out_errors(spark, study_dir).selectExpr(
            "sample_id", "b_dist", "f_dist", "error"
        )
    )
    agg_exprs = exprs(
        "count(error) AS n_errors",
        "max(error_limit) AS error_limit",
        "count_if(kept) AS n_kept",
        f"count_if(kept AND {within_max_distance(DEFAULTS.max_distance)}) AS n_within",
    )
    return features.with_error_limit(errors).groupBy("sample_id").agg(*agg_exprs)


_ERRORS_WITH_LIMIT_SQL = f"""
    WITH errors AS (SELECT * FROM ({LEAVE_ONE_OUT_ERRORS_SQL}) WHERE error IS NOT NULL),
         limits AS (SELECT sample_id, {sql.nearest_quantile("error", 0.99)} AS error_limit FROM errors GROUP BY ALL)
    SELECT *, error < error_limit AS kept, greatest(b_dist, f_dist) <= 1000 AS near
    FROM errors JOIN limits USING (sample_id)"""

ERROR_TRIM_SQL = f"""
    SELECT sample_id, count(*) AS n_errors, error_limit, count(*) FILTER (kept) AS n_kept,
           count(*) FILTER (kept AND near) AS n_within
    FROM ({_ERRORS_WITH_LIMIT_SQL}) GROUP BY ALL"""


def correlation_profile(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute the correlation of neighbouring sites by sample and distance bin, with and without the distance limit."""
    errors = materialize(
        leave_one_out_errors(spark, study_dir).selectExpr(
            "sample_id", "avg", *_NEIGHBOUR_COLUMNS, "error"
        )
    )
    limit = DEFAULTS.max_distance
    limit_expr = f"explode(IF({within_max_distance(limit)}, array({limit}, {NO_LIMIT}), array({NO_LIMIT}))) AS max_distance"
    pairs = features.trim_outliers(errors).selectExpr("*", limit_expr)
    return features.correlation_profile(pairs, by=["sample_id", "max_distance"])


CORRELATION_PROFILE_SQL = f"""
    SELECT * FROM (
        SELECT sample_id, max_distance, dist_bin, count(*) AS n_pairs,
               CASE WHEN dist_bin = -1 THEN 0 ELSE {sql.pearson("avg", "f_meth")} END AS corr
        FROM (SELECT *, {sql.distance_bin("f_dist")} AS dist_bin, unnest([1000, 0]) AS max_distance
              FROM ({_ERRORS_WITH_LIMIT_SQL}))
        WHERE kept AND (near OR max_distance = 0)
        GROUP BY sample_id, max_distance, dist_bin)
    WHERE corr IS NOT NULL"""


def _with_predictors_sql(query: str, columns: str) -> str:
    return f"""
        WITH profile AS (SELECT sample_id AS owner, dist_bin, corr FROM ({CORRELATION_PROFILE_SQL})
                         WHERE max_distance = 1000)
        SELECT {columns}, ln(1 + b_dist) AS lg_b_dist, ln(1 + f_dist) AS lg_f_dist,
               ln(1 + b_meth) AS lg_b_meth, ln(1 + f_meth) AS lg_f_meth, b.corr AS b_corr, f.corr AS f_corr
        FROM ({query})
        LEFT JOIN profile b ON b.owner = sample_id AND b.dist_bin = {sql.distance_bin("b_dist")}
        LEFT JOIN profile f ON f.owner = sample_id AND f.dist_bin = {sql.distance_bin("f_dist")}"""


def training_features(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each sample's training set: its usable sites, excluding outliers, with their six predictors."""
    return Study(spark, study_dir).features.training.selectExpr(
        *SAMPLE_SITE, "avg", *_NEIGHBOUR_COLUMNS, *PREDICTORS
    )


TRAINING_FEATURES_SQL = _with_predictors_sql(
    f"SELECT * FROM ({_ERRORS_WITH_LIMIT_SQL}) WHERE kept AND near",
    "sample_id, chr, start_pos, avg, b_meth, f_meth, b_dist, f_dist",
)


def scoring_features(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the six predictors for each missing site with both observed neighbours within the distance limit."""
    study = Study(spark, study_dir)
    missing = missing_sites(study.features.linked, study.sites, DEFAULTS.max_distance)
    return features.with_predictors(missing, study.features.profile).selectExpr(
        *SAMPLE_SITE, *PREDICTORS
    )


SCORING_FEATURES_SQL = _with_predictors_sql(
    f"SELECT * FROM ({sql.neighbours()}) WHERE avg IS NULL AND b_dist <= 1000 AND f_dist <= 1000",
    "sample_id, chr, start_pos",
)


def spike_removal(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the usable sites removed as spikes, with the iteration that removes each one.

    Removal repeats until no site differs from its neighbours by more than 50 percentage points.
    """
    study = Study(spark, study_dir)
    return find_spikes(usable_sites(study.cohort, study.sites))
