"""Fast approximate statistics from mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from methweave.cohort import Cohort
from methweave.functions import array_literal, double_literal, exprs
from methweave.functions.genome import NORMALIZED_CHR, IS_STRANDED, SITE_START
from methweave.settings import DEFAULTS, Settings
from methweave.workspace import materialize

# The relative rank error of an approximate quantile is at most 1 / accuracy.
COVERAGE_ACCURACY = 10_000
ERROR_ACCURACY = 2_000

# A theta sketch keeps the 2 ** DISTINCT_SKETCH_BITS smallest hashes: exact up to that size, about 0.8% error above it.
DISTINCT_SKETCH_BITS = 14
# A Jaccard estimate from 2 ** OVERLAP_SKETCH_BITS hashes has a standard error below 0.008, a sixth of the tolerance.
OVERLAP_SKETCH_BITS = 12
# Samples are paired in blocks, so each sketch is shuffled once per block rather than once per sample pair.
_BLOCK_SAMPLES = 64


def _site_sketch_expr(bits: int) -> str:
    return f"theta_sketch_agg(xxhash64(chr, start_pos), {bits}) AS sketch"


def estimate_coverage_quantiles(
    merged: DataFrame, per_mille: Sequence[int]
) -> DataFrame:
    """Estimate each sample's coverage quantiles, specified in thousandths by ``per_mille``."""
    quantiles = array_literal(double_literal(q / 1000) for q in per_mille)
    estimates_expr = (
        f"percentile_approx(total_coverage, {quantiles}, {COVERAGE_ACCURACY})"
    )
    return (
        merged.groupBy("sample_id")
        .agg(
            *exprs(
                "count(*) AS n_sites",
                f"map_from_arrays({array_literal(per_mille)}, {estimates_expr}) AS estimates",
            )
        )
        .selectExpr("*", "explode(estimates) AS (per_mille, coverage_estimate)")
        .selectExpr("sample_id", "per_mille", "n_sites", "coverage_estimate")
    )


def estimate_error_limit(
    errors: DataFrame, cohort: Cohort, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each sample's error limit and return the exact count of leave-one-out errors below it."""
    errors = materialize(
        errors.filter("error IS NOT NULL").selectExpr("sample_id", "error")
    )
    estimate_expr = f"percentile_approx(error, {double_literal(settings.error_quantile)}, {ERROR_ACCURACY}) AS estimate"
    errors_with_limit = errors.join(
        cohort.lookup(errors.groupBy("sample_id").agg(*exprs(estimate_expr))),
        "sample_id",
    )
    aggs = exprs(
        "count(*) AS n_errors",
        "max(estimate) AS limit_estimate",
        "count_if(error < estimate) AS n_kept",
    )
    return errors_with_limit.groupBy("sample_id").agg(*aggs)


def estimate_distinct_sites(calls: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Estimate the number of distinct sites with reads per sample, per tissue and for the whole cohort.

    The calls are scanned once and never shuffled; tissue and cohort estimates merge the per-sample sketches.
    """
    groups_expr = "map('sample', sample_id, 'tissue', coalesce(tissue, 'unknown'), 'cohort', 'all')"
    estimate_expr = f"theta_sketch_estimate(theta_union_agg(sketch, {DISTINCT_SKETCH_BITS})) AS sites_estimate"
    return (
        calls.filter(f"{IS_STRANDED} AND coverage > 0")
        .selectExpr(
            "sample_id", f"{NORMALIZED_CHR} AS chr", f"{SITE_START} AS start_pos"
        )
        .groupBy("sample_id")
        .agg(*exprs("count(*) AS n_calls", _site_sketch_expr(DISTINCT_SKETCH_BITS)))
        .join(sample_sheet, "sample_id", "left")
        .selectExpr(
            f"explode({groups_expr}) AS (scope, group_name)", "n_calls", "sketch"
        )
        .groupBy("scope", "group_name")
        .agg(*exprs("sum(n_calls) AS n_calls", estimate_expr))
    )


def estimate_sample_overlap(observed: DataFrame, cohort: Cohort) -> DataFrame:
    """Estimate the Jaccard similarity of the observed sites for each pair of samples."""
    blocks = materialize(
        observed.groupBy("sample_id")
        .agg(*exprs("count(*) AS n", _site_sketch_expr(OVERLAP_SKETCH_BITS)))
        .join(cohort.lookup(cohort.roster()), "sample_id")
        .groupBy(*exprs(f"slot div {_BLOCK_SAMPLES} AS block"))
        .agg(*exprs("collect_list(struct(slot, sample_id, n, sketch)) AS members"))
    )
    n_blocks = len(cohort.sample_ids) // _BLOCK_SAMPLES + 1
    block_b_expr = f"explode(sequence(block, {n_blocks - 1})) AS block_b"
    block_a_expr = "explode(sequence(0, block)) AS block_a"
    block_pairs = blocks.selectExpr(
        "block AS block_a", block_b_expr, "members AS members_a"
    ).join(
        blocks.selectExpr(block_a_expr, "block AS block_b", "members AS members_b"),
        ["block_a", "block_b"],
    )

    # Restrict the intersection to the hashes retained by the union sketch, so the estimate cannot exceed 1.
    union_expr = f"theta_union(a.sketch, b.sketch, {OVERLAP_SKETCH_BITS})"
    intersection_expr = (
        f"theta_intersection(theta_intersection(a.sketch, b.sketch), {union_expr})"
    )
    jaccard_expr = f"theta_sketch_estimate({intersection_expr}) / theta_sketch_estimate({union_expr}) AS jaccard_estimate"
    return (
        block_pairs.selectExpr("explode(members_a) AS a", "members_b")
        .selectExpr("a", "explode(members_b) AS b")
        .filter("a.slot < b.slot")
        .selectExpr(
            "a.sample_id AS sample_a",
            "b.sample_id AS sample_b",
            "a.n AS n_a",
            "b.n AS n_b",
            jaccard_expr,
        )
    )
