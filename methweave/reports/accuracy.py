"""Reports on interpolation accuracy and the accuracy/yield trade-off of its thresholds."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from methweave.cohort import Cohort
from methweave.functions import array_literal, exprs
from methweave.functions.genome import SAMPLE_SITE, SITE
from methweave.functions.methylation import (
    INTERPOLATION_EXPR,
    distance_bin,
    within_max_distance,
)
from methweave.functions.stats import error_metrics
from methweave.operators.coverage import (
    coverage_counts,
    coverage_summary,
    observed_sites,
    passes_coverage_filter,
)
from methweave.operators.imputation import align_cohort, tiles_to_link, usable_sites
from methweave.operators.neighbours import (
    align_to_catalogue,
    partition_by_tile,
    is_short_range,
    link_neighbours,
    link_within_tiles,
    drop_overlap_rows,
)
from methweave.operators.strands import normalize_stranded_calls
from methweave.settings import DEFAULTS, NO_LIMIT, Settings
from methweave.workspace import materialize_lookup_table, materialize


def min_coverage_sweep(
    cohort: Cohort,
    sites: DataFrame,
    min_coverages: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return observed and imputed site counts and the leave-one-out error per sample and minimum coverage.

    The error only covers sites within the maximum distance. Strand merging and coverage caps are computed once;
    only the neighbour search runs per threshold.
    """
    max_distance = settings.max_distance
    group_cols = ["sample_id", "min_coverage"]
    threshold_expr = f"explode({array_literal(min_coverages)}) AS min_coverage"
    tiles = tiles_to_link(cohort, sites, settings)
    loosest_settings = replace(settings, min_coverage=min(min_coverages))

    def explode_thresholds(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", threshold_expr).filter(
            "total_coverage >= min_coverage"
        )

    if is_short_range(max_distance):
        # Tile overlaps are the same for every threshold, so explode the sites after the shuffle.
        tiled = explode_thresholds(
            partition_by_tile(
                observed_sites(cohort, loosest_settings), max_distance, sites=sites
            )
        )
    else:
        usable = usable_sites(cohort, sites, loosest_settings)
        tiled = partition_by_tile(
            explode_thresholds(usable),
            max_distance,
            group_cols,
            tiles.selectExpr("*", threshold_expr),
        )
    aligned = _with_interpolation_error(
        align_to_catalogue(
            link_within_tiles(tiled, group_cols), sites, max_distance, group_cols
        ),
        "avg",
        max_distance,
    )
    count_exprs = (
        "count(avg) AS n_observed",
        f"count_if(avg IS NULL AND {INTERPOLATION_EXPR} IS NOT NULL) AS n_imputed",
    )
    metrics = aligned.groupBy(group_cols).agg(
        *exprs(*count_exprs, *error_metrics("error", "n_tested"))
    )
    return _fill_missing_combinations(
        metrics.drop("rmse"), cohort, "min_coverage", min_coverages
    )


def max_distance_sweep(
    cohort: Cohort,
    sites: DataFrame,
    max_distances: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the imputable site count and the leave-one-out error per sample and maximum distance.

    Each site is aggregated once, under the smallest limit it satisfies; larger limits sum these partial aggregates.
    """
    satisfied_limits = array_literal(
        f"IF({within_max_distance(limit)}, {limit}, NULL)"
        for limit in max_distances
        if limit > 0
    )
    partial_aggs = exprs(
        "count_if(avg IS NULL) AS n_missing",
        "count(avg) AS n",
        "sum(error) AS errors",
        "sum(error * error) AS squares",
    )
    final_aggs = exprs(
        "sum(n_missing) AS n_imputed",
        "sum(n) AS n_tested",
        "try_divide(sum(errors), sum(n)) AS mae",
        "sqrt(try_divide(sum(squares), sum(n))) AS rmse",
    )
    metrics = (
        align_cohort(cohort, sites, replace(settings, max_distance=NO_LIMIT))
        .filter("b_dist IS NOT NULL AND f_dist IS NOT NULL")
        .selectExpr(
            "*",
            f"array_min({satisfied_limits}) AS tightest",
            f"abs({INTERPOLATION_EXPR} - avg) AS error",
        )
        .groupBy("sample_id", "tightest")
        .agg(*partial_aggs)
        .selectExpr("*", f"explode({array_literal(max_distances)}) AS max_distance")
        .filter(f"max_distance <= {NO_LIMIT} OR tightest <= max_distance")
        .groupBy("sample_id", "max_distance")
        .agg(*final_aggs)
    )
    return _fill_missing_combinations(metrics, cohort, "max_distance", max_distances)


def error_by_distance(errors: DataFrame) -> DataFrame:
    """Aggregate the cohort's leave-one-out error by the distance bins of the nearer and farther neighbour."""
    return (
        errors.filter("error IS NOT NULL")
        .selectExpr(
            "error", "least(b_dist, f_dist) AS near", "greatest(b_dist, f_dist) AS far"
        )
        .groupBy(
            *exprs(
                f"{distance_bin('near')} AS near_bin",
                f"{distance_bin('far')} AS far_bin",
            )
        )
        .agg(*exprs(*error_metrics("error", "n_sites")))
    )


def imputation_uncertainty(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each interpolated value with its expected error, so downstream analyses can weight or filter it.

    The expected error is the sample's leave-one-out error at sites with similar neighbour distances. The variance of
    a random walk between two known values grows with ``b_dist * f_dist / (b_dist + f_dist)``, so sites are bucketed
    by the log2 of that term. ``expected_rmse`` is null for a bucket in which the sample has no observed site.
    """
    bucket_keys = ["sample_id", "remoteness"]
    interpolated = materialize(
        align_cohort(cohort, sites, settings)
        .filter(
            f"{INTERPOLATION_EXPR} IS NOT NULL AND {within_max_distance(settings.max_distance)}"
        )
        .selectExpr(
            *SAMPLE_SITE,
            f"{INTERPOLATION_EXPR} AS avg",
            f"{INTERPOLATION_EXPR} - avg AS error",
            "length(bin(floor(double(b_dist) * f_dist / (b_dist + f_dist)))) AS remoteness",
        )
    )
    bucket_metrics = materialize_lookup_table(
        interpolated.groupBy(bucket_keys).agg(
            *exprs(*error_metrics("error", "n_tested"))
        )
    )
    imputed = interpolated.filter("error IS NULL").join(bucket_metrics, bucket_keys)
    return imputed.selectExpr(*SAMPLE_SITE, "avg", "n_tested", "rmse AS expected_rmse")


def block_holdout_accuracy(
    usable: DataFrame, block_bases: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sample's interpolation error at its usable sites when each site's entire block is held out.

    Every site takes the outer neighbours of its block's first and last site, so all blocks are evaluated in one pass.
    """
    block_window = f"OVER (PARTITION BY sample_id, chr, start_pos div {block_bases})"
    linked = drop_overlap_rows(
        link_neighbours(usable, settings.max_distance)
    ).selectExpr(
        *SAMPLE_SITE,
        "tile",
        "avg",
        *[
            f"min_by({name}, start_pos) {block_window} AS {name}"
            for name in ("b_start", "b_meth")
        ],
        *[
            f"max_by({name}, start_pos) {block_window} AS {name}"
            for name in ("f_start", "f_meth")
        ],
    )
    holdout_by_sample = _with_interpolation_error(
        drop_overlap_rows(linked), "avg", settings.max_distance
    ).groupBy("sample_id")
    return holdout_by_sample.agg(
        *exprs("count(*) AS n_hidden", *error_metrics("error", "n_filled"))
    )


def low_depth_accuracy(
    cohort: Cohort,
    sites: DataFrame,
    divisors: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the number of sites lost to downsampling and their interpolation error, per sample and coverage divisor.

    Strands are merged for all depths in a single aggregation, so the calls are shuffled only once.
    """
    if not settings.merge_strands:
        raise ValueError(
            "This report thins the reads of both strands of a site, so it needs merge_strands"
        )
    group_cols = ["sample_id", "divisor"]
    depths_expr = array_literal(
        f"""named_struct(
            'divisor', {divisor},
            'total_coverage', sum(coverage div {divisor}),
            'avg', try_divide(sum(coverage div {divisor} * percent_methylated), sum(coverage div {divisor})))"""
        for divisor in sorted({1, *divisors})
    )
    merged = materialize(
        normalize_stranded_calls(cohort.calls)
        .groupBy(SAMPLE_SITE)
        .agg(*exprs(f"{depths_expr} AS depths"))
    )
    counts = coverage_counts(
        merged.selectExpr("sample_id", "inline(depths)").filter("total_coverage > 0"),
        group_cols,
    )
    caps = coverage_summary(counts, settings, group_cols).groupBy("sample_id")
    caps = caps.agg(
        *exprs("map_from_entries(collect_list(struct(divisor, cap))) AS caps")
    )

    downsampled = (
        merged.filter(f"depths[0].total_coverage >= {settings.min_coverage}")
        .join(sites, SITE, "left_semi")
        .join(cohort.lookup(caps), "sample_id")
        .selectExpr(*SAMPLE_SITE, "caps", "depths[0] AS deep", "inline(depths)")
        .filter(f"array_contains({array_literal(divisors)}, divisor)")
        .selectExpr(
            *group_cols,
            *SITE,
            f"IF({passes_coverage_filter('deep.total_coverage', 'caps[1]', settings)}, deep.avg, NULL) AS truth",
            f"IF({passes_coverage_filter('total_coverage', 'caps[divisor]', settings)}, avg, NULL) AS avg",
        )
    )
    lost_sites = drop_overlap_rows(
        link_neighbours(downsampled, settings.max_distance, group_cols)
    ).filter("truth IS NOT NULL AND avg IS NULL")
    grouped_errors = _with_interpolation_error(
        lost_sites, "truth", settings.max_distance
    ).groupBy(group_cols)
    metrics = grouped_errors.agg(
        *exprs("count(*) AS n_lost", *error_metrics("error", "n_recovered"))
    )
    return _fill_missing_combinations(metrics, cohort, "divisor", divisors)


def _with_interpolation_error(
    df: DataFrame, truth_col: str, max_distance: int
) -> DataFrame:
    """Add the interpolation ``error`` column, which is null for sites that are not within ``max_distance``."""
    return df.selectExpr(
        "*",
        f"IF({within_max_distance(max_distance)}, {INTERPOLATION_EXPR} - {truth_col}, NULL) AS error",
    )


def _fill_missing_combinations(
    metrics: DataFrame, cohort: Cohort, setting_col: str, values: Sequence[int]
) -> DataFrame:
    """Expand ``metrics`` to one row per sample and setting value, filling missing counts with 0."""
    combinations = cohort.roster().selectExpr(
        "sample_id", f"explode({array_literal(values)}) AS {setting_col}"
    )
    count_cols = [name for name in metrics.columns if name.startswith("n_")]
    return combinations.join(
        cohort.lookup(metrics, len(values)), ["sample_id", setting_col], "left"
    ).fillna(0, count_cols)
