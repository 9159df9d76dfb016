"""Analyses of an imputed cohort, across samples, sites and regions."""

from collections import defaultdict
from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, size

from methweave.cohort import Cohort
from methweave.functions import double_literal, exprs
from methweave.functions.genome import SITE
from methweave.functions.stats import TOLERANCE, zero_if_negligible
from methweave.operators.intervals import sum_by_region
from methweave.operators.matrix import compare_columns, truncated_svd, build_site_matrix
from methweave.operators.neighbours import link_neighbours, drop_overlap_rows
from methweave.settings import NO_LIMIT
from methweave.workspace import broadcast_if_small, create_literal_table, materialize

# Standard errors and component scores below this many percentage points are treated as zero.
EPSILON = 1e-6


def cohort_matrix(imputed: DataFrame, cohort: Cohort) -> DataFrame:
    """Pivot to one row per site, with an ``avgs`` array of sample values in the order of ``cohort.sample_ids``."""
    indexed = imputed.join(cohort.lookup(cohort.roster()), "sample_id")
    return build_site_matrix(
        indexed,
        len(cohort.sample_ids),
        n_values="avg IS NOT NULL",
        n_imputed="is_imputed",
    )


def _sample_id_at(sample_ids: list[str], index_expr: str) -> Column:
    return get(lit(sample_ids).cast("array<string>"), F.expr(index_expr))


def sample_correlation(imputed: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the correlation and mean absolute difference of each sample pair over their shared sites."""
    sample_ids = list(cohort.sample_ids)
    slot_pairs = {
        slot: range(slot + 1, len(sample_ids)) for slot in range(len(sample_ids) - 1)
    }
    return compare_columns(cohort_matrix(imputed, cohort), slot_pairs).select(
        *[
            _sample_id_at(sample_ids, f"slot_{side}").alias(f"sample_{side}")
            for side in "ab"
        ],
        "n_sites",
        "mean_abs_diff",
        "corr",
    )


def fill_from_similar_samples(
    imputed: DataFrame,
    sites: DataFrame,
    max_sources: int = 5,
    min_shared_sites: int = 20,
) -> DataFrame:
    """Estimate the ``sites`` still missing from each imputed sample using the most similar samples that observed them.

    Similarity is the correlation over at least ``min_shared_sites``, rounded to six decimals, and must be positive.
    Ties are broken by sample ID. ``avg`` is the unweighted mean of up to ``max_sources`` samples, or null if none exist.
    """
    imputed = materialize(
        imputed.filter("avg IS NOT NULL").drop("end_pos", "strand", "sample")
    )
    cohort = Cohort.of(imputed)
    sample_ids = list(cohort.sample_ids)
    slot_lookup = cohort.lookup(cohort.roster())
    similar_samples = (
        sample_correlation(imputed, cohort)
        .filter(f"n_sites >= {min_shared_sites} AND round(corr, 6) > 0")
        .selectExpr(
            "stack(2, sample_a, sample_b, sample_b, sample_a) AS (owner, sample_id)",
            "-round(corr, 6) AS gap",
        )
        .join(slot_lookup, "sample_id")
        .groupBy(col("owner").alias("sample_id"))
        .agg(*exprs("sort_array(collect_list(struct(gap, slot))).slot AS ranking"))
    )
    rankings = cohort.lookup(
        cohort.roster().join(similar_samples, "sample_id", "left"),
        rows_per_sample=len(sample_ids),
    )

    # Values are never negative, so -1 is a sentinel for interpolated cells: not missing, but not usable as a source.
    indexed = imputed.join(slot_lookup, "sample_id").withColumn(
        "avg", F.expr("IF(is_imputed, -1, avg)")
    )
    avgs_expr = f"coalesce(avgs, array_repeat(double(NULL), {len(sample_ids)})) AS avgs"
    sources_expr = f"slice(filter(coalesce(ranking, array()), other -> avgs[other] >= 0), 1, {max_sources}) AS sources"
    return (
        sites.join(build_site_matrix(indexed, len(sample_ids)), SITE, "left")
        .selectExpr(*SITE, avgs_expr)
        .selectExpr("*", "posexplode(avgs) AS (slot, cell)")
        .filter("cell IS NULL")
        .join(rankings, "slot")
        .selectExpr("*", sources_expr)
        .select(
            "sample_id",
            *SITE,
            size("sources").alias("n_sources"),
            _sample_id_at(sample_ids, "get(sources, 0)").alias("best_source"),
            F.expr(
                "try_divide(aggregate(sources, 0D, (total, other) -> total + avgs[other]), size(sources)) AS avg"
            ),
        )
    )


def find_replicates(cohort: Cohort, sample_sheet: DataFrame) -> dict[str, set[str]]:
    """Map each cohort sample to the others with the same donor and tissue, omitting samples without replicates."""
    metadata = sample_sheet.dropna(subset=["donor_id", "tissue"]).filter(
        col("sample_id").isin(*cohort.sample_ids)
    )
    replicate_groups = defaultdict(set)
    for row in (
        metadata.select("sample_id", "donor_id", "tissue")
        .dropDuplicates(["sample_id"])
        .collect()
    ):
        replicate_groups[row.donor_id, row.tissue].add(row.sample_id)
    return {
        sample_id: group - {sample_id}
        for group in replicate_groups.values()
        if len(group) > 1
        for sample_id in group
    }


def replicate_concordance(
    imputed: DataFrame, replicates: Mapping[str, Collection[str]]
) -> DataFrame:
    """Compare each sample's observed and imputed values, separately, with the observed values of its ``replicates``."""
    # Each sample gets two adjacent matrix columns: an even one for observed values and an odd one for imputed values.
    sample_ids = sorted(replicates)
    slots = {sample_id: 2 * index for index, sample_id in enumerate(sample_ids)}
    slot_pairs = {
        slots[sample_id]
        + offset: [slots[replicate_id] for replicate_id in replicates[sample_id]]
        for sample_id in sample_ids
        for offset in (0, 1)
    }
    slot_lookup = create_literal_table(
        imputed.sparkSession, slots.items(), "sample_id string, slot int"
    )
    indexed = imputed.join(
        broadcast_if_small(slot_lookup, len(sample_ids)), "sample_id"
    )
    matrix = build_site_matrix(
        indexed.withColumn("slot", F.expr("slot + int(is_imputed)")),
        2 * len(sample_ids),
    )
    return compare_columns(matrix, slot_pairs).select(
        _sample_id_at(sample_ids, "int(slot_a div 2)").alias("sample_id"),
        _sample_id_at(sample_ids, "int(slot_b div 2)").alias("replicate_id"),
        *exprs(
            "boolean(slot_a & 1) AS is_imputed",
            "n_sites",
            "mean_abs_diff AS mae",
            "corr",
        ),
    )


def region_methylation(imputed: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each sample's mean methylation in every region containing its sites, with and without imputed sites."""
    measures = {
        "n_observed": "bigint(NOT is_imputed)",
        "n_imputed": "bigint(is_imputed)",
        "observed_total": "IF(is_imputed, NULL, avg)",
        "total": "avg",
    }
    measure_exprs = [f"{expr} AS {name}" for name, expr in measures.items()]
    site_measures = materialize(
        imputed.filter("avg IS NOT NULL").selectExpr("sample_id", *SITE, *measure_exprs)
    )
    return sum_by_region(
        site_measures, regions, ["sample_id"], ["region_id", "kind"], list(measures)
    ).selectExpr(
        "sample_id",
        "region_id",
        "kind",
        "n_observed",
        "n_imputed",
        "try_divide(observed_total, n_observed) AS mean_observed",
        "total / (n_observed + n_imputed) AS mean_all",
    )


def most_variable_sites(imputed: DataFrame, cohort: Cohort, top: int) -> DataFrame:
    """Return the ``top`` sites by variance across samples, among those with a value in at least half of the cohort."""
    # Round so that floating-point noise does not break ties between sites of equal variance.
    sort_key = "-round(variance, 6) AS steadiness"
    return (
        imputed.groupBy(SITE)
        .agg(
            *exprs(
                "count(avg) AS n_samples",
                "avg(avg) AS mean_avg",
                "var_samp(avg) AS variance",
            )
        )
        .filter(f"n_samples >= 2 AND 2 * n_samples >= {len(cohort.sample_ids)}")
        .selectExpr(
            f"struct({sort_key}, chr, start_pos, n_samples, mean_avg, variance) AS site"
        )
        .orderBy("site")
        .limit(top)
        .selectExpr("sort_array(collect_list(site)) AS sites")
        .selectExpr("posexplode(sites) AS (index, site)")
        .selectExpr("site.*", "index + 1 AS site_rank")
        .selectExpr(*SITE, "site_rank", "n_samples", "mean_avg", "variance")
    )


def group_differences(
    imputed: DataFrame, cohort: Cohort, sample_sheet: DataFrame
) -> DataFrame:
    """Compute Welch's t statistic for cases versus controls at every site with at least two values in each group."""
    study_groups = (
        sample_sheet.selectExpr("sample_id", "lower(trim(study_group)) AS study_group")
        .filter("study_group IN ('case', 'control')")
        .join(cohort.roster(), "sample_id", "left_semi")
        .distinct()
    )
    aggs = []
    for group in ("case", "control"):
        value_expr = f"IF(study_group = '{group}', avg, NULL)"
        aggs += exprs(
            f"count({value_expr}) AS n_{group}",
            f"{zero_if_negligible(f'avg({value_expr})')} AS mean_{group}",
            f"var_samp({value_expr}) AS variance_{group}",
        )
    t_stat_expr = zero_if_negligible(
        "try_divide(mean_case - mean_control, standard_error)"
    )
    return (
        imputed.join(cohort.lookup(study_groups, rows_per_sample=2), "sample_id")
        .groupBy(SITE)
        .agg(*aggs)
        .filter("n_case >= 2 AND n_control >= 2")
        .selectExpr(
            "*",
            "sqrt(variance_case / n_case + variance_control / n_control) AS standard_error",
        )
        .selectExpr(
            *SITE,
            "n_case",
            "n_control",
            "mean_case",
            "mean_control",
            f"IF(standard_error >= {double_literal(EPSILON)}, {t_stat_expr}, NULL) AS t_stat",
        )
    )


def differential_regions(
    differences: DataFrame, min_t: float, max_gap: int, min_sites: int
) -> DataFrame:
    """Find runs of consecutive :func:`group_differences` sites where cases differ from controls in the same direction.

    A site is significant if its absolute t statistic is at least ``min_t``. A run ends when the next site is not
    significant in the same direction or is more than ``max_gap`` bases away. Runs shorter than ``min_sites`` are dropped.
    """
    direction_expr = (
        f"IF(abs(t_stat) >= {double_literal(min_t)}, sign(t_stat), 0) AS avg"
    )
    tested = differences.selectExpr(
        *SITE, "t_stat", "mean_case - mean_control AS difference", direction_expr
    )
    run_start_expr = f"IF(b_meth = avg AND b_dist <= {max_gap}, NULL, avg) AS avg"
    significant = drop_overlap_rows(link_neighbours(tested, max_gap, by=[])).filter(
        "avg != 0"
    )
    flagged = materialize(
        significant.selectExpr(*SITE, "t_stat", "difference", run_start_expr)
    )

    # Only the first site of each run is now non-null, so it is the preceding neighbour of every other site in the run.
    aggs = exprs(
        "max(start_pos) AS last_pos",
        "count(*) AS n_sites",
        "avg(difference) AS mean_difference",
        "sum(t_stat) AS total_t_stat",
    )
    runs = drop_overlap_rows(link_neighbours(flagged, NO_LIMIT, by=[])).selectExpr(
        "*", "nvl2(avg, start_pos, b_start) AS first_pos"
    )
    return runs.groupBy("chr", "first_pos").agg(*aggs).filter(f"n_sites >= {min_sites}")


def sample_components(
    imputed: DataFrame, cohort: Cohort, n_components: int
) -> DataFrame:
    """Return each imputed sample's leading principal component scores, using sites present in at least half of them.

    Each site is mean-centred and missing values are then set to 0. Each component's sign is chosen so that its
    largest-magnitude score is positive.
    """
    matrix = materialize(cohort_matrix(imputed, cohort).select("n_values", "avgs"))
    non_empty_slots = (
        matrix.select(posexplode("avgs").alias("slot", "avg"))
        .dropna()
        .select("slot")
        .distinct()
    )
    slots = sorted(row.slot for row in non_empty_slots.collect())
    mean_expr = "explode(array(aggregate(avgs, 0D, (total, avg) -> total + coalesce(avg, 0)) / n_values)) AS mean"
    common_sites = matrix.filter(col("n_values") >= max(len(slots) / 2, 1)).selectExpr(
        "avgs", mean_expr
    )
    centred = materialize(
        common_sites.selectExpr(
            "transform(avgs, avg -> coalesce(avg - mean, 0)) AS cells"
        )
    )
    total_variance = (
        centred.selectExpr(
            "sum(aggregate(cells, 0D, (total, cell) -> total + cell * cell))"
        ).first()[0]
        or 0
    )

    rows = []
    singular_values, singular_vectors = (
        truncated_svd(centred, len(cohort.sample_ids), n_components)
        if total_variance >= EPSILON**2
        else ([], [])
    )
    for component, (singular_value, vector) in enumerate(
        zip(singular_values, singular_vectors), 1
    ):
        variance, vector = singular_value**2, vector[slots]
        if variance / total_variance < TOLERANCE:
            break
        max_abs_index = np.argmax(np.abs(vector) >= np.abs(vector).max() - TOLERANCE)
        scores = vector * np.sqrt(variance) * np.sign(vector[max_abs_index])
        scores[np.abs(scores) < EPSILON] = 0
        rows += [
            (cohort.sample_ids[slot], component, score, variance / total_variance)
            for slot, score in zip(slots, scores)
        ]
    schema = "sample_id string, component int, score double, variance_share double"
    return create_literal_table(imputed.sparkSession, rows, schema)
