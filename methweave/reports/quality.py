"""Quality control reports on sample coverage, completeness and imputation yield."""

from pyspark.sql import DataFrame

from methweave.cohort import Cohort
from methweave.functions import double_literal, exprs
from methweave.functions.genome import (
    NORMALIZED_CHR,
    IS_STRANDED,
    SAMPLE_SITE,
    SEX_CHROMOSOMES,
    SITE,
    SITE_START,
)
from methweave.functions.methylation import within_max_distance
from methweave.functions.stats import TOLERANCE, pearson_corr
from methweave.operators.coverage import (
    coverage_counts,
    coverage_summary,
    cumulative_coverage,
    measured_sites,
)
from methweave.operators.imputation import interpolate_cohort
from methweave.operators.strands import (
    normalize_stranded_calls,
    deduplicate_calls,
    strand_sum_expr,
)
from methweave.settings import DEFAULTS, Settings

BAND_WIDTH, LAST_BAND = 10, 9

# A single Y chromosome has about half the baseline depth; mismapped reads give far less.
MIN_MALE_Y_DOSAGE = 0.15


def _count_observed_and_imputed(imputed: DataFrame, *group_cols: str) -> DataFrame:
    aggs = exprs(
        "count_if(NOT is_imputed) AS n_observed",
        "count_if(is_imputed) AS n_imputed",
        "avg(IF(is_imputed, NULL, avg)) AS mean_observed",
        "avg(IF(is_imputed, avg, NULL)) AS mean_imputed",
    )
    return imputed.groupBy(*group_cols).agg(*aggs)


def qc_funnel(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the sites kept, dropped and imputed at each pipeline stage, per sample.

    Low-coverage sites are not counted as capped. Without strand merging, the columns up to ``n_observed`` count every
    call with a coverage value as a site, while ``n_used`` counts positions.
    """
    # Count stranded calls from the shuffle that the strand merge already requires.
    stranded = normalize_stranded_calls(cohort.calls).select("sample_id")
    unstranded = deduplicate_calls(cohort.calls.filter(f"NOT {IS_STRANDED}")).select(
        "sample_id"
    )
    call_counts = (
        stranded.union(unstranded)
        .groupBy("sample_id")
        .agg(*exprs("count(*) AS n_calls"))
    )
    coverage = coverage_summary(
        coverage_counts(measured_sites(cohort.calls, settings)), settings
    )
    imputation_counts = _count_observed_and_imputed(
        interpolate_cohort(cohort, sites, settings), "sample_id"
    )

    counts = cohort.roster().withColumn(
        "n_eligible", sites.selectExpr("count(*)").scalar()
    )
    for stage_df in (
        call_counts,
        coverage,
        imputation_counts.withColumnRenamed("n_observed", "n_used"),
    ):
        counts = counts.join(cohort.lookup(stage_df), "sample_id", "left")
    return counts.fillna(0).selectExpr(
        "sample_id",
        "n_calls",
        "n_sites",
        "n_low",
        "n_sites - n_low - n_observed AS n_capped",
        "n_observed",
        "n_used",
        "n_imputed",
        "n_eligible - n_used - n_imputed AS n_unfilled",
    )


def coverage_histogram(merged: DataFrame) -> DataFrame:
    """Return each sample's site count per coverage value, plus the count and fraction with at least that coverage."""
    cumulative = cumulative_coverage(coverage_counts(merged))
    return cumulative.selectExpr(
        "* EXCEPT (n_all)", "n_at_least / n_all AS share_at_least"
    )


def strand_concordance(calls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure per-sample agreement between the two strands at sites where each strand meets the minimum coverage."""

    def strand_mean_expr(strand: str) -> str:
        coverage_sum = strand_sum_expr(strand, "coverage")
        weighted_sum = strand_sum_expr(strand, "coverage * percent_methylated")
        return f"IF({coverage_sum} >= {settings.min_coverage}, try_divide({weighted_sum}, {coverage_sum}), NULL)"

    aggs = exprs(
        "count(*) AS n_pairs",
        "avg(on_plus) AS mean_plus",
        "avg(on_minus) AS mean_minus",
        "avg(abs(on_plus - on_minus)) AS mean_abs_diff",
        f"{pearson_corr('on_plus', 'on_minus')} AS corr",
    )
    return (
        normalize_stranded_calls(calls)
        .groupBy(SAMPLE_SITE)
        .agg(
            *exprs(
                f"{strand_mean_expr('+')} AS on_plus",
                f"{strand_mean_expr('-')} AS on_minus",
            )
        )
        .filter("on_plus IS NOT NULL AND on_minus IS NOT NULL")
        .groupBy("sample_id")
        .agg(*aggs)
    )


def chromosome_dosage(cohort: Cohort, catalogue: DataFrame) -> DataFrame:
    """Return mean reads per catalogue site for each sample and chromosome, and the ``dosage`` relative to baseline depth.

    Unstranded calls are counted at their own position. The baseline depth is the sample's median over chromosomes with
    reads, excluding X and Y, so it also works for targeted panels. A missing chromosome has a dosage near 0.
    """
    sites = catalogue.selectExpr(*SITE).distinct()
    normalized_calls = deduplicate_calls(cohort.calls).selectExpr(
        "sample_id",
        f"{NORMALIZED_CHR} AS chr",
        f"{SITE_START} AS start_pos",
        "coverage AS total_coverage",
    )
    grouped_calls = normalized_calls.join(sites, SITE).groupBy("sample_id", "chr")
    baseline_expr = f"median(IF(chr IN {SEX_CHROMOSOMES}, NULL, nullif(mean_coverage, 0))) OVER (PARTITION BY sample_id)"
    return (
        cohort.for_each_sample(sites.groupBy("chr").agg(*exprs("count(*) AS n_sites")))
        .join(
            grouped_calls.agg(*exprs("sum(total_coverage) AS n_reads")),
            ["sample_id", "chr"],
            "left",
        )
        .selectExpr(
            "sample_id",
            "chr",
            "n_sites",
            "coalesce(n_reads, 0) / n_sites AS mean_coverage",
        )
        .selectExpr("*", f"try_divide(mean_coverage, {baseline_expr}) AS dosage")
    )


def sex_check(
    dosage: DataFrame, sample_sheet: DataFrame, donor_sheet: DataFrame
) -> DataFrame:
    """Compare the sex inferred from each sample's Y dosage with its donor's recorded sex, to detect sample swaps.

    A panel may not cover Y at all, so it is never called female. ``mismatch`` is null unless both sexes are known.
    """
    recorded_sex_expr = "CASE WHEN sex IN ('f', 'female') THEN 'female' WHEN sex IN ('m', 'male') THEN 'male' END"
    measured_sex_expr = f"""
        CASE WHEN y_dosage >= {double_literal(MIN_MALE_Y_DOSAGE)} THEN 'male'
             WHEN y_dosage IS NOT NULL AND NOT assay <=> 'panel' THEN 'female' END"""
    return (
        dosage.groupBy("sample_id")
        .agg(*exprs("max(IF(chr = 'Y', dosage, NULL)) AS y_dosage"))
        .join(
            sample_sheet.select("sample_id", "donor_id", "assay"), "sample_id", "left"
        )
        .join(
            donor_sheet.selectExpr("donor_id", "lower(trim(sex)) AS sex"),
            "donor_id",
            "left",
        )
        .selectExpr(
            "sample_id",
            "donor_id",
            "y_dosage",
            f"{measured_sex_expr} AS measured_sex",
            f"{recorded_sex_expr} AS recorded_sex",
        )
        .selectExpr("*", "measured_sex != recorded_sex AS mismatch")
    )


def imputation_yield(imputed: DataFrame, cohort: Cohort, sites: DataFrame) -> DataFrame:
    """Return the fraction of eligible sites with a value before and after imputation, per sample and chromosome."""
    eligible_counts = cohort.for_each_sample(
        sites.groupBy("chr").agg(*exprs("count(*) AS n_eligible"))
    )
    counts = eligible_counts.join(
        _count_observed_and_imputed(imputed, "sample_id", "chr"),
        ["sample_id", "chr"],
        "left",
    )
    return counts.fillna(0).selectExpr(
        "sample_id",
        "chr",
        "n_eligible",
        "n_observed",
        "n_imputed",
        "n_observed / n_eligible AS share_before",
        "(n_observed + n_imputed) / n_eligible AS share_after",
    )


def gap_runs(aligned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find runs of consecutive missing sites in a cohort that was aligned without a distance limit.

    Sites are in the same run exactly when they share both neighbours, so a simple group-by finds runs of any length.
    """
    aggs = exprs(
        "min(start_pos) AS first_pos",
        "max(start_pos) AS last_pos",
        "count(*) AS n_sites",
        "f_start - b_start AS flank_distance",
        f"count_if({within_max_distance(settings.max_distance)}) AS n_imputable",
    )
    runs = aligned.filter("avg IS NULL").groupBy(
        "sample_id", "chr", "b_start", "f_start"
    )
    return runs.agg(*aggs).drop("b_start", "f_start")


def site_missingness(imputed: DataFrame, cohort: Cohort, sites: DataFrame) -> DataFrame:
    """Count the samples in which each eligible site is observed, imputed or still missing."""
    n_unfilled_expr = f"{len(cohort.sample_ids)} - n_observed - n_imputed AS n_unfilled"
    return (
        sites.join(_count_observed_and_imputed(imputed, *SITE), SITE, "left")
        .fillna(0, ["n_observed", "n_imputed"])
        .selectExpr(
            *SITE,
            "n_observed",
            "n_imputed",
            n_unfilled_expr,
            "mean_observed",
            "mean_imputed",
        )
    )


def value_distribution(imputed: DataFrame) -> DataFrame:
    """Return histograms of each sample's observed and imputed values in ten-point bins; the last has no upper bound."""
    return (
        imputed.filter("avg IS NOT NULL")
        .selectExpr(
            "*",
            f"int(least(floor(avg / {BAND_WIDTH} + {double_literal(TOLERANCE)}), {LAST_BAND})) AS band",
        )
        .groupBy("sample_id", "is_imputed", "band")
        .agg(*exprs("count(*) AS n_sites"))
        .selectExpr(
            "*",
            "n_sites / sum(n_sites) OVER (PARTITION BY sample_id, is_imputed) AS share",
        )
    )
