"""Filter out sites whose coverage is too low to be reliable or high enough to indicate a read pile-up."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from methweave.cohort import Cohort
from methweave.functions import exprs
from methweave.functions.genome import NORMALIZED_CHR, SAMPLE_SITE
from methweave.functions.stats import quantile_index
from methweave.operators.strands import HAS_SITE_KEY, deduplicate_calls, merge_strands
from methweave.settings import DEFAULTS, Settings

OBSERVED_COLUMNS = [*SAMPLE_SITE, "strand", "total_coverage", "avg"]


def coverage_counts(sites: DataFrame, by: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Build a coverage histogram: the number of sites, ``n_sites``, at each non-null ``total_coverage``.

    Producing k distinct coverage values takes about k * k / 2 reads, so the histogram stays small for any sample.
    Every operation that sorts by coverage runs on this histogram rather than on the sites.
    """
    return (
        sites.groupBy(*by, "total_coverage")
        .agg(*exprs("count(total_coverage) AS n_sites"))
        .filter("n_sites > 0")
    )


def cumulative_coverage(
    counts: DataFrame, by: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Add ``n_at_least`` (sites with that coverage or more) and ``n_all`` (total sites) to a coverage histogram."""
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY total_coverage DESC"
    return counts.selectExpr(
        "*",
        f"sum(n_sites) OVER ({window_spec}) AS n_at_least",
        f"sum(n_sites) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_all",
    )


def coverage_summary(
    counts: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Compute each sample's exact coverage ``cap`` and the number of sites the coverage filter drops and keeps.

    ``n_low`` counts sites below the minimum and ``n_capped`` those at or above the cap; in a low-coverage sample a
    site can be both. ``n_observed`` counts sites that are neither.
    """
    is_capped = f"n_all - n_at_least + n_sites > {quantile_index('n_all', settings.coverage_quantile)}"
    is_low = f"total_coverage < {settings.min_coverage}"
    aggregations = exprs(
        "sum(n_sites) AS n_sites",
        "sum(total_coverage * n_sites) / sum(n_sites) AS mean_coverage",
        f"min(IF({is_capped}, total_coverage, NULL)) AS cap",
        f"sum(IF({is_low}, n_sites, 0)) AS n_low",
        f"sum(IF({is_capped}, n_sites, 0)) AS n_capped",
        f"sum(IF({is_low} OR {is_capped}, 0, n_sites)) AS n_observed",
    )
    return cumulative_coverage(counts, by).groupBy(*by).agg(*aggregations)


def passes_coverage_filter(coverage: str, cap: str, settings: Settings) -> str:
    """Return a SQL predicate that ``coverage`` is at least the minimum and strictly below ``cap``."""
    return f"({coverage} >= {settings.min_coverage} AND {coverage} < {cap})"


def measured_sites(
    calls: DataFrame, settings: Settings = DEFAULTS, are_distinct: bool = False
) -> DataFrame:
    """Return the coverage filter's input: strand-merged sites, or deduplicated calls if strand merging is off."""
    if settings.merge_strands:
        return merge_strands(calls, are_distinct)
    return _calls_as_sites(
        calls.filter(HAS_SITE_KEY) if are_distinct else deduplicate_calls(calls)
    )


def observed_sites(cohort: Cohort, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per sample and position that passes the coverage filter.

    The cap is computed over all of a sample's sites, including those missing from the catalogue. Without strand
    merging, calls keep their own position, and the passing call with the highest coverage is kept for each position.
    """
    measured = measured_sites(cohort.calls, settings)
    # Duplicate calls would shift the cap, but cannot change which call has the highest coverage.
    sites = measured if settings.merge_strands else _calls_as_sites(cohort.calls)
    caps = coverage_summary(coverage_counts(measured), settings)
    passing = sites.join(cohort.lookup(caps), "sample_id").filter(
        passes_coverage_filter("total_coverage", "cap", settings)
    )
    return (
        passing if settings.merge_strands else _keep_highest_coverage_calls(passing)
    ).selectExpr(*OBSERVED_COLUMNS)


def _calls_as_sites(calls: DataFrame) -> DataFrame:
    value_exprs = "coverage AS total_coverage", "percent_methylated AS avg"
    return calls.selectExpr(
        "sample_id", f"{NORMALIZED_CHR} AS chr", "start_pos", "strand", *value_exprs
    )


def _keep_highest_coverage_calls(calls: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY sample_id, chr, start_pos ORDER BY total_coverage DESC, avg DESC, strand NULLS LAST"
    ranked = calls.filter("avg IS NOT NULL").selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS choice"
    )
    return ranked.filter("choice = 1")
