"""Merge the calls on the two strands of each CpG site."""

from pyspark.sql import DataFrame

from methweave.functions import exprs
from methweave.functions.genome import (
    NORMALIZED_CHR,
    IS_STRANDED,
    SAMPLE_SITE,
    SITE_START,
)
from methweave.sources.schemas import CALL_COLUMNS

HAS_SITE_KEY = "sample_id IS NOT NULL AND chr IS NOT NULL AND start_pos IS NOT NULL"


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Drop duplicate calls and calls with a null site key. Duplicates are combined map-side, before the shuffle."""
    return calls.filter(HAS_SITE_KEY).selectExpr(*CALL_COLUMNS).distinct()


def normalize_stranded_calls(calls: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Return the distinct ``+`` and ``-`` calls, aligned to the start of their site, with null measures set to 0.

    Deduplication follows a shuffle by site, which a downstream aggregation by site can reuse. Set ``are_distinct``
    to skip both steps if the calls are already deduplicated.
    """
    # The keys cannot be null here. Marking them non-nullable stops downstream joins from pushing their own null
    # filters below the aggregation, so every consumer of the merged sites reuses the same exchange.
    site_key_exprs = (
        "sample_id",
        f"coalesce({NORMALIZED_CHR}, '') AS chr",
        f"coalesce({SITE_START}, 0) AS start_pos",
    )
    # Keep every field that distinguishes two calls, encoded so that it compresses well.
    normalized = calls.filter(f"{HAS_SITE_KEY} AND {IS_STRANDED}").selectExpr(
        "chr AS spelling",
        "end_pos - start_pos AS span",
        *site_key_exprs,
        "strand = '+' AS is_plus",
        "coverage",
        "percent_methylated",
    )
    return (
        normalized if are_distinct else normalized.repartition(*SAMPLE_SITE).distinct()
    ).selectExpr(
        *SAMPLE_SITE,
        "IF(is_plus, '+', '-') AS strand",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(percent_methylated, 0) AS percent_methylated",
    )


def strand_sum_expr(strand: str, value: str) -> str:
    """Build an aggregate expression that sums ``value`` over one strand's calls, or is null if there are none."""
    return f"sum(IF(strand = '{strand}', {value}, NULL))"


def merged_site_exprs(
    plus_reads: str, minus_reads: str, weighted_percent: str
) -> list[str]:
    """Build expressions for a site's ``strand``, ``total_coverage`` and ``avg``, which is null at zero coverage.

    A strand's read count is null if it has no call; ``weighted_percent`` sums coverage times percent over both strands.
    Every expression must reference its inputs in the same order, or Spark won't reuse the exchange across consumers.
    """
    total_reads = f"coalesce({plus_reads}, 0) + coalesce({minus_reads}, 0)"
    return [
        f"CASE WHEN {plus_reads} IS NULL THEN '-' WHEN {minus_reads} IS NULL THEN '+' ELSE '+/-' END AS strand",
        f"{total_reads} AS total_coverage",
        f"try_divide({weighted_percent}, {total_reads}) AS avg",
    ]


def merge_strands(calls: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Return one row per sample and covered site with its strands, total coverage and coverage-weighted methylation."""
    agg_exprs = merged_site_exprs(
        strand_sum_expr("+", "coverage"),
        strand_sum_expr("-", "coverage"),
        "sum(coverage * percent_methylated)",
    )
    return (
        normalize_stranded_calls(calls, are_distinct)
        .groupBy(SAMPLE_SITE)
        .agg(*exprs(*agg_exprs))
        .filter("total_coverage != 0")
    )
