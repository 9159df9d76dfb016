"""Determine which catalogue sites are eligible to be reported and used as neighbours."""

from pyspark.sql import DataFrame

from methweave.functions import exprs
from methweave.functions.genome import SEX_CHROMOSOMES, SITE
from methweave.operators.intervals import sites_in_regions


def classify_positions(
    catalogue: DataFrame, blacklist: DataFrame | None = None
) -> DataFrame:
    """Return one row per position in either table, with its ``end_pos`` and ``blacklisted`` and ``eligible`` flags.

    ``end_pos`` is null for positions missing from the catalogue. A single aggregation deduplicates both tables and
    matches their rows.
    """
    positions = catalogue.selectExpr(*SITE, "end_pos", "false AS listed")
    if blacklist is not None:
        positions = positions.union(blacklist.selectExpr(*SITE, "NULL", "true"))
    aggregations = exprs(
        "max(end_pos) AS end_pos",
        "bool_or(listed) AS blacklisted",
        f"max(end_pos) IS NOT NULL AND NOT bool_or(listed OR chr IN {SEX_CHROMOSOMES}) AS eligible",
    )
    return positions.groupBy(SITE).agg(*aggregations)


def eligible_sites(
    catalogue: DataFrame,
    blacklist: DataFrame | None = None,
    excluded_regions: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct catalogue sites outside the sex chromosomes, the blacklist and ``excluded_regions``."""
    if excluded_regions is not None:
        excluded_sites = sites_in_regions(catalogue, excluded_regions)
        blacklist = (
            excluded_sites
            if blacklist is None
            else excluded_sites.union(blacklist.selectExpr(*SITE))
        )
    positions = classify_positions(catalogue, blacklist)
    return positions.filter(
        "eligible AND chr IS NOT NULL AND start_pos IS NOT NULL"
    ).selectExpr(*SITE, "end_pos")
