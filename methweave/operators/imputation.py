"""Transform a cohort's calls into interpolated sites, using one lazy query plan for all samples."""

from pyspark.sql import DataFrame

from methweave.cohort import Cohort
from methweave.functions.genome import SAMPLE_SITE, SITE, tile_index
from methweave.functions.methylation import IMPUTED_LABEL, INTERPOLATION_EXPR
from methweave.operators.coverage import observed_sites
from methweave.operators.neighbours import (
    align_to_catalogue,
    is_short_range,
    link_neighbours,
)
from methweave.settings import DEFAULTS, NO_LIMIT, Settings


def usable_sites(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the observed sites that are in the eligible ``sites``. Only these are reported or used as neighbours."""
    return observed_sites(cohort, settings).join(sites, SITE)


def link_cohort_neighbours(
    cohort: Cohort,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
    max_distance: int = NO_LIMIT,
) -> DataFrame:
    """Link each sample's usable sites to their neighbours within ``max_distance``, for alignment under ``settings``."""
    observed = observed_sites(cohort, settings).drop("total_coverage")
    return link_neighbours(
        observed,
        max_distance,
        tiles=tiles_to_link(cohort, sites, settings),
        sites=sites,
    )


def tiles_to_link(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame | None:
    """Return all tiles per sample if a gap within the distance limit can span tiles with no observed site, else None."""
    if is_short_range(2 * settings.max_distance):
        return None
    return cohort.for_each_sample(
        sites.selectExpr("chr", f"{tile_index()} AS tile").distinct()
    )


def align_cohort(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sample's observed sites and its missing sites within the distance limit, with their neighbours."""
    linked = link_cohort_neighbours(cohort, sites, settings, settings.max_distance)
    return align_to_catalogue(linked, sites, settings.max_distance)


def fill_missing_sites(aligned: DataFrame, estimate_expr: str) -> DataFrame:
    """Build the output rows, filling null ``avg`` values with the SQL expression ``estimate_expr``.

    ``sample`` is the provenance label in the output files. A sample id can collide with the imputed label, so code
    should rely on ``is_imputed`` instead.
    """
    return aligned.selectExpr(
        *SAMPLE_SITE,
        "end_pos",
        "strand",
        f"IF(avg IS NULL, '{IMPUTED_LABEL}', sample_id) AS sample",
        f"coalesce(avg, {estimate_expr}) AS avg",
        "avg IS NULL AS is_imputed",
    )


def interpolate_cohort(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sample's observed sites, plus linear interpolations of missing sites within the distance limit."""
    return fill_missing_sites(align_cohort(cohort, sites, settings), INTERPOLATION_EXPR)


def interpolate_observed(
    observed: DataFrame, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like :func:`interpolate_cohort`, for sites that already passed the coverage filter. Needs a short distance limit."""
    linked = link_neighbours(
        observed.selectExpr(*SAMPLE_SITE, "strand", "avg"),
        settings.max_distance,
        sites=sites,
    )
    return fill_missing_sites(
        align_to_catalogue(linked, sites, settings.max_distance), INTERPOLATION_EXPR
    )
