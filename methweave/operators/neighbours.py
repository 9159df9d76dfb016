"""Find each site's nearest observed neighbours without sorting a whole chromosome in one task.

Sites are sorted within fixed-width tiles. Each tile is first padded with overlap rows, the outside rows that could be
neighbours of its own sites, so the result is identical to that of a single window over the whole chromosome:

* for a short search distance, the overlap is every row within that distance of the tile, which needs no extra pass;
* otherwise it is the nearest observed site on each side, taken from a summary with one row per tile.

The input and the catalogue are co-partitioned by chromosome and tile, so a single shuffle serves the catalogue
lookup, the neighbour search and gap detection.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from methweave.functions import exprs
from methweave.functions.genome import TILE_BASES, tile_index
from methweave.functions.methylation import INTERPOLATION_EXPR

# Gaps are matched to catalogue sites in buckets of 2 ** _BUCKET_BITS bases.
_BUCKET_BITS = 10

_TILE_KEYS = ["chr", "tile"]
_OBSERVED_POSITION = "IF(avg IS NULL, NULL, start_pos)"
_DISTANCE_EXPRS = ("start_pos - b_start AS b_dist", "f_start - start_pos AS f_dist")


def is_short_range(search_distance: int) -> bool:
    """Return whether the search distance is bounded and small enough to use as the tile overlap."""
    return 0 < search_distance <= TILE_BASES


def tile_window(by: Sequence[str] = ("sample_id",)) -> str:
    """Build a window spec over one tile's rows, including overlap rows, ordered by position.

    The leading hash does not change the partitioning. It lets the sort distinguish tiles without comparing strings.
    """
    partition_keys = ", ".join([*by, "chr", "tile"])
    return f"(PARTITION BY xxhash64({partition_keys}), {partition_keys} ORDER BY start_pos)"


def with_tile_overlap(df: DataFrame, overlap: int) -> DataFrame:
    """Add ``tile``, replicating each row to every tile within ``overlap`` bases of it."""
    first_tile = tile_index(f"start_pos - {overlap}")
    last_tile = tile_index(f"start_pos + {overlap}")
    return df.selectExpr("*", f"explode(sequence({first_tile}, {last_tile})) AS tile")


def link_neighbours(
    df: DataFrame,
    search_distance: int,
    by: Sequence[str] = ("sample_id",),
    tiles: DataFrame | None = None,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Add each row's previous and next observed site as ``b_start``, ``b_meth``, ``f_start`` and ``f_meth``.

    The result still contains overlap rows; pass it to :func:`drop_overlap_rows` or :func:`align_to_catalogue`.

    Args:
        df: At most one row per ``by``, ``chr`` and ``start_pos``. Rows with a null ``avg`` are unobserved.
        search_distance: Neighbours beyond this distance may be reported as null. 0 or less means no limit.
        by: The grouping columns that identify a series of sites.
        tiles: ``by``, ``chr`` and ``tile`` of tiles to link even if they are far from any row. Only needed when
            aligning to the catalogue with a search distance that is not short-range.
        sites: The distinct catalogue sites. If given, rows are filtered to these sites and gain their ``end_pos``.
    """
    return link_within_tiles(
        partition_by_tile(df, search_distance, by, tiles, sites), by
    )


def partition_by_tile(
    df: DataFrame,
    search_distance: int,
    by: Sequence[str] = ("sample_id",),
    tiles: DataFrame | None = None,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Add ``tile`` and the overlap rows, and repartition by tile: the shuffle step of :func:`link_neighbours`."""
    if not is_short_range(search_distance):
        return _with_boundary_neighbours(df, by, tiles, sites)
    partitioned = with_tile_overlap(df, search_distance).repartition(*_TILE_KEYS)
    return (
        partitioned
        if sites is None
        else _filter_to_catalogue(
            partitioned, _group_catalogue_by_tile(sites, search_distance)
        )
    )


def link_within_tiles(
    tiled: DataFrame, by: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Run the window step of :func:`link_neighbours` on the output of :func:`partition_by_tile`, without a shuffle."""
    # lead runs in linear time, unlike a frame that ends at UNBOUNDED FOLLOWING.
    over_clause = f"IGNORE NULLS OVER {tile_window(by)}"
    return tiled.selectExpr(
        "*",
        f"lag({_OBSERVED_POSITION}) {over_clause} AS b_start",
        f"lag(avg) {over_clause} AS b_meth",
        f"lead({_OBSERVED_POSITION}) {over_clause} AS f_start",
        f"lead(avg) {over_clause} AS f_meth",
    )


def drop_overlap_rows(linked: DataFrame) -> DataFrame:
    """Keep each linked row only in its own tile, and add the neighbour distances ``b_dist`` and ``f_dist``."""
    return linked.filter(f"tile = {tile_index()}").selectExpr("*", *_DISTANCE_EXPRS)


def predict_leave_one_out(linked: DataFrame) -> DataFrame:
    """Interpolate each observed site from its neighbours as ``fast_res``, and add the absolute ``error``."""
    observed = drop_overlap_rows(linked).filter("avg IS NOT NULL")
    return observed.selectExpr(
        "*",
        f"{INTERPOLATION_EXPR} AS fast_res",
        f"abs({INTERPOLATION_EXPR} - avg) AS error",
    )


def align_to_catalogue(
    linked: DataFrame,
    sites: DataFrame,
    max_distance: int,
    by: Sequence[str] = ("sample_id",),
) -> DataFrame:
    """Return one row per catalogue site that is observed or lies within ``max_distance`` of both neighbours.

    Each observed site anchors the interval up to the next one, which is looked up in the matching catalogue tile.
    Only observed sites are sorted, and out-of-range intervals are pruned first, so sparse samples are cheap.
    Missing sites have a null ``strand`` and ``avg``. An observed site is never its own neighbour.

    Args:
        linked: Observed catalogue sites from :func:`link_neighbours`, with a search distance of at least
            ``max_distance``.
        sites: The distinct catalogue sites.
        max_distance: 0 or less keeps every site of every linked tile.
        by: The grouping columns that identify a series of sites.
    """
    in_interval = "start_pos BETWEEN first_pos AND last_pos"
    interval_end = "f_start - 1"
    if max_distance > 0:
        linked = linked.filter("start_pos IS NOT NULL")
        capped_end = f"least({interval_end}, start_pos + {max_distance})"
        interval_end = (
            f"IF(f_start - start_pos <= {2 * max_distance}, {capped_end}, start_pos)"
        )
        in_interval += (
            f" AND (start_pos = anchor OR f_start - start_pos <= {max_distance})"
        )

    first_pos = f"greatest(start_pos, tile * {TILE_BASES})"
    last_pos = f"least({interval_end}, (tile + 1) * {TILE_BASES} - 1)"
    catalogue = _group_catalogue_by_tile(sites, max_distance).hint("shuffle_hash")
    intervals = (
        linked.filter(f"{first_pos} <= {last_pos}")
        .join(catalogue, _TILE_KEYS)
        .selectExpr(
            *by,
            *_TILE_KEYS,
            "start_pos AS anchor",
            f"{first_pos} AS first_pos",
            f"{last_pos} AS last_pos",
            "strand",
            "avg",
            "b_start",
            "b_meth",
            "f_start",
            "f_meth",
            "buckets",
        )
    )
    explode_buckets = f"explode(sequence({_bucket_index('first_pos')}, {_bucket_index('last_pos')})) AS bucket"
    candidates = intervals.selectExpr("*", explode_buckets).selectExpr(
        "*", "inline(try_element_at(buckets, bucket))"
    )
    aligned = candidates.filter(in_interval).selectExpr(
        *by,
        "chr",
        "start_pos",
        "end_pos",
        "IF(start_pos = anchor, strand, NULL) AS strand",
        "IF(start_pos = anchor, avg, NULL) AS avg",
        "IF(start_pos = anchor, b_start, anchor) AS b_start",
        "f_start",
        "IF(start_pos = anchor, b_meth, avg) AS b_meth",
        "f_meth",
    )
    return aligned.selectExpr("*", *_DISTANCE_EXPRS)


def missing_sites(linked: DataFrame, sites: DataFrame, max_distance: int) -> DataFrame:
    """Return the unobserved rows of :func:`align_to_catalogue`."""
    # Materialized sites must be shuffled by tile again, so null out the columns that don't describe a gap's endpoints.
    null_columns = (
        "string(NULL) AS strand",
        "bigint(NULL) AS b_start",
        "double(NULL) AS b_meth",
    )
    gaps = linked.selectExpr("* EXCEPT (strand, b_start, b_meth)", *null_columns)
    return align_to_catalogue(gaps, sites, max_distance).filter("avg IS NULL")


def observed_as_own_neighbours(aligned: DataFrame) -> DataFrame:
    """Make each observed site its own nearest neighbour on both sides, at distance 0."""
    return aligned.selectExpr(
        "* EXCEPT (b_start, f_start, b_meth, f_meth, b_dist, f_dist)",
        f"coalesce({_OBSERVED_POSITION}, b_start) AS b_start",
        f"coalesce({_OBSERVED_POSITION}, f_start) AS f_start",
        "coalesce(avg, b_meth) AS b_meth",
        "coalesce(avg, f_meth) AS f_meth",
    ).selectExpr("*", *_DISTANCE_EXPRS)


def _bucket_index(position: str) -> str:
    return f"shiftright({position}, {_BUCKET_BITS})"


def _group_catalogue_by_tile(sites: DataFrame, search_distance: int = 0) -> DataFrame:
    """Return one row per tile, with ``buckets`` mapping each bucket to its sites.

    Overlap sites are included if ``search_distance`` is short-range.
    """
    return (
        with_tile_overlap(
            sites, search_distance if is_short_range(search_distance) else 0
        )
        .repartition(*_TILE_KEYS)
        .selectExpr("*", f"{_bucket_index('start_pos')} AS bucket")
        .groupBy(*_TILE_KEYS, "bucket")
        .agg(*exprs("collect_list(struct(start_pos, end_pos)) AS sites"))
        .groupBy(_TILE_KEYS)
        .agg(*exprs("map_from_entries(collect_list(struct(bucket, sites))) AS buckets"))
    )


def _filter_to_catalogue(
    partitioned: DataFrame, catalogue: DataFrame, exempt: str = "false"
) -> DataFrame:
    """Keep rows that are ``exempt`` or match a ``catalogue`` site, and add its ``end_pos``, without a shuffle."""
    return (
        partitioned.join(catalogue.hint("shuffle_hash"), _TILE_KEYS)
        .selectExpr(
            "*",
            f"explode_outer(try_element_at(buckets, {_bucket_index('start_pos')})) AS site",
        )
        .filter(f"site.start_pos = start_pos OR {exempt}")
        .selectExpr(*partitioned.columns, "site.end_pos")
    )


def _with_boundary_neighbours(
    df: DataFrame, by: Sequence[str], tiles: DataFrame | None, sites: DataFrame | None
) -> DataFrame:
    """Repartition by tile, adding the nearest observed sites before and after each tile as overlap rows."""
    tiled = df.selectExpr("*", f"{tile_index()} AS tile")
    if sites is None:
        return tiled.unionByName(
            _find_boundary_neighbours(tiled, by, tiles), allowMissingColumns=True
        ).repartition(*_TILE_KEYS)

    # The overlap rows are known only after the shuffle, when a union would force another full shuffle. Instead, add
    # one placeholder row per tile beforehand and expand it into the overlap rows afterwards.
    placeholders = with_tile_overlap(sites, 0).select(_TILE_KEYS).distinct()
    # Both consumers of the shuffle must reference all of its columns, or Spark won't reuse the exchange.
    is_placeholder = " AND ".join(
        f"{name} IS NULL" for name in tiled.columns if name not in _TILE_KEYS
    )
    partitioned = tiled.unionByName(placeholders, allowMissingColumns=True).repartition(
        *_TILE_KEYS
    )
    matched = _filter_to_catalogue(
        partitioned, _group_catalogue_by_tile(sites), exempt=is_placeholder
    )

    site_columns = ", ".join([*by, "start_pos", "avg"])
    overlap_rows = _find_boundary_neighbours(matched, by, tiles, is_placeholder)
    overlap_by_tile = overlap_rows.groupBy(_TILE_KEYS).agg(
        *exprs(f"collect_list(struct({site_columns})) AS borrowed")
    )
    return matched.join(
        overlap_by_tile.hint("shuffle_hash"), _TILE_KEYS, "left"
    ).selectExpr(
        f"* EXCEPT (borrowed, {site_columns})",
        f"inline(IF({is_placeholder}, borrowed, array(struct({site_columns}))))",
    )


def _find_boundary_neighbours(
    tiled: DataFrame,
    by: Sequence[str],
    tiles: DataFrame | None,
    is_placeholder: str = "false",
) -> DataFrame:
    """Return the nearest observed site before and after each tile.

    A tile with no preceding observed site gets a null row instead, which anchors the interval at the tile's start.
    """
    group_keys = [*by, *_TILE_KEYS]
    endpoint_exprs = [
        f"nvl2({agg_func}(at), named_struct('start_pos', {agg_func}(at), 'avg', {agg_func}_by(avg, at)), NULL) AS {name}"
        for agg_func, name in (("min", "first_site"), ("max", "last_site"))
    ]
    summary = (
        tiled.selectExpr("*", f"{_OBSERVED_POSITION} AS at")
        .groupBy(group_keys)
        .agg(*exprs(*endpoint_exprs, f"bool_and({is_placeholder}) AS is_blank"))
        .filter("NOT is_blank")
    )
    if tiles is not None:
        all_tiles = summary.unionByName(
            tiles.select(group_keys), allowMissingColumns=True
        ).repartition(*group_keys[:-1])
        summary = all_tiles.groupBy(group_keys).agg(
            *exprs("max(first_site) AS first_site", "max(last_site) AS last_site")
        )

    over_clause = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(group_keys[:-1])} ORDER BY tile)"
    )
    neighbours = summary.selectExpr(
        *group_keys,
        f"lag(last_site) {over_clause} AS before",
        f"lead(first_site) {over_clause} AS after",
    )
    return neighbours.selectExpr(
        *group_keys, "inline(IF(after IS NULL, array(before), array(before, after)))"
    )
