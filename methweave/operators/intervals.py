"""Range-join sites to half-open genomic intervals of any length using equi-joins.

Positions are binned into a hierarchy of cells, each nested in a parent cell at the next level. An interval is split
into at most two runs of whole cells per level, and each run lies in a single parent, which becomes the join key. An
interval therefore expands to only a few rows regardless of its length, and its long runs read pre-aggregated cell
sums instead of individual sites.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from methweave.functions import array_literal, exprs
from methweave.functions.genome import SITE

# Each level is (cell width, parent width), as powers of two. The top-level parent is the whole chromosome.
_CHROMOSOME_BITS = 63
_LEVELS = ((0, 10), (10, 15), (15, 20), (20, 27), (27, _CHROMOSOME_BITS))

_CELL_IN_RUN_CONDITION = "chr = run_chr AND level = run_level AND parent = run_parent AND cell >= run_start AND cell < run_end"


def sites_in_regions(sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``chr`` and ``start_pos`` of the sites that fall in any region. The result may contain duplicates."""
    cells = sites.selectExpr(*SITE, _explode_cells(_LEVELS))
    return cells.join(
        _runs(regions, []).distinct(), expr(_CELL_IN_RUN_CONDITION), "left_semi"
    ).selectExpr(*SITE)


def sum_by_region(
    df: DataFrame,
    regions: DataFrame,
    by: Sequence[str],
    region_columns: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` over the rows of ``df`` positioned in each region, grouped by the ``by`` columns.

    ``df`` is read twice, so materialize it first.
    """
    sum_exprs = exprs(*[f"sum({name}) AS {name}" for name in measures])

    def assign_cells(source: DataFrame, levels: Sequence[tuple[int, int]]) -> DataFrame:
        return source.selectExpr(*by, "chr", _explode_cells(levels), *measures)

    fine_sums = (
        assign_cells(df, _LEVELS[1:2])
        .groupBy(*by, "chr", expr("cell AS start_pos"))
        .agg(*sum_exprs)
    )
    rollup_sums = (
        assign_cells(fine_sums, _LEVELS[1:])
        .groupBy(*by, "chr", "level", "parent", "cell")
        .agg(*sum_exprs)
    )
    cells = assign_cells(df, _LEVELS[:1]).unionByName(rollup_sums)
    return (
        cells.join(_runs(regions, region_columns), expr(_CELL_IN_RUN_CONDITION))
        .groupBy(*by, *region_columns)
        .agg(*sum_exprs)
    )


def _round_down(position: str, bits: int) -> str:
    return f"shiftleft(shiftright({position}, {bits}), {bits})"


def _round_up(position: str, bits: int) -> str:
    return "-" + _round_down(f"-{position}", bits)


def _explode_cells(levels: Sequence[tuple[int, int]]) -> str:
    """Build a generator expression for the cell containing ``start_pos`` at each level, keyed by its first base."""
    cells = [
        f"struct({bits}, shiftright(start_pos, {parent_bits}), {_round_down('start_pos', bits)})"
        for bits, parent_bits in levels
    ]
    return f"inline({array_literal(cells)}) AS (level, parent, cell)"


def _runs(regions: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Split each region into disjoint runs of whole cells. Empty and reversed regions produce no rows."""
    runs = []
    for bits, parent_bits in _LEVELS:
        cell_start = _round_up("start_pos", bits)
        cell_end = _round_down("end_pos", bits)
        if parent_bits == _CHROMOSOME_BITS:
            bounds = [(cell_start, cell_end)]
        else:
            parent_start = _round_up("start_pos", parent_bits)
            parent_end = _round_down("end_pos", parent_bits)
            bounds = [
                (cell_start, f"least({cell_end}, {parent_start})"),
                (f"greatest({parent_start}, {parent_end})", cell_end),
            ]
        runs += [
            f"struct({bits}, shiftright({start}, {parent_bits}), {start}, {end})"
            for start, end in bounds
        ]
    explode_runs = (
        f"inline({array_literal(runs)}) AS (run_level, run_parent, run_start, run_end)"
    )
    return regions.selectExpr(*keep_columns, "chr AS run_chr", explode_runs).filter(
        "run_start < run_end"
    )
