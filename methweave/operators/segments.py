"""Segment chains of sites of any length into low and high methylation using the minimum-cost two-state path.

The effect of all sites on one side of a site reduces to a single number, the preference: the cost of the low state
minus that of the high state. The switch penalty bounds this preference, so each site applies the transfer function
``clip(preference + lean, -STATE_SWITCH_PENALTY, STATE_SWITCH_PENALTY)``, where ``lean`` is the site's own cost
difference. These functions are closed under composition. Each tile is therefore reduced to one function per
direction, a short scan over those yields the preferences at the tile boundaries, and all tiles are then decoded
independently. The result is exact.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from methweave.functions import double_literal, exprs
from methweave.functions.genome import tile_index
from methweave.functions.stats import TOLERANCE
from methweave.workspace import materialize

STATE_SWITCH_PENALTY = 100

# Decoding needs a few hundred bytes per site and an Arrow batch holds thousands of tiles, so decode in chunks.
_SITE_BATCH_SIZE = 65_536

_TILE_KEYS = ["sample_id", "chr", "tile"]
_RUNS_SCHEMA = (
    "sample_id string, chr string, first_pos bigint, last_pos bigint, is_low boolean, n_sites bigint, "
    "n_imputed bigint, total double, opens_tile boolean, closes_tile boolean"
)


def segment_methylation(imputed: DataFrame, max_gap: int) -> DataFrame:
    """Return maximal runs of one ``state``, ``low`` or ``high``, in chains of sites at most ``max_gap`` bases apart.

    A low site costs its rounded percentage, a high site costs 100 minus that, and a state change costs
    :data:`STATE_SWITCH_PENALTY`. Each chain gets its minimum-cost path, with ties broken by fewest low sites.
    """
    rounded_percent = f"least(floor(avg + 0.5D + {double_literal(TOLERANCE)}), 100)"
    site_struct = (
        f"struct(start_pos, 2 * {rounded_percent} - 100 AS lean, avg, is_imputed)"
    )
    partitioned = (
        imputed.filter("avg IS NOT NULL")
        .selectExpr("*", f"{tile_index()} AS tile")
        .repartition(*_TILE_KEYS)
    )
    tiles = materialize(
        partitioned.groupBy(_TILE_KEYS).agg(
            *exprs(f"sort_array(collect_list({site_struct})) AS sites")
        )
    )

    summaries = tiles.selectExpr(
        *_TILE_KEYS,
        f"{_tile_transfer_function('sites', max_gap)} AS forward",
        f"{_tile_transfer_function('reverse(sites)', max_gap)} AS backward",
    )
    boundary_preferences = summaries.groupBy("sample_id", "chr").applyInArrow(
        lambda tile_summaries: _propagate_boundary_preferences(tile_summaries, max_gap),
        "sample_id string, chr string, tile bigint, forward bigint, backward bigint",
    )
    runs = materialize(
        tiles.join(boundary_preferences, _TILE_KEYS).mapInArrow(
            lambda batches: _decode(batches, max_gap), _RUNS_SCHEMA
        )
    )

    # Only a tile's first and last runs can merge across tile boundaries.
    over_clause = "OVER (PARTITION BY sample_id, chr ORDER BY first_pos)"
    is_continuation = f"opens_tile AND is_low = lag(is_low) {over_clause} AND first_pos - lag(last_pos) {over_clause} <= {max_gap}"
    agg_exprs = exprs(
        "max(last_pos) AS last_pos",
        *[f"sum({name}) AS {name}" for name in ("n_sites", "n_imputed", "total")],
    )
    boundary_runs = (
        runs.filter("opens_tile OR closes_tile")
        .selectExpr("*", f"IF({is_continuation}, NULL, first_pos) AS opening")
        .selectExpr("* EXCEPT (first_pos)", f"max(opening) {over_clause} AS first_pos")
        .groupBy("sample_id", "chr", "first_pos", "is_low")
        .agg(*agg_exprs)
    )
    return boundary_runs.unionByName(
        runs.filter("NOT (opens_tile OR closes_tile)").select(boundary_runs.columns)
    ).selectExpr(
        "sample_id",
        "chr",
        "first_pos",
        "last_pos",
        "IF(is_low, 'low', 'high') AS state",
        "n_sites",
        "n_imputed",
        "total / n_sites AS mean_avg",
    )


def _tile_transfer_function(sites: str, max_gap: int) -> str:
    """Build an expression for a tile's transfer function ``clip(x + shift, low, high)`` and end position ``at``."""

    def update_bound(bound: str) -> str:
        previous_bound = f"IF(abs(site.start_pos - map.at) > {max_gap}, 0, map.{bound})"
        return f"'{bound}', greatest(least({previous_bound} + site.lean, {STATE_SWITCH_PENALTY}), -{STATE_SWITCH_PENALTY})"

    return f"""aggregate(
        {sites},
        named_struct('at', bigint(NULL), 'shift', 0L, 'low', -{STATE_SWITCH_PENALTY}L, 'high', {STATE_SWITCH_PENALTY}L),
        (map, site) -> named_struct(
            'at', site.start_pos, 'shift', map.shift + site.lean, {update_bound("low")}, {update_bound("high")}))"""


def _pass_along(
    maps: np.ndarray, restarts: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return the input to each transfer function in ``maps``: ``initial`` at restarts, else the previous output."""
    shift, low, high = maps
    low, high = (
        np.where(restarts, np.clip(initial + shift, low, high), bound)
        for bound in (low, high)
    )
    shift, stride = shift.copy(), 1
    # Prefix scan by recursive doubling: compose each function with its predecessors until it is constant.
    while (low != high).any():
        shifted_bounds = np.stack([low[:-stride], high[:-stride]]) + shift[stride:]
        low[stride:], high[stride:] = np.clip(
            shifted_bounds, low[stride:], high[stride:]
        )
        shift[stride:], stride = shift[stride:] + shift[:-stride], 2 * stride
    return np.where(restarts, initial, np.roll(low, 1))


def _propagate_boundary_preferences(tile_summaries: pa.Table, max_gap: int) -> pa.Table:
    """Compute the incoming preference from both directions for each tile of one sample's chromosome."""
    tiles = tile_summaries.sort_by("tile")
    forward, backward = (
        np.array(tiles[name].combine_chunks().flatten())
        for name in ("forward", "backward")
    )
    chain_breaks = backward[0, 1:] - forward[0, :-1] > max_gap
    from_left = _pass_along(forward[1:], np.append(True, chain_breaks), np.int64(0))
    from_right = _pass_along(
        backward[1:, ::-1], np.append(True, chain_breaks[::-1]), np.int64(0)
    )[::-1]
    return (
        tiles.select(_TILE_KEYS)
        .append_column("forward", [from_left])
        .append_column("backward", [from_right])
    )


def _rebatch_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole tiles, each with fewer than :data:`_SITE_BATCH_SIZE` sites excluding its last tile."""
    for batch in batches:
        sizes = batch["sites"].value_lengths().to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // _SITE_BATCH_SIZE, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]


def _decode(
    batches: Iterable[pa.RecordBatch], max_gap: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_tiles(batches):
        positions, cost_diff, avg, is_imputed = (
            np.asarray(field) for field in batch["sites"].flatten().flatten()
        )
        tile_idx = np.repeat(np.arange(len(batch)), batch["sites"].value_lengths())
        is_tile_start = np.diff(tile_idx, prepend=-1) > 0
        is_after_gap = np.diff(positions, prepend=positions[0]) > max_gap
        is_tile_end = np.roll(is_tile_start, -1)
        restarts = is_tile_start | is_after_gap

        maps = np.stack(
            [
                cost_diff,
                np.full_like(cost_diff, -STATE_SWITCH_PENALTY),
                np.full_like(cost_diff, STATE_SWITCH_PENALTY),
            ]
        )
        from_left = _pass_along(
            maps, restarts, batch["forward"].to_numpy()[tile_idx] * is_tile_start
        )
        from_next_tile = batch["backward"].to_numpy()[tile_idx] * is_tile_end
        from_right = _pass_along(
            maps[:, ::-1], np.roll(restarts, -1)[::-1], from_next_tile[::-1]
        )[::-1]
        is_low = from_left + cost_diff + from_right < 0

        run_starts = np.flatnonzero(restarts | (is_low != np.roll(is_low, 1)))
        run_ends = np.append(run_starts[1:], len(tile_idx)) - 1
        yield pa.record_batch(
            {
                "sample_id": batch["sample_id"].take(tile_idx[run_starts]),
                "chr": batch["chr"].take(tile_idx[run_starts]),
                "first_pos": positions[run_starts],
                "last_pos": positions[run_ends],
                "is_low": is_low[run_starts],
                "n_sites": run_ends - run_starts + 1,
                "n_imputed": np.add.reduceat(is_imputed, run_starts, dtype=np.int64),
                "total": np.add.reduceat(avg, run_starts),
                "opens_tile": is_tile_start[run_starts],
                "closes_tile": is_tile_end[run_ends],
            }
        )
