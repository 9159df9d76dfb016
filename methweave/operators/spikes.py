"""Iteratively remove spikes, observed sites that are outliers relative to their neighbours, until none remain.

Each removal changes the errors of adjacent sites, so detection must be repeated. To avoid a shuffle per round, each
chromosome is split into blocks with equal site counts, and one task runs several rounds on a block plus a margin of
sites on both sides. A round looks two sites in each direction and never removes two adjacent sites, so a margin of
``2 ** (n + 1) - 2`` sites keeps a block's result exact for ``n`` rounds.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from methweave.functions.genome import SAMPLE_SITE, tile_index
from methweave.functions.stats import TOLERANCE
from methweave.workspace import materialize_lookup_table, materialize

_CHROMOSOME_KEYS = ["sample_id", "chr"]
_SPIKES_SCHEMA = "sample_id string, chr string, start_pos bigint, avg double, round_no int, error double"


def find_spikes(
    observed: DataFrame,
    max_error: float = 50.0,
    block_sites: int = 16_384,
    rounds_per_pass: int = 8,
) -> DataFrame:
    """Return the removed sites, each with its removal ``round_no`` and its leave-one-out ``error`` in that round.

    A site is removed when its error exceeds ``max_error``, exceeds the previous site's error, and is at least the
    next site's error. ``block_sites`` and ``rounds_per_pass`` affect only performance, not the result.
    """
    remaining = materialize(observed.select(*SAMPLE_SITE, "avg"))
    pass_results: list[DataFrame] = []
    while True:
        rounds = range(
            len(pass_results) * rounds_per_pass + 1,
            (len(pass_results) + 1) * rounds_per_pass + 1,
        )
        spikes = materialize(
            _run_detection_pass(remaining, rounds, max_error, block_sites)
        )
        pass_results.append(spikes)

        unconverged_keys = spikes.filter(f"round_no = {rounds[-1]}").select(
            _CHROMOSOME_KEYS
        )
        if unconverged_keys.isEmpty():
            return reduce(DataFrame.unionByName, pass_results)
        unconverged_sites = remaining.join(
            unconverged_keys.distinct(), _CHROMOSOME_KEYS, "left_semi"
        )
        remaining = materialize(
            unconverged_sites.join(spikes, SAMPLE_SITE, "left_anti")
        )


def _run_detection_pass(
    sites: DataFrame, rounds: range, max_error: float, block_sites: int
) -> DataFrame:
    """Return the spikes found in the given rounds. Each block emits only its own sites, excluding its margins."""

    def detect_block_spikes(block: pa.Table) -> pa.Table:
        block = block.sort_by("start_pos")
        round_no, error = _remove_spikes_iteratively(
            block["start_pos"].to_numpy(), block["avg"].to_numpy(), rounds, max_error
        )
        rank = block["sites_before"][0].as_py() + np.arange(len(block))
        in_block = rank // block_sites == block["block"][0].as_py()
        site_columns = {name: block[name] for name in (*SAMPLE_SITE, "avg")}
        return pa.table({**site_columns, "round_no": round_no, "error": error}).filter(
            in_block & (round_no > 0)
        )

    blocks = _assign_blocks(sites, block_sites, margin=2 ** (len(rounds) + 1) - 2)
    return blocks.groupBy(*_CHROMOSOME_KEYS, "block").applyInArrow(
        detect_block_spikes, _SPIKES_SCHEMA
    )


def _assign_blocks(sites: DataFrame, block_sites: int, margin: int) -> DataFrame:
    """Replicate each tile to every block that needs any of its sites. ``sites_before`` is the tile's row offset."""
    tiled = sites.selectExpr("*", f"{tile_index()} AS tile")
    first_rank = f"greatest(sites_before - {margin}, 0)"
    last_rank = f"(sites_before + count - 1 + {margin})"
    block_assignments = (
        tiled.groupBy(*_CHROMOSOME_KEYS, "tile")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY sample_id, chr ORDER BY tile) - count AS sites_before",
        )
        .selectExpr(
            "*",
            f"explode(sequence({first_rank} div {block_sites}, {last_rank} div {block_sites})) AS block",
        )
    )
    return tiled.join(
        materialize_lookup_table(block_assignments), [*_CHROMOSOME_KEYS, "tile"]
    ).drop("tile", "count")


def _remove_spikes_iteratively(
    positions: np.ndarray, values: np.ndarray, rounds: range, max_error: float
) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive sites, return each one's removal round (0 if it is kept) and its error in that round."""
    removal_round = np.zeros(len(values), np.int32)
    final_error = np.zeros(len(values))
    for round_no in rounds:
        remaining = np.flatnonzero(removal_round == 0)
        gaps = np.diff(positions[remaining])
        levels = values[remaining]
        error = np.abs(
            (levels[:-2] * gaps[1:] + levels[2:] * gaps[:-1]) / (gaps[1:] + gaps[:-1])
            - levels[1:-1]
        )
        error_delta = np.diff(error, prepend=0, append=0)
        is_spike = (
            (error - max_error > TOLERANCE)
            & (error_delta[:-1] > TOLERANCE)
            & (error_delta[1:] <= TOLERANCE)
        )
        if not is_spike.any():
            break
        removed = remaining[1:-1][is_spike]
        removal_round[removed], final_error[removed] = round_no, error[is_spike]
    return removal_round, final_error
