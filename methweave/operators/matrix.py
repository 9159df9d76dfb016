"""Build the site-by-sample matrix and compute pairwise statistics between its columns.

A self-join of the cohort would produce a row for every pair of samples at every site. Instead, each task reduces its
batches of matrix rows to a few partial aggregates per column pair, and only those are shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame

from methweave.functions import array_literal, double_literal, exprs
from methweave.functions.genome import SITE
from methweave.functions.stats import TOLERANCE, zero_if_negligible
from methweave.workspace import ddl_to_arrow_schema, materialize

_PAIR_KEYS = ["slot_a", "slot_b"]
_MOMENTS_SCHEMA = (
    "slot_a int, slot_b int, n bigint, distance double, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)

# Pivot slots in fixed-size blocks so that the cost per row does not grow with the matrix width.
_SLOTS_PER_BLOCK = 32
_MAX_CELLS_IN_MEMORY = 1 << 20


def build_site_matrix(df: DataFrame, width: int, **count_conditions: str) -> DataFrame:
    """Pivot to one row per site, where ``avgs`` holds the ``avg`` for each ``slot`` below ``width``, or null.

    Each keyword argument adds a column counting the site's rows that satisfy the given condition.
    """
    block_size = min(max(width, 1), _SLOTS_PER_BLOCK)
    pivot_expr = array_literal(
        f"max(IF(offset = {offset}, avg, NULL))" for offset in range(block_size)
    )
    # A site has at most one row per slot, so map-side aggregation would gain nothing.
    blocks = (
        df.repartition(*SITE)
        .selectExpr(
            "*",
            f"int(slot div {block_size}) AS block",
            f"pmod(slot, {block_size}) AS offset",
        )
        .groupBy(*SITE, "block")
        .agg(
            *exprs(
                *[
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                ],
                f"{pivot_expr} AS avgs",
            )
        )
    )
    if width <= block_size:
        return blocks.drop("block")

    block_map_expr = "map_from_entries(collect_list(struct(block, avgs))) AS blocks"
    sites = blocks.groupBy(SITE).agg(
        *exprs(*[f"sum({name}) AS {name}" for name in count_conditions], block_map_expr)
    )
    block_expr = f"coalesce(blocks[number], array_repeat(double(NULL), {block_size}))"
    flatten_expr = f"flatten(transform(sequence(0, {(width - 1) // block_size}), number -> {block_expr}))"
    return sites.selectExpr(
        *SITE, *count_conditions, f"slice({flatten_expr}, 1, {width}) AS avgs"
    )


def compare_columns(
    matrix: DataFrame, partners: Mapping[int, Sequence[int]]
) -> DataFrame:
    """Compare each matrix column with its ``partners``, using only the sites where both are non-null.

    Returns:
        ``slot_a``, ``slot_b``, ``n_sites``, ``mean_abs_diff`` and ``corr``, which is null if either side is constant.
    """
    schema = ddl_to_arrow_schema(_MOMENTS_SCHEMA)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments_by_slot: dict[int, np.ndarray] = {}
        for values in iter_matrix_blocks(batches):
            columns = np.ascontiguousarray(values.T)
            for slot, partner_slots in partners.items():
                moments = _compute_moments(columns, slot, np.array(partner_slots))
                moments_by_slot[slot] = (
                    _merge_moments(moments_by_slot[slot], moments)
                    if slot in moments_by_slot
                    else moments
                )
        for slot, moments in moments_by_slot.items():
            partner_slots = np.array(partners[slot], np.int32)[moments[0] > 0]
            moments = moments[:, moments[0] > 0]
            columns = [
                np.full_like(partner_slots, slot),
                partner_slots,
                moments[0].astype(np.int64),
                *moments[1:],
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    partial_moments = materialize(
        matrix.select("avgs").mapInArrow(reduce_batches, _MOMENTS_SCHEMA)
    )

    # Each task centres its moments on its own means for numerical stability. Re-centre them on the global means.
    global_means = partial_moments.groupBy(_PAIR_KEYS).agg(
        *exprs("sum(n * mean_a) / sum(n) AS a", "sum(n * mean_b) / sum(n) AS b")
    )
    corr = zero_if_negligible(
        """try_divide(
            sum(products + n * (mean_a - a) * (mean_b - b)),
            sqrt(sum(squares_a + n * pow(mean_a - a, 2)) * sum(squares_b + n * pow(mean_b - b, 2))))"""
    )
    metric_exprs = exprs(
        "sum(n) AS n_sites",
        "sum(distance) / sum(n) AS mean_abs_diff",
        f"IF(least(max(high_a) - min(low_a), max(high_b) - min(low_b)) >= {double_literal(TOLERANCE)}, {corr}, NULL) AS corr",
    )
    return (
        partial_moments.join(global_means, _PAIR_KEYS)
        .groupBy(_PAIR_KEYS)
        .agg(*metric_exprs)
    )


def truncated_svd(
    df: DataFrame, width: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` singular values and right singular vectors of the matrix with rows ``cells``.

    MLlib uses repeated distributed matrix-vector products, so no process holds a ``width`` by ``width`` matrix.
    """
    vectors = MLUtils.convertVectorColumnsFromML(
        df.select(array_to_vector("cells").alias("cells"))
    )
    decomposition = RowMatrix(vectors, numCols=width).computeSVD(min(count, width))
    return decomposition.s.toArray(), decomposition.V.toArray().T


def iter_matrix_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield batches of matrix rows as site-by-slot arrays of bounded size, with NaN for nulls."""
    for batch in filter(len, batches):
        values = (
            batch["avgs"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        yield from np.array_split(
            values, min(-(-values.size // _MAX_CELLS_IN_MEMORY), len(values))
        )


def _compute_moments(
    columns: np.ndarray, slot: int, partner_slots: np.ndarray
) -> np.ndarray:
    """Compute the moments of one column against each of its partners.

    The result has one row per :data:`_MOMENTS_SCHEMA` field, excluding the two slot fields.
    """
    both_present = ~np.isnan(columns[slot] + columns[partner_slots])
    n = both_present.sum(1)
    column_stats = []
    deviations = []
    for values in (
        np.broadcast_to(columns[slot], both_present.shape),
        columns[partner_slots],
    ):
        mean = values.sum(1, where=both_present) / np.maximum(n, 1)
        deviations.append(np.where(both_present, values - mean[:, None], 0))
        low = values.min(1, where=both_present, initial=np.inf)
        high = values.max(1, where=both_present, initial=-np.inf)
        column_stats += [mean, np.square(deviations[-1]).sum(1), low, high]
    distance = np.abs(columns[slot] - columns[partner_slots]).sum(1, where=both_present)
    return np.array([n, distance, np.multiply(*deviations).sum(1), *column_stats])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of sites, centring the result on their pooled means."""
    mean_idx, squares_idx, min_idx, max_idx = (
        np.array([row, row + 4]) for row in range(3, 7)
    )
    pooled = left + right
    mean_deltas = right[mean_idx] - left[mean_idx]
    right_weight = right[0] / np.maximum(pooled[0], 1)
    pooled[2] += left[0] * right_weight * mean_deltas.prod(axis=0)
    pooled[squares_idx] += left[0] * right_weight * mean_deltas**2
    pooled[mean_idx] = left[mean_idx] + right_weight * mean_deltas
    pooled[min_idx], pooled[max_idx] = np.minimum(
        left[min_idx], right[min_idx]
    ), np.maximum(left[max_idx], right[max_idx])
    return pooled
