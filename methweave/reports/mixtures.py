"""Tissue deconvolution of each sample, using reference profiles built from the rest of the cohort."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from methweave.cohort import Cohort
from methweave.functions import exprs
from methweave.operators.matrix import iter_matrix_blocks
from methweave.reports.analysis import EPSILON, cohort_matrix
from methweave.workspace import ddl_to_arrow_schema, materialize

MIN_SITES = 20

_PRODUCTS_SCHEMA = (
    "slot int, tissue_a int, tissue_b int, n_sites bigint, product double"
)
_MIXTURE_SCHEMA = (
    "sample_id string, tissue string, n_sites bigint, share double, rmse double"
)


def estimate_tissue_mixtures(imputed: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Return each tissue's ``share`` in the best-fitting mixture for each sample, along with the ``rmse`` of the fit.

    A tissue's reference profile is the mean of the other samples of that tissue in the sample sheet. A sample is
    fitted on its sites where every tissue has a profile, provided there are at least :data:`MIN_SITES`. The weights
    sum to one, so a mixture's residual is the weighted sum of the profiles' residuals. Spark sums the pairwise
    residual products over all sites, which leaves one tissue-by-tissue quadratic program per sample.
    """
    imputed = materialize(
        imputed.filter("avg IS NOT NULL").drop("end_pos", "strand", "sample")
    )
    cohort = Cohort.of(imputed)
    tissue_by_slot = dict(
        sample_sheet.join(cohort.roster(), "sample_id")
        .select("slot", "tissue")
        .dropna()
        .collect()
    )
    sample_ids = cohort.sample_ids
    tissues = sorted(set(tissue_by_slot.values()))
    membership = np.array(
        [
            [tissue_by_slot.get(slot) == tissue for tissue in tissues]
            for slot in range(len(sample_ids))
        ],
        bool,
    )
    schema = ddl_to_arrow_schema(_MIXTURE_SCHEMA)

    def fit_sample(sums: pa.Table) -> pa.Table:
        sums = sums.sort_by([("tissue_a", "ascending"), ("tissue_b", "ascending")])
        tissue_indices = np.unique(sums["tissue_a"])
        n_sites = sums["n_sites"][0].as_py()
        gram = sums["product"].to_numpy().reshape(len(tissue_indices), -1) / n_sites
        weights = solve_mixture_weights(gram)
        weights_and_rmse = np.append(weights, np.sqrt(max(weights @ gram @ weights, 0)))
        *weights, rmse = np.where(weights_and_rmse < EPSILON, 0, weights_and_rmse)
        rows = [
            (sample_ids[sums["slot"][0].as_py()], tissues[index], n_sites, weight, rmse)
            for index, weight in zip(tissue_indices, weights)
        ]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return (
        cohort_matrix(imputed, cohort)
        .select("avgs")
        .mapInArrow(
            lambda batches: _sum_residual_products(batches, membership),
            _PRODUCTS_SCHEMA,
        )
        .groupBy("slot", "tissue_a", "tissue_b")
        .agg(*exprs("sum(n_sites) AS n_sites", "sum(product) AS product"))
        .filter(f"n_sites >= {MIN_SITES}")
        .groupBy("slot")
        .applyInArrow(fit_sample, _MIXTURE_SCHEMA)
    )


def solve_mixture_weights(gram: np.ndarray) -> np.ndarray:
    """Return the non-negative ``weights`` that sum to one and minimise ``weights @ gram @ weights`` (Wolfe, 1976)."""
    gram = gram / (np.diag(gram).max() or 1)
    weights = np.eye(len(gram))[np.diag(gram).argmin()]
    while (gradient := gram @ weights).min() < (loss := weights @ gradient) - 1e-13:
        candidate = _solve_active_set(
            gram, weights, np.union1d(np.flatnonzero(weights), gradient.argmin())
        )
        if candidate @ gram @ candidate >= loss:
            break
        weights = candidate
    return weights


def _solve_active_set(
    gram: np.ndarray, weights: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Step towards the optimal mixture of the ``active`` tissues, dropping any tissue whose weight reaches zero."""
    while True:
        target = np.zeros(len(weights))
        target[active] = np.linalg.lstsq(
            gram[np.ix_(active, active)] + 1, np.ones(len(active))
        )[0]
        target /= target.sum()
        if not len(negative_indices := np.flatnonzero(target < 0)):
            return target
        step_sizes = weights[negative_indices] / (
            weights[negative_indices] - target[negative_indices]
        )
        weights = weights + step_sizes.min() * (target - weights)
        active = active[active != negative_indices[step_sizes.argmin()]]


def _sum_residual_products(
    batches: Iterable[pa.RecordBatch], membership: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's per-sample sums of pairwise residual products (tissue profile minus sample value)."""
    samples_per_tissue = membership.sum(axis=0)
    reference_tissues = {
        slot: np.flatnonzero(samples_per_tissue > tissue_mask)
        for slot, tissue_mask in enumerate(membership)
    }
    sums = {
        slot: np.zeros((len(tissue_indices), len(tissue_indices)))
        for slot, tissue_indices in reference_tissues.items()
    }
    n_sites = np.zeros(len(membership), np.int64)
    for values in iter_matrix_blocks(batches):
        present = ~np.isnan(values)
        totals = np.nan_to_num(values) @ membership
        counts = present.astype(float) @ membership
        for slot, tissue_indices in reference_tissues.items():
            reference_counts = (
                counts[:, tissue_indices] - membership[slot, tissue_indices]
            )
            rows = np.flatnonzero(present[:, slot] & reference_counts.all(axis=1))
            sample_values = values[rows, slot, None]
            residuals = (
                totals[np.ix_(rows, tissue_indices)]
                - sample_values * membership[slot, tissue_indices]
            ) / reference_counts[rows] - sample_values
            sums[slot] += residuals.T @ residuals
            n_sites[slot] += len(rows)
    for slot in np.flatnonzero(n_sites):
        tissue_indices = reference_tissues[slot].astype(np.int32)
        pairs = np.repeat(tissue_indices, len(tissue_indices)), np.tile(
            tissue_indices, len(tissue_indices)
        )
        slots = np.full(len(tissue_indices) ** 2, slot, np.int32)
        site_counts = np.full(len(tissue_indices) ** 2, n_sites[slot])
        columns = {
            "slot": slots,
            "tissue_a": pairs[0],
            "tissue_b": pairs[1],
            "n_sites": site_counts,
        }
        yield pa.record_batch(columns | {"product": sums[slot].ravel()})
