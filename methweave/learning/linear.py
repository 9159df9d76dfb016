"""Fit least-squares models for every sample and fold from a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from methweave.functions import array_literal, exprs
from methweave.functions.stats import TOLERANCE
from methweave.learning.examples import MIN_TRAINING_ROWS
from methweave.workspace import ddl_to_arrow_schema

_FIT_SCHEMA = (
    "sample_id string, fold int, penalty double, n_train bigint, mean_avg double, intercept double, "
    "weights array<double>, rmse double"
)

# Eigenvalues of the feature covariance below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-11


def fit_least_squares(
    examples: DataFrame,
    feature_cols: Sequence[str],
    folds: Sequence[int],
    penalties: Sequence[float] = (0.0,),
) -> DataFrame:
    """Regress ``avg`` on ``feature_cols`` per sample, held-out fold and ridge penalty. Null features are treated as 0.

    Spark aggregates one Gram matrix per fold, so each fit only sums its training folds and solves a small system.
    Rank-deficient systems use the minimum-norm solution. Samples with too few rows are skipped.
    """
    terms = ["1D", *[f"coalesce({name}, 0D)" for name in feature_cols], "avg"]
    aggs = exprs(
        array_literal(
            f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
        )
        + " AS products",
        array_literal(f"min({term})" for term in terms[1:-1]) + " AS lowest",
        array_literal(f"max({term})" for term in terms[1:-1]) + " AS highest",
    )
    schema = ddl_to_arrow_schema(_FIT_SCHEMA)

    def fit_sample(fold_stats: pa.Table) -> pa.Table:
        products, mins, maxs = (
            np.array(fold_stats[name].to_pylist())
            for name in ("products", "lowest", "highest")
        )
        if products[:, 0].sum() < MIN_TRAINING_ROWS:
            return schema.empty_table()
        fits = []
        for fold in folds:
            is_train = fold_stats["fold"].to_numpy() != fold
            has_variance = (
                maxs[is_train].max(0, initial=-np.inf)
                - mins[is_train].min(0, initial=np.inf)
                >= TOLERANCE
            )
            key = {"sample_id": fold_stats["sample_id"][0].as_py(), "fold": fold}
            fits += [
                key
                | _solve_normal_equations(
                    products[is_train].sum(0), has_variance, penalty
                )
                for penalty in penalties
            ]
        return pa.Table.from_pylist(fits, schema)

    return (
        examples.groupBy("sample_id", "fold")
        .agg(*aggs)
        .groupBy("sample_id")
        .applyInArrow(fit_sample, _FIT_SCHEMA)
    )


def linear_prediction_expr(feature_cols: Sequence[str]) -> str:
    """Return SQL for ``intercept`` plus the dot product of ``weights`` and the features, for rows joined to a fit."""
    terms = [
        f"weights[{index}] * coalesce({name}, 0D)"
        for index, name in enumerate(feature_cols)
    ]
    return f"(intercept + {' + '.join(terms)})"


def _solve_normal_equations(
    products: np.ndarray, has_variance: np.ndarray, penalty: float
) -> dict:
    moments = np.zeros((len(has_variance) + 2,) * 2)
    moments[np.triu_indices(len(moments))] = products
    moments += np.triu(moments, 1).T
    moments /= max(products[0], 1)

    mean = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(mean, mean)
    cov_xx = covariance[:-1, :-1] * np.outer(has_variance, has_variance)
    cov_xy = covariance[:-1, -1] * has_variance
    regularized_cov = cov_xx + penalty * np.diag(np.diag(cov_xx))
    weights = np.linalg.pinv(regularized_cov, _RANK_TOLERANCE, hermitian=True) @ cov_xy
    return {
        "penalty": penalty,
        "n_train": int(products[0]),
        "mean_avg": mean[-1],
        "intercept": mean[-1] - weights @ mean[:-1],
        "weights": weights,
        "rmse": np.sqrt(
            max(covariance[-1, -1] - weights @ (2 * cov_xy - cov_xx @ weights), 0)
        ),
    }
