"""MLlib random forests and gradient-boosted trees, fitted per sample on all of its rows and raw predictors."""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from methweave.learning.candidates import GBTConfig, RandomForestConfig
from methweave.learning.depths import ForestTop, truncate_forests
from methweave.learning.examples import FOLDS, Examples, TrainableSample
from methweave.learning.per_sample import run_concurrently
from methweave.operators.features import PREDICTORS
from methweave.workspace import create_literal_table

TreeModel = RandomForestRegressionModel | GBTRegressionModel

MAX_BOOSTING_ROUNDS = 100
EARLY_STOPPING_ROUNDS = 3
_MIN_LEAF_ROWS = 5
_PREDICTORS_PER_SPLIT = 4

# With this many rows, boosting rarely stops within a third of its rounds, so shorter fits would be wasted.
_LONG_BOOSTING_ROW_THRESHOLD = 100_000


def fit_trees(
    candidate: RandomForestConfig | GBTConfig, rows: DataFrame, seed: int
) -> TreeModel:
    """Fit a model that predicts ``label`` from ``features``. Its prediction column is named after the ``model_id``."""
    params = {
        "maxDepth": candidate.depth,
        "minInstancesPerNode": _MIN_LEAF_ROWS,
        "predictionCol": candidate.model_id,
    }
    if isinstance(candidate, RandomForestConfig):
        subset_size = str(_PREDICTORS_PER_SPLIT)
        estimator = RandomForestRegressor(
            numTrees=candidate.trees,
            featureSubsetStrategy=subset_size,
            seed=seed,
            **params,
        )
    else:
        # Halve the learning rate: MLlib steps along the gradient of the squared error, which is twice the residual.
        estimator = GBTRegressor(
            maxIter=candidate.rounds,
            stepSize=candidate.learning_rate / 2,
            seed=seed,
            **params,
        )
    return estimator.fit(rows)


def fit_folds(
    candidate: RandomForestConfig | GBTConfig, rows: DataFrame, seed: int
) -> dict[int, TreeModel]:
    """Fit one model per held-out fold, each trained on the remaining folds."""
    spark = rows.sparkSession
    n_tasks = rows.rdd.getNumPartitions()
    return run_concurrently(
        spark,
        lambda fold: fit_trees(candidate, rows[rows.fold != fold], seed),
        FOLDS,
        lambda _: n_tasks,
    )


def predict_out_of_fold(
    rows: DataFrame, fold_models: Sequence[Mapping[int, TreeModel | ForestTop]]
) -> DataFrame:
    """Add out-of-fold predictions, scoring each row with the models that were not trained on its fold."""

    def predict_fold(fold: int) -> DataFrame:
        return reduce(
            lambda scored_df, models: models[fold].transform(scored_df),
            fold_models,
            rows[rows.fold == fold],
        )

    return reduce(DataFrame.union, map(predict_fold, FOLDS))


def apply_early_stopping(errors: Sequence[float]) -> list[float]:
    """Truncate a learning curve after ``EARLY_STOPPING_ROUNDS`` consecutive rounds without a new minimum."""
    cutoffs = (
        length
        for length in range(1, len(errors))
        if length - np.argmin(errors[:length]) > EARLY_STOPPING_ROUNDS
    )
    return list(errors[: next(cutoffs, len(errors))])


def compute_learning_curve(model: GBTRegressionModel, rows: DataFrame) -> list[float]:
    """Return the mean squared error on ``rows`` after each boosting round."""
    return list(model.evaluateEachIteration(rows, "squared"))


def best_round(
    sample: TrainableSample, rows: DataFrame, models: Mapping[int, GBTRegressionModel]
) -> int:
    """Return the number of boosting rounds selected by early stopping on the cross-validated error."""
    fold_sizes = {fold: size for fold, size in zip(FOLDS, sample.fold_sizes) if size}
    curves = run_concurrently(
        rows.sparkSession,
        lambda fold: compute_learning_curve(models[fold], rows[rows.fold == fold]),
        fold_sizes,
    )
    return 1 + int(
        np.argmin(
            apply_early_stopping(
                np.average(list(curves.values()), 0, list(fold_sizes.values()))
            )
        )
    )


def compare_forest_depths(
    examples: Examples, depths: Sequence[int], seed: int
) -> DataFrame:
    """Return each sample's cross-validated RMSE per forest depth, with the best depth flagged as ``chosen``."""
    configs = [RandomForestConfig(depth) for depth in depths]

    def fit(sample: TrainableSample, rows: DataFrame) -> list[tuple]:
        deep_models = fit_folds(RandomForestConfig(max(depths)), rows, seed)
        scored_df = predict_out_of_fold(
            rows,
            [
                truncate_forests(rows.sparkSession, deep_models, config)
                for config in configs
            ],
        )
        errors = scored_df.selectExpr(
            *[f"sqrt(avg(pow({config.model_id} - avg, 2)))" for config in configs]
        ).first()
        _, best_depth = min(zip(errors, depths))
        return [
            (depth, sample.n_train, error, depth == best_depth)
            for depth, error in zip(depths, errors)
        ]

    results = examples.fit_each(fit, jobs_each=len(FOLDS))
    return _results_to_df(
        examples,
        results,
        "max_depth int, n_train bigint, cv_rmse double, chosen boolean",
    )


def compute_boosting_curves(examples: Examples, seed: int) -> DataFrame:
    """Return each sample's validation error per boosting round, holding out one of five folds for early stopping."""

    def fit(sample: TrainableSample, rows: DataFrame) -> list[tuple]:
        fold, n_valid = next(
            (fold, size) for fold, size in zip(FOLDS, sample.fold_sizes) if size
        )
        # MLlib supports neither early-stopping patience nor warm starts, so refit with increasingly many rounds.
        round_limits = (
            MAX_BOOSTING_ROUNDS // 6,
            MAX_BOOSTING_ROUNDS // 3,
            MAX_BOOSTING_ROUNDS,
        )
        for rounds in (
            round_limits
            if sample.n_train < _LONG_BOOSTING_ROW_THRESHOLD
            else round_limits[-1:]
        ):
            model = fit_trees(GBTConfig(rounds=rounds), rows[rows.fold != fold], seed)
            curve = apply_early_stopping(
                compute_learning_curve(model, rows[rows.fold == fold])
            )
            if len(curve) - np.argmin(curve) > EARLY_STOPPING_ROUNDS:
                break
        return [(sample.n_train, n_valid, len(curve), 1 + int(np.argmin(curve)), curve)]

    columns = "n_rows bigint, n_valid bigint, n_rounds int, best_round int, valid_mse array<double>"
    return _results_to_df(examples, examples.fit_each(fit), columns)


def compute_feature_importance(examples: Examples, seed: int) -> DataFrame:
    """Return per-sample random forest feature importances: each predictor's share of the squared error reduction."""

    def fit(sample: TrainableSample, rows: DataFrame) -> list[tuple]:
        importances = fit_trees(
            RandomForestConfig(), rows, seed
        ).featureImportances.toArray()
        return [
            (name, sample.n_train, importance)
            for name, importance in zip(PREDICTORS, importances)
        ]

    return _results_to_df(
        examples,
        examples.fit_each(fit),
        "predictor string, n_train bigint, importance double",
    )


def _results_to_df(
    examples: Examples, results: Mapping[str, list[tuple]], columns: str
) -> DataFrame:
    rows = [
        (sample_id, *row)
        for sample_id, sample_rows in results.items()
        for row in sample_rows
    ]
    return create_literal_table(
        examples.rows.sparkSession, rows, f"sample_id string, {columns}"
    )
