"""Cross-validate candidate models and their stacked ensemble, and select the best for each sample."""

import time
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from methweave.functions import array_literal, exprs
from methweave.functions.genome import SAMPLE_SITE
from methweave.learning.candidates import (
    GBTConfig,
    ModelConfig,
    RandomForestConfig,
    LinearConfig,
)
from methweave.learning.depths import truncate_forests
from methweave.learning.ensembles import (
    best_round,
    fit_folds,
    fit_trees,
    predict_out_of_fold,
)
from methweave.learning.examples import FOLDS, NO_FOLD, Examples, TrainableSample
from methweave.learning.linear import fit_least_squares, linear_prediction_expr
from methweave.learning.scoring import SampleModel
from methweave.operators.features import PREDICTORS
from methweave.settings import DEFAULTS, Settings
from methweave.sources.filesystem import escape_glob
from methweave.workspace import (
    broadcast_if_small,
    create_literal_table,
    materialize_lookup_table,
    new_scratch_path,
)

STACKED = "stacked"


class SampleSearchResult(NamedTuple):
    """The candidates evaluated for one sample, with their tuned parameters for refitting, and the stop reason."""

    finished: list[ModelConfig]
    stopped_by: str


@dataclass(frozen=True)
class ModelSearchResult:
    """Cross-validation results for all samples. Samples with too few training rows are excluded.

    Attributes:
        candidates: The base models within the model limit.
        outcomes: The evaluated candidates and stop reason for each sample.
        out_of_fold: Each training row's site, ``avg`` and ``fold``, plus one out-of-fold prediction column per
            ``model_id``. Predictions are null for models skipped because of the time limit.
        linear_fits: The linear models per sample, held-out fold and penalty.
        blends: The stacked ensemble weights per sample and held-out fold.
    """

    candidates: tuple[ModelConfig, ...]
    outcomes: dict[str, SampleSearchResult]
    out_of_fold: DataFrame
    linear_fits: DataFrame
    blends: DataFrame
    examples: Examples
    seed: int

    def leaderboard(self) -> DataFrame:
        """Rank each sample's models by ``deviance``, the cross-validated mean squared error.

        ``stopped_by`` is ``time_limit``, ``model_limit`` or ``end_of_candidates``. Outliers are trimmed and
        correlations computed before the fold split, so the metrics are comparable across models but optimistic.
        """
        families = {model.model_id: model.family for model in self.candidates} | {
            STACKED: STACKED
        }
        scores_expr = array_literal(
            f"struct('{model_id}', '{family}', avg(pow({model_id} - avg, 2)), avg(abs({model_id} - avg)))"
            for model_id, family in families.items()
        )
        rank_expr = "row_number() OVER (PARTITION BY sample_id ORDER BY deviance, family, model_id) AS model_rank"
        stop_reasons = [
            (sample_id, outcome.stopped_by)
            for sample_id, outcome in self.outcomes.items()
        ]
        stop_reasons_df = create_literal_table(
            self.out_of_fold.sparkSession,
            stop_reasons,
            "sample_id string, stopped_by string",
        )
        return (
            self.out_of_fold.groupBy("sample_id")
            .agg(*exprs("count(*) AS n_train", f"{scores_expr} AS scores"))
            .selectExpr(
                "sample_id",
                "n_train",
                "inline(scores) AS (model_id, family, deviance, mae)",
            )
            .filter("deviance IS NOT NULL")
            .selectExpr(
                "sample_id",
                "model_id",
                "family",
                "n_train",
                rank_expr,
                "deviance",
                "sqrt(deviance) AS rmse",
                "mae",
            )
            .join(broadcast_if_small(stop_reasons_df, len(stop_reasons)), "sample_id")
        )

    def leaders(self, leaderboard: DataFrame) -> dict[str, SampleModel]:
        """Return each sample's best model, refitted on all of its training rows.

        The best model is always a weighted sum of the candidates, so it reduces to one linear model plus tree models.
        """
        best_model_ids = dict(
            leaderboard.filter("model_rank = 1")
            .select("sample_id", "model_id")
            .collect()
        )
        blends = {
            fit.sample_id: fit
            for fit in self.blends.filter(f"fold = {NO_FOLD}").collect()
        }
        linear_fits = {
            (fit.sample_id, fit.penalty): fit
            for fit in self.linear_fits.filter(f"fold = {NO_FOLD}").collect()
        }

        def refit(sample: TrainableSample, train_df: DataFrame) -> SampleModel:
            model_id = best_model_ids[sample.sample_id]
            blend = blends[sample.sample_id]
            one_hot = [float(model.model_id == model_id) for model in self.candidates]
            intercept, blend_weights = (
                (blend.intercept, blend.weights)
                if model_id == STACKED
                else (0.0, one_hot)
            )
            coefs, trees = np.zeros(len(PREDICTORS)), []
            for candidate, tuned, weight in zip(
                self.candidates, self.outcomes[sample.sample_id].finished, blend_weights
            ):
                if isinstance(candidate, LinearConfig):
                    linear_fit = linear_fits[sample.sample_id, candidate.penalty]
                    intercept = intercept + weight * linear_fit.intercept
                    coefs = coefs + weight * np.array(linear_fit.weights)
                elif weight:
                    trees.append(
                        (
                            weight,
                            fit_trees(tuned, train_df, self.seed).setPredictionCol(
                                candidate.model_id
                            ),
                        )
                    )
            return SampleModel(
                model_id, sample.mean_avg, intercept, coefs.tolist(), trees
            )

        return self.examples.fit_each(refit)


def search_models(
    train_df: DataFrame, settings: Settings = DEFAULTS
) -> ModelSearchResult:
    """Cross-validate the configured candidates in order on the same five folds, within the model and time limits.

    The time limit applies per sample. The first candidate is always fitted, no other starts after the limit, and a
    candidate that has started completes all of its folds.
    """
    spark = train_df.sparkSession
    candidates = settings.candidates[: settings.max_models]
    examples = Examples.of(train_df, settings.seed)
    output_dir = new_scratch_path(spark, "out-of-fold")
    model_ids = [model.model_id for model in candidates]
    penalties = {
        model.model_id: float(model.penalty)
        for model in candidates
        if isinstance(model, LinearConfig)
    }

    outcomes = examples.fit_each(
        lambda sample, df: _evaluate_candidates(sample, df, settings, output_dir),
        len(FOLDS),
    )
    extra_cols = [
        "0 AS n_finished",
        *[f"0D AS {model_id}" for model_id in model_ids if model_id not in penalties],
    ]
    paths = [
        escape_glob(f"{output_dir}/{sample.slot}")
        for sample in examples.samples.values()
    ]
    base_predictions = spark.read.schema(
        examples.rows.selectExpr("*", *extra_cols).schema
    ).parquet(*paths)

    # Fit the linear candidates for all samples and folds in a single aggregation.
    linear_fits = materialize_lookup_table(
        fit_least_squares(
            examples.rows, PREDICTORS, [*FOLDS, NO_FOLD], list(penalties.values())
        )
    )
    for model_id, penalty in penalties.items():
        prediction_expr = f"IF(n_finished > {model_ids.index(model_id)}, {linear_prediction_expr(PREDICTORS)}, NULL) AS {model_id}"
        fits = linear_fits[linear_fits.penalty == penalty]
        base_predictions = base_predictions.join(
            fits, ["sample_id", "fold"]
        ).selectExpr(*base_predictions.columns, prediction_expr)

    blends = materialize_lookup_table(
        fit_least_squares(base_predictions, model_ids, [*FOLDS, NO_FOLD])
    )
    stacked_expr = (
        f"IF(n_finished > 1, {linear_prediction_expr(model_ids)}, NULL) AS {STACKED}"
    )
    out_of_fold = base_predictions.join(blends, ["sample_id", "fold"]).selectExpr(
        *SAMPLE_SITE, "avg", "fold", *model_ids, stacked_expr
    )
    return ModelSearchResult(
        candidates, outcomes, out_of_fold, linear_fits, blends, examples, settings.seed
    )


def _evaluate_candidates(
    sample: TrainableSample, df: DataFrame, settings: Settings, output_dir: str
) -> SampleSearchResult:
    """Evaluate one sample's candidates and write its rows with the tree models' out-of-fold predictions."""
    deadline = time.monotonic() + settings.max_runtime_secs
    stopped_by = "end_of_candidates"
    finished, fold_models = [], []
    cached_fit = cache(lambda candidate: fit_folds(candidate, df, settings.seed))
    for candidate in settings.candidates:
        if len(finished) == settings.max_models or (
            finished and time.monotonic() >= deadline
        ):
            stopped_by = (
                "model_limit" if len(finished) == settings.max_models else "time_limit"
            )
            break
        if isinstance(candidate, RandomForestConfig):
            fold_models.append(
                truncate_forests(
                    df.sparkSession,
                    cached_fit(_select_forest_to_train(candidate, settings)),
                    candidate,
                )
            )
        elif isinstance(candidate, GBTConfig):
            fold_models.append(cached_fit(candidate))
            candidate = replace(
                candidate, rounds=best_round(sample, df, fold_models[-1])
            )
        finished.append(candidate)
    predictions = predict_out_of_fold(df, fold_models).drop("features", "label")
    predictions.selectExpr("*", f"{len(finished)} AS n_finished").write.parquet(
        f"{output_dir}/{sample.slot}"
    )
    return SampleSearchResult(finished, stopped_by)


def _select_forest_to_train(
    forest: RandomForestConfig, settings: Settings
) -> RandomForestConfig:
    """Return the deepest candidate that can be truncated to ``forest``, or ``forest`` itself if there is none.

    The depth is capped at twice that of ``forest``, since the search may time out before reaching the deeper candidate.
    """
    deepest_first = (
        replace(forest, depth=depth)
        for depth in range(2 * forest.depth, forest.depth, -1)
    )
    return next(
        (
            config
            for config in deepest_first
            if config in settings.candidates[: settings.max_models]
        ),
        forest,
    )
