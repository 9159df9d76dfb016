"""Impute a cohort's missing sites with trained models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from methweave.cohort import Cohort, list_samples
from methweave.functions.genome import SAMPLE_SITE
from methweave.functions.methylation import (
    INTERPOLATION_EXPR,
    clip_percent,
    within_max_distance,
)
from methweave.learning.candidates import RandomForestConfig
from methweave.learning.ensembles import fit_trees
from methweave.learning.examples import MIN_TRAINING_ROWS, Examples, TrainableSample
from methweave.learning.pooled import PooledImputer
from methweave.learning.scoring import Imputer, SampleModel
from methweave.learning.search import search_models
from methweave.operators.coverage import observed_sites
from methweave.operators.features import Features
from methweave.operators.imputation import fill_missing_sites, link_cohort_neighbours
from methweave.operators.neighbours import (
    link_neighbours,
    missing_sites,
    drop_overlap_rows,
)
from methweave.settings import DEFAULTS, NO_LIMIT, Settings
from methweave.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelImputationResult:
    """The output rows, the fitted imputer, the model leaderboard, and the samples with no model or output rows."""

    rows: DataFrame
    imputer: Imputer
    leaderboard: DataFrame
    untrained_samples: tuple[str, ...]


def impute_with_best_models(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> ModelImputationResult:
    """Select the best model for each sample by cross-validation and use it to impute that sample's missing sites."""
    features = Features.of(link_cohort_neighbours(cohort, sites, settings), settings)
    search_result = search_models(features.training, settings)
    leaderboard = materialize(search_result.leaderboard())
    untrained_ids = report_untrained_samples(cohort, leaderboard)
    imputer = Imputer(search_result.leaders(leaderboard), features.profile)
    linked_df = features.linked.filter(~col("sample_id").isin(*untrained_ids))
    predictions = imputer.predict(
        missing_sites(linked_df, sites, settings.max_distance)
    )
    return ModelImputationResult(
        _union_with_observed(predictions, linked_df),
        imputer,
        leaderboard,
        untrained_ids,
    )


def impute_with_pooled_model(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing sites with one random forest trained on all samples, which also covers very sparse samples."""
    features = Features.of(link_cohort_neighbours(cohort, sites, settings), settings)
    missing_df = missing_sites(features.linked, sites, settings.max_distance)
    imputer = PooledImputer.train(features, settings.seed)
    if imputer is None:
        log.warning(
            "The whole cohort has under %d training rows, so it gives no result",
            MIN_TRAINING_ROWS,
        )
        return fill_missing_sites(missing_df.filter("false"), "NULL")
    return _union_with_observed(imputer.predict(missing_df), features.linked)


def train_imputer(features: Features, settings: Settings = DEFAULTS) -> Imputer:
    """Train one random forest per sample. This is much cheaper than a model search and rarely much less accurate."""

    def fit_sample(sample: TrainableSample, train_df: DataFrame) -> SampleModel:
        return SampleModel.of_trees(
            fit_trees(RandomForestConfig(), train_df, settings.seed), sample.mean_avg
        )

    return Imputer(
        Examples.of(features.training, settings.seed).fit_each(fit_sample),
        features.profile,
    )


def predict_holdout_sites(
    cohort: Cohort, sites: DataFrame, holdout_expr: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mask the sites matching ``holdout_expr`` before training, then estimate them by interpolation and by model.

    Returns:
        The ``actual``, ``interpolated`` and ``predicted`` value of each holdout site within ``settings.max_distance``.
    """
    observed_df = observed_sites(cohort, settings)
    masked_df = observed_df.selectExpr(
        *SAMPLE_SITE, "avg AS actual", f"IF({holdout_expr}, NULL, avg) AS avg"
    )
    features = Features.of(
        link_neighbours(masked_df, NO_LIMIT, sites=sites).drop("end_pos"), settings
    )
    holdout_df = drop_overlap_rows(features.linked).filter(
        f"avg IS NULL AND {within_max_distance(settings.max_distance)}"
    )
    predictions = train_imputer(features, settings).predict(holdout_df)
    return predictions.selectExpr(
        *SAMPLE_SITE, "actual", f"{INTERPOLATION_EXPR} AS interpolated", "predicted"
    )


def report_untrained_samples(cohort: Cohort, results_df: DataFrame) -> tuple[str, ...]:
    """Log and return the sample IDs missing from a materialized table of per-sample results."""
    untrained_ids = tuple(
        sorted(set(cohort.sample_ids) - set(list_samples(results_df)))
    )
    if untrained_ids:
        log.warning(
            "No model for samples with under %d training rows: %s",
            MIN_TRAINING_ROWS,
            ", ".join(untrained_ids),
        )
    return untrained_ids


def _union_with_observed(predictions: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Union predicted and observed sites into output rows, clipping observed values to the prediction range."""
    observed_df = drop_overlap_rows(linked_df).withColumn(
        "avg", expr(clip_percent("avg"))
    )
    return fill_missing_sites(
        observed_df.unionByName(predictions, allowMissingColumns=True), "predicted"
    )
