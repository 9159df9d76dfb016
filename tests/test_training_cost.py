"""Tests that training reuses computation across models and still matches fitting them separately."""

import time

import pytest

from methweave.learning import ensembles
from methweave.learning.candidates import RandomForestConfig
from methweave.learning.examples import FOLDS, Examples
from methweave.learning.search import search_models
from methweave.operators.features import PREDICTORS
from methweave.settings import Settings


@pytest.fixture(scope="module")
def training(spark):
    """Return synthetic training data for one sample, with a noisy target that depends on every predictor."""
    predictor_exprs = [
        f"pmod(hash(id, '{name}'), 1000) / 100 AS {name}" for name in PREDICTORS
    ]
    df = spark.range(1500).selectExpr(
        "'s' AS sample_id", "'1' AS chr", "id AS start_pos", *predictor_exprs
    )
    return df.selectExpr(
        "*",
        f"greatest({' + '.join(PREDICTORS)} + pmod(hash(start_pos), 20), 40) AS avg",
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the candidate config of each MLlib fit."""
    fitted_configs = []
    original_fit_trees = ensembles.fit_trees
    monkeypatch.setattr(
        ensembles,
        "fit_trees",
        lambda *args: fitted_configs.append(args[0]) or original_fit_trees(*args),
    )
    return fitted_configs


def expected_individual_fit_errors(training_df, forests):
    def compute_cv_rmse(_, df):
        predictions_df = ensembles.predict_out_of_fold(
            df, [ensembles.fit_folds(forest, df, 1) for forest in forests]
        )
        return list(
            predictions_df.selectExpr(
                *[f"sqrt(avg(pow({forest.model_id} - avg, 2)))" for forest in forests]
            ).first()
        )

    return pytest.approx(
        Examples.of(training_df, 1).fit_each(compute_cv_rmse)["s"], rel=1e-12
    )


def test_search_reuses_fit_for_forests_differing_only_in_depth(training, fits):
    forests = (
        RandomForestConfig(3, trees=3),
        RandomForestConfig(2, trees=2),
        RandomForestConfig(5, trees=3),
    )
    settings = Settings(
        candidates=(*forests, RandomForestConfig(6, trees=3)), max_models=3
    )
    rmse_by_model = dict(
        search_models(training, settings)
        .leaderboard()
        .select("model_id", "rmse")
        .collect()
    )
    assert fits == [forests[2]] * len(FOLDS) + [forests[1]] * len(FOLDS)
    assert [
        rmse_by_model[forest.model_id] for forest in forests
    ] == expected_individual_fit_errors(training, forests)


def test_large_sample_gets_same_boosting_curve_from_single_fit(
    training, fits, monkeypatch
):
    monkeypatch.setattr(ensembles, "MAX_BOOSTING_ROUNDS", 6)
    examples = Examples.of(training, 1)
    large_examples = Examples(
        examples.rows, {"s": examples.samples["s"]._replace(n_train=200_000)}
    )
    single_fit_curve = (
        ensembles.compute_boosting_curves(large_examples, 1).drop("n_rows").collect()
    )
    assert [config.rounds for config in fits] == [6]
    assert (
        ensembles.compute_boosting_curves(examples, 1).drop("n_rows").collect()
        == single_fit_curve
    )
    assert [config.rounds for config in fits[1:]] == [1, 2, 6]


class ConcurrencyTracker:
    """Stub fit function that records the peak number of concurrent calls."""

    def __init__(self):
        self.running, self.most = [], 0

    def __call__(self, *_):
        self.running.append(None)
        self.most = max(self.most, len(self.running))
        time.sleep(1)
        self.running.pop()


def test_concurrency_is_limited_to_two_when_each_sample_saturates_cluster(
    spark, training
):
    examples = Examples.of(training, 1)
    tracker = ConcurrencyTracker()
    large_sample = examples.samples["s"]._replace(
        n_train=500_000 * spark.sparkContext.defaultParallelism
    )
    assert list(
        Examples(examples.rows, dict.fromkeys("abcde", large_sample)).fit_each(tracker)
    ) == list("abcde")
    assert tracker.most <= 2


def test_concurrency_is_limited_to_two_when_each_fold_saturates_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(ensembles, "fit_trees", tracker := ConcurrencyTracker())
    df = spark.range(0, 100, 1, 2 * spark.sparkContext.defaultParallelism).selectExpr(
        "id % 5 AS fold"
    )
    assert tuple(ensembles.fit_folds(RandomForestConfig(), df, 1)) == FOLDS
    assert tracker.most <= 2


def test_depth_comparison_fits_one_forest_per_fold(training, fits):
    depth_results = (
        ensembles.compare_forest_depths(Examples.of(training, 1), (2, 5, 8), 1)
        .orderBy("max_depth")
        .collect()
    )
    assert fits == [RandomForestConfig(8)] * len(FOLDS)
    assert [row.cv_rmse for row in depth_results] == expected_individual_fit_errors(
        training, [RandomForestConfig(2), RandomForestConfig(5), RandomForestConfig(8)]
    )
