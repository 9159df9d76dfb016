"""Compare the models with reference fits on the same rows and check their accuracy on held-out rows."""

import logging
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from methweave.functions.genome import SAMPLE_SITE
from methweave.learning import ensembles
from methweave.learning.candidates import (
    CANDIDATE_CONFIGS,
    GBTConfig,
    RandomForestConfig,
    LinearConfig,
)
from methweave.learning.examples import NO_FOLD
from methweave.learning.linear import fit_least_squares
from methweave.learning.scoring import Imputer
from methweave.learning.search import search_models
from methweave.operators.features import PREDICTORS
from methweave.plans import features, sql
from methweave.plans.maintenance import CALLS_UPSERT_SQL
from methweave.plans.study import Study
from methweave.settings import Settings
from methweave.workspace import create_literal_table
from tests.comparison import TABLES, run_sql_to_pandas

# Minimum number of training rows for a sample's models to be expected to be accurate.
LARGE_ROW_COUNT = 1500


def rms(values):
    return np.sqrt(np.mean(np.square(values)))


def build_design_matrix(pdf, columns):
    return np.column_stack([np.ones(len(pdf)), pdf[columns].fillna(0)])


def run_query(query, study, *args):
    return query(study.spark, study.folder, *args).toArrow().to_pandas()


@pytest.fixture(scope="module")
def realistic(realistic, tmp_path_factory):
    """Restrict the study to four complete samples: the largest, a mid-sized one and the two smallest.

    The subset is needed because each sample takes hundreds of Spark jobs.
    """
    folder = tmp_path_factory.mktemp("four-samples")
    tables = {name: pq.read_table(realistic.path(name)) for name in TABLES}
    samples_by_size = tables["meth_calls"]["sample_id"].to_pandas().value_counts().index
    tables["meth_calls"] = tables["meth_calls"].filter(
        pc.field("sample_id").isin(samples_by_size[[0, 12, -2, -1]])
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return Study(realistic.spark, str(folder))


@pytest.fixture(scope="module")
def training(realistic):
    """Return the training rows, with their interpolation error, for samples that have at least 50 rows."""
    query = f"SELECT *, {sql.INTERPOLATION_EXPR} - avg AS miss FROM ({features.TRAINING_FEATURES_SQL})"
    return (
        run_sql_to_pandas(realistic.folder, query)
        .groupby("sample_id")
        .filter(lambda group: len(group) >= 50)
    )


@pytest.fixture(scope="module")
def baselines(training):
    return training.groupby("sample_id").agg(
        n=("avg", "size"), spread=("avg", "std"), interpolation=("miss", rms)
    )


@pytest.fixture(scope="module")
def interpolated(realistic):
    return run_sql_to_pandas(realistic.folder, sql.imputed())


def make_training_data(spark, target_expr):
    """Build training data for one sample where ``b_corr`` varies over a narrow range and other predictors are constant."""
    constant_predictors = [f"1D AS {name}" for name in PREDICTORS if name != "b_corr"]
    df = spark.range(2000).selectExpr(
        "'s' AS sample_id", "'1' AS chr", "id AS start_pos", *constant_predictors
    )
    return df.withColumn("b_corr", expr("0.7D + start_pos % 20 / 1000")).withColumn(
        "avg", expr(target_expr)
    )


def test_trees_learn_split_thresholds_from_raw_predictors(spark):
    training_df = make_training_data(spark, "IF(b_corr > 0.7125, 90D, 10D)")
    leaderboard = search_models(
        training_df,
        Settings(
            candidates=(RandomForestConfig(depth=1), GBTConfig(depth=1, rounds=2))
        ),
    ).leaderboard()
    rmse_by_family = dict(leaderboard.select("family", "rmse").collect())
    assert [rmse_by_family["boosted"], rmse_by_family["stacked"]] == pytest.approx(
        [0, 0], abs=1e-6
    )
    # Feature subsampling excludes the only informative predictor from some stumps. With no split the RMSE would be 38.
    assert rmse_by_family["forest"] < 19


def test_boosting_on_noise_stops_early_and_refits_on_all_rows(spark, monkeypatch):
    row_counts = []
    original_fit_trees = ensembles.fit_trees

    def fit_trees_spy(candidate, df, seed):
        row_counts.append(df.count())
        return original_fit_trees(candidate, df, seed)

    for module in ("ensembles", "search"):
        monkeypatch.setattr(f"methweave.learning.{module}.fit_trees", fit_trees_spy)
    training_df = make_training_data(spark, "double(pmod(hash(start_pos), 100))")
    search = search_models(
        training_df, Settings(candidates=(GBTConfig(depth=1, rounds=8),))
    )
    [(_, model)] = search.leaders(search.leaderboard())["s"].trees
    assert model.getNumTrees < 8
    assert (sum(row_counts[:5]), row_counts[5:]) == (4 * 2000, [2000])


def test_ridge_penalty_scales_with_feature_variance(spark):
    rows = [("s", x % 5, float(x), 3.0 + 4 * x) for x in range(-25, 26)]
    df = create_literal_table(
        spark, rows, "sample_id string, fold int, a double, avg double"
    )
    [fit] = fit_least_squares(df, ["a"], [NO_FOLD], penalties=[1.0]).collect()
    assert [fit.intercept, *fit.weights, fit.rmse] == pytest.approx(
        [3, 2, rms(2 * np.arange(-25, 26))]
    )


def test_least_squares_weights_duplicate_features_equally_and_ignores_constants(spark):
    rows = [("s", x % 5, float(x), float(x), 0.1, None, 3.0 + 4 * x) for x in range(50)]
    rows += [("too few", *row[1:]) for row in rows[1:]]
    df = create_literal_table(
        spark,
        rows,
        "sample_id string, fold int, a double, b double, c double, d double, avg double",
    )
    [fit] = fit_least_squares(df, ["a", "b", "c", "d"], [NO_FOLD]).collect()
    assert [fit.intercept, *fit.weights] == pytest.approx([3, 2, 2, 0, 0], abs=1e-9)


def test_out_of_fold_predictions_have_no_target_leakage(awkward):
    def get_fold_predictions(df):
        fold_df = search_models(df, Settings(max_models=3)).out_of_fold.where(
            "fold = 2"
        )
        return (
            fold_df.drop("avg", "stacked")
            .toArrow()
            .to_pandas()
            .sort_values(SAMPLE_SITE, ignore_index=True)
        )

    training_df = awkward.features.training.where("sample_id IN ('deep', '0042')")
    expected = get_fold_predictions(training_df)
    perturbed_df = training_df.join(
        awkward.spark.createDataFrame(expected[[*SAMPLE_SITE, "fold"]]),
        SAMPLE_SITE,
        "left",
    )
    perturbed_df = perturbed_df.selectExpr(
        "* EXCEPT (avg, fold)", "IF(fold = 2, 100 - avg, avg) AS avg"
    )
    pd.testing.assert_frame_equal(get_fold_predictions(perturbed_df), expected)


RIDGE_MODELS = tuple(LinearConfig(penalty) for penalty in range(1, 13))


@pytest.mark.parametrize(
    ("settings", "expected", "reason"),
    [
        (Settings(max_models=1), {"linear"}, "model_limit"),
        (
            Settings(max_models=2),
            {"linear", RandomForestConfig().model_id, "stacked"},
            "model_limit",
        ),
        (
            Settings(max_models=8, candidates=RIDGE_MODELS),
            {"stacked", *[f"ridge_{n}" for n in range(1, 9)]},
            "model_limit",
        ),
        (Settings(max_runtime_secs=1e-12), {"linear"}, "time_limit"),
    ],
)
def test_limits_stop_search_early_with_at_least_one_model(
    awkward, settings, expected, reason
):
    search = search_models(
        awkward.features.training.where("sample_id IN ('deep', '0042')"), settings
    )
    leaderboard = search.leaderboard()
    assert {(row.model_id, row.stopped_by) for row in leaderboard.collect()} == {
        (model_id, reason) for model_id in expected
    }
    assert (
        len(search.leaders(leaderboard))
        == leaderboard.select("sample_id").distinct().count()
    )


def test_time_limit_stops_search_with_all_folds_complete(awkward, monkeypatch):
    # Mock the clock so that each tree candidate takes one minute.
    fit_calls = []
    monkeypatch.setattr(
        "methweave.learning.search.time",
        SimpleNamespace(monotonic=lambda: 60 * len(fit_calls)),
    )
    monkeypatch.setattr(
        "methweave.learning.search.fit_folds",
        lambda *args: fit_calls.append(args) or ensembles.fit_folds(*args),
    )
    search = search_models(
        awkward.features.training.where("sample_id = 'deep'"),
        Settings(max_runtime_secs=90),
    )
    expected_model_ids = [
        "stacked",
        *[model.model_id for model in CANDIDATE_CONFIGS[:3]],
    ]
    stop_reasons = dict(search.leaderboard().select("model_id", "stopped_by").collect())
    assert stop_reasons == dict.fromkeys(expected_model_ids, "time_limit")
    predictions = search.out_of_fold.toArrow().to_pandas()
    assert predictions["fold"].nunique() == 5 and predictions[
        expected_model_ids
    ].notna().all(axis=None)


def test_stacked_model_predicts_weighted_blend_of_base_models(awkward):
    training_df = awkward.features.training.where("sample_id = 'deep'")
    search = search_models(training_df, Settings(max_models=3))

    def predict(model_id):
        leaderboard = (
            search.leaderboard()
            .where(f"model_id = '{model_id}'")
            .withColumn("model_rank", lit(1))
        )
        scored_df = Imputer(
            search.leaders(leaderboard), awkward.features.profile
        ).predict(training_df.drop(*PREDICTORS))
        return (
            scored_df.toArrow()
            .to_pandas()
            .sort_values(SAMPLE_SITE)["predicted"]
            .to_numpy()
        )

    base_predictions = np.column_stack(
        [predict(model.model_id) for model in search.candidates]
    )
    blend = search.blends.where(f"fold = {NO_FOLD}").first()
    unclipped = ((base_predictions > 0) & (base_predictions < 100)).all(axis=1)
    expected = np.clip(blend.intercept + base_predictions @ blend.weights, 0, 100)
    np.testing.assert_allclose(predict("stacked")[unclipped], expected[unclipped])


def assert_fills_the_same_gaps(result, interpolated):
    joined = result.merge(
        interpolated,
        "outer",
        [*SAMPLE_SITE, "end_pos", "strand", "sample"],
        suffixes=("", "_linear"),
    )
    assert (
        len(joined) == len(result) == len(interpolated)
        and joined["avg"].between(0, 100).all()
    )
    observed = joined[~joined["is_imputed"]]
    imputed = joined[joined["is_imputed"]]
    np.testing.assert_allclose(observed["avg"], observed["avg_linear"].clip(0, 100))
    for _, group in imputed.groupby("sample_id"):
        assert len(group) < 500 or 0.8 < group["avg"].corr(group["avg_linear"]) < 0.9999
