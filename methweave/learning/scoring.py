"""Apply, save and load trained models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from methweave.functions import array_literal, double_literal
from methweave.functions.genome import SAMPLE_SITE
from methweave.functions.methylation import clip_percent
from methweave.functions.stats import TOLERANCE
from methweave.learning.ensembles import TreeModel
from methweave.learning.examples import with_feature_vector, fill_null_predictors
from methweave.learning.linear import linear_prediction_expr
from methweave.learning.per_sample import (
    filter_by_sample,
    run_concurrently,
    partition_by_sample,
)
from methweave.operators.features import (
    NEIGHBOUR_COLUMNS,
    PREDICTORS,
    with_correlation_features,
    with_log_features,
)
from methweave.sources.filesystem import escape_glob
from methweave.workspace import (
    create_literal_table,
    materialize_lookup_table,
    new_scratch_path,
)

_MODELS_SCHEMA = (
    "slot int, sample_id string, model_id string, mean_avg double, intercept double, weights array<double>, "
    "shares array<double>"
)
_PROFILE_SCHEMA = "sample_id string, dist_bin bigint, n_pairs bigint, corr double"


class SampleModel(NamedTuple):
    """A linear model of the predictors plus a weighted sum of ``trees``, with the training mean as a fallback."""

    model_id: str
    mean_avg: float
    intercept: float
    weights: Sequence[float]
    trees: Sequence[tuple[float, TreeModel]]

    @classmethod
    def of_trees(cls, model: TreeModel, mean_avg: float) -> "SampleModel":
        return cls(
            model.getPredictionCol(),
            mean_avg,
            0.0,
            [0.0] * len(PREDICTORS),
            [(1.0, model)],
        )

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score ``df`` and return ``keep_cols`` plus ``predicted``. Sites with no neighbour get the training mean."""
        scored_df = PipelineModel([model for _, model in self.trees]).transform(
            with_feature_vector(df)
        )
        coef_exprs = (
            f"{double_literal(self.intercept)} AS intercept",
            f"{array_literal(map(double_literal, self.weights))} AS weights",
        )
        tree_terms = [
            f"{double_literal(weight)} * {model.getPredictionCol()}"
            for weight, model in self.trees
        ]
        estimate_expr = f"IF(lg_b_meth IS NULL, {double_literal(self.mean_avg)}, {' + '.join([linear_prediction_expr(PREDICTORS), *tree_terms])})"
        unclipped_df = scored_df.selectExpr("*", *coef_exprs).selectExpr(
            *keep_cols, f"{estimate_expr} AS estimate"
        )
        return unclipped_df.selectExpr(
            *keep_cols, f"{clip_percent('estimate')} AS predicted"
        )


@dataclass(frozen=True)
class Imputer:
    """Per-sample models and the correlation profile used to build their predictors."""

    models: dict[str, SampleModel]
    profile: DataFrame

    def save(self, path: str) -> None:
        """Write the profile, a table of model weights and the MLlib tree models to a new directory."""
        spark = self.profile.sparkSession
        models = list(self.models.items())
        rows = [
            (slot, sample_id, *model[:-1], [weight for weight, _ in model.trees])
            for slot, (sample_id, model) in enumerate(models)
        ]
        create_literal_table(spark, rows, _MODELS_SCHEMA).write.parquet(
            f"{path}/models"
        )
        self.profile.write.parquet(f"{path}/profile")

        def save_trees(slot: int) -> None:
            PipelineModel([model for _, model in models[slot][1].trees]).save(
                f"{path}/trees/{slot}"
            )

        run_concurrently(spark, save_trees, range(len(models)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Imputer":
        """Load an imputer written by :meth:`save`."""
        model_rows = {
            row.sample_id: row
            for row in spark.read.schema(_MODELS_SCHEMA)
            .parquet(f"{path}/models")
            .collect()
        }

        def load_model(sample_id: str) -> SampleModel:
            slot, _, *model_fields, tree_weights = model_rows[sample_id]
            return SampleModel(
                *model_fields,
                list(
                    zip(tree_weights, PipelineModel.load(f"{path}/trees/{slot}").stages)
                ),
            )

        profile = spark.read.schema(_PROFILE_SCHEMA).parquet(f"{path}/profile")
        return cls(
            run_concurrently(spark, load_model, model_rows),
            materialize_lookup_table(profile),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` (0 to 100) to rows with neighbour columns. Rows of samples without a model are dropped."""
        spark = df.sparkSession
        output_dir = new_scratch_path(df.sparkSession, "predictions")
        partitioned_df = partition_by_sample(
            with_correlation_features(df, self.profile)
        )
        paths = {
            sample_id: f"{output_dir}/{slot}"
            for slot, sample_id in enumerate(self.models)
        }

        def score_sample(sample_id: str) -> None:
            model_input = fill_null_predictors(
                with_log_features(filter_by_sample(partitioned_df, sample_id))
            )
            self.models[sample_id].predict(model_input, df.columns).write.parquet(
                paths[sample_id]
            )

        run_concurrently(spark, score_sample, self.models)
        schema = df.selectExpr("*", "0D AS predicted").schema
        return spark.read.schema(schema).parquet(*map(escape_glob, paths.values()))


def compare_predictions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Left join ``after`` to the predictions in ``before`` and flag sites whose neighbour inputs are unchanged."""
    abs_diffs = ", ".join(f"abs(a.{name} - b.{name})" for name in NEIGHBOUR_COLUMNS)
    joined_df = after.alias("a").join(before.alias("b"), SAMPLE_SITE, "left")
    return joined_df.selectExpr(
        *SAMPLE_SITE,
        f"coalesce(greatest({abs_diffs}) <= {double_literal(TOLERANCE)}, false) AS same_inputs",
        "b.predicted AS predicted_before",
        "a.predicted",
    )
