"""Train and apply a single model pooled across all samples in a cohort."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from methweave.learning.candidates import RandomForestConfig
from methweave.learning.ensembles import fit_trees
from methweave.learning.examples import (
    MIN_TRAINING_ROWS,
    with_feature_vector,
    fill_null_predictors,
)
from methweave.learning.scoring import SampleModel
from methweave.operators.features import PREDICTORS, Features, with_predictors
from methweave.workspace import materialize


@dataclass(frozen=True)
class PooledImputer:
    """A random forest shared by all samples, with each sample's correlation profile."""

    model: SampleModel
    profile: DataFrame

    @classmethod
    def train(cls, features: Features, seed: int) -> "PooledImputer | None":
        """Train on the pooled rows of all samples, or return ``None`` if there are too few rows in total."""
        examples = materialize(
            fill_null_predictors(features.training).selectExpr(
                "avg AS label", *PREDICTORS
            )
        )
        n_rows, mean_avg = examples.selectExpr("count(*)", "avg(label)").first()
        if n_rows < MIN_TRAINING_ROWS:
            return None
        forest = fit_trees(
            RandomForestConfig(depth=8), with_feature_vector(examples), seed
        )
        return cls(SampleModel.of_trees(forest, mean_avg), features.profile)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` (0 to 100) to rows with neighbour columns. Sites with no neighbour get the training mean."""
        return self.model.predict(
            fill_null_predictors(with_predictors(df, self.profile)), df.columns
        )
