"""Derive a shallow random forest by truncating a deeper one.

MLlib grows a forest level by level, so given the same rows and seed, a shallow forest is identical to the top
levels of a deeper one.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from methweave.learning.candidates import RandomForestConfig
from methweave.learning.per_sample import run_concurrently
from methweave.sources.filesystem import FileSystem, escape_glob
from methweave.workspace import get_shared_folder

_SAVED_NODES_SCHEMA = "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int>"


@dataclass(frozen=True)
class ForestTop:
    """A deep forest ``model`` truncated to the ``shallow`` config.

    ``values`` holds the truncated tree's prediction for each leaf of each deep tree.
    """

    model: RandomForestRegressionModel
    shallow: RandomForestConfig
    values: list[list[float]]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        model: RandomForestRegressionModel,
        shallow: RandomForestConfig,
    ) -> "ForestTop":
        # Predictions of internal nodes are only accessible from a saved model.
        shared_dir = get_shared_folder(spark)
        with FileSystem(spark, shared_dir).staging_folder(shared_dir) as model_dir:
            model.write().session(spark).save(model_dir)
            nodes_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
                escape_glob(f"{model_dir}/data")
            )
            columns = nodes_df.select("treeID", "nodeData.*").toArrow().to_pydict()
        nodes = {
            (tree_id, node_id): node_data
            for tree_id, node_id, *node_data in zip(*columns.values())
        }

        def get_leaf_values(tree_id: int, node_id: int, depth: int) -> list[float]:
            value, left, right = nodes[tree_id, node_id]
            leaf_values = (
                [value]
                if left < 0
                else get_leaf_values(tree_id, left, depth + 1)
                + get_leaf_values(tree_id, right, depth + 1)
            )
            return [value] * len(leaf_values) if depth == shallow.depth else leaf_values

        return cls(
            model,
            shallow,
            [get_leaf_values(tree_id, 0, 0) for tree_id in range(shallow.trees)],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the shallow forest's predictions in a column named after its ``model_id``."""
        leaves_df = self.model.transform(
            df, {self.model.leafCol: "leaves", self.model.predictionCol: ""}
        )
        # One string per tree is much faster to analyse than hundreds of literals, and is parsed into an array once.
        lookups = [
            f"CAST(split('{' '.join(map(repr, values))}', ' ') AS array<double>)"
            for values in self.values
        ]
        sum_expr = " + ".join(
            f"{lookup}[int(leaves[{tree_id}])]"
            for tree_id, lookup in enumerate(lookups)
        )
        mean_expr = f"({sum_expr}) / {self.shallow.trees} AS {self.shallow.model_id}"
        return leaves_df.withColumn("leaves", vector_to_array("leaves")).selectExpr(
            "* EXCEPT (leaves)", mean_expr
        )


def truncate_forests(
    spark: SparkSession,
    models: Mapping[int, RandomForestRegressionModel],
    config: RandomForestConfig,
) -> Mapping[int, RandomForestRegressionModel | ForestTop]:
    """Truncate each fold's model to ``config``. The models must have as many trees and be at least as deep."""
    if all(model.getMaxDepth() == config.depth for model in models.values()):
        return models
    return run_concurrently(
        spark, lambda fold: ForestTop.of(spark, models[fold], config), models
    )
