"""Turn feature rows into model input: predictors without nulls, and a fold."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from methweave.functions import array_literal, exprs
from methweave.functions.genome import SAMPLE_SITE, SITE
from methweave.learning.per_sample import (
    filter_by_sample,
    run_concurrently,
    partition_by_sample,
)
from methweave.operators.features import PREDICTORS

MIN_TRAINING_ROWS = 50

# A model is named by the fold that it leaves out. The model for NO_FOLD is trained on all rows.
FOLDS = (0, 1, 2, 3, 4)
NO_FOLD = -1

# An absent neighbour counts as lying this far away, where sites are unrelated.
_MISSING_NEIGHBOUR_DISTANCE = 2000
_ROWS_PER_TASK = 250_000


def fill_null_predictors(rows: DataFrame) -> DataFrame:
    """Fill the null predictors.

    An unknown correlation counts as 0. An absent neighbour counts as far away and like the other one, so the
    methylation predictors stay null only for a site without any neighbour.
    """
    filled = []
    for side, other in ("bf", "fb"):
        filled += [
            f"coalesce(lg_{side}_dist, log1p({_MISSING_NEIGHBOUR_DISTANCE})) AS lg_{side}_dist",
            f"coalesce(lg_{side}_meth, lg_{other}_meth) AS lg_{side}_meth",
            f"coalesce({side}_corr, 0) AS {side}_corr",
        ]
    return rows.selectExpr(f"* EXCEPT ({', '.join(PREDICTORS)})", *filled)


def with_feature_vector(rows: DataFrame) -> DataFrame:
    """Add the predictors as MLlib's ``features``. Single precision keeps the last bits of sums from moving a split."""
    values = array_literal(f"float(coalesce({name}, 0))" for name in PREDICTORS)
    return rows.withColumn("features", array_to_vector(expr(values)))


def build_training_examples(training: DataFrame, seed: int) -> DataFrame:
    """Training rows as model input. The ``fold`` is a hash of the site, so no retry or partitioning can change it."""
    fold = f"int(pmod(xxhash64({seed}, chr, start_pos), {len(FOLDS)})) AS fold"
    return fill_null_predictors(training).selectExpr(
        *SAMPLE_SITE, "avg", *PREDICTORS, fold
    )


class TrainableSample(NamedTuple):
    """A sample with enough rows to train on, and its position ``slot`` among those."""

    slot: int
    sample_id: str
    n_train: int
    mean_avg: float
    fold_sizes: list[int]

    @property
    def n_tasks(self) -> int:
        """The number of tasks in a pass over its rows."""
        return math.ceil(self.n_train / _ROWS_PER_TASK)


@dataclass(frozen=True)
class Examples:
    """A cohort's training examples, stored by sample."""

    rows: DataFrame
    samples: dict[str, TrainableSample]

    @classmethod
    def of(cls, training: DataFrame, seed: int) -> "Examples":
        rows = partition_by_sample(build_training_examples(training, seed))
        figures = exprs(
            "count(*) AS n_train",
            "avg(avg)",
            array_literal(f"count_if(fold = {fold})" for fold in FOLDS),
        )
        trainable = sorted(
            rows.groupBy("sample_id")
            .agg(*figures)
            .filter(f"n_train >= {MIN_TRAINING_ROWS}")
            .collect()
        )
        return cls(
            rows,
            {
                row.sample_id: TrainableSample(slot, *row)
                for slot, row in enumerate(trainable)
            },
        )

    def fit_each[Fit](
        self, fit: Callable[[TrainableSample, DataFrame], Fit], jobs_each: int = 1
    ) -> dict[str, Fit]:
        """Call ``fit`` with every sample and all of its rows, cached and ready for MLlib, several samples at a time.

        A forest draws rows by their place in a partition, so the layout depends on nothing but the sample's own rows.
        """

        def with_rows(sample_id: str) -> Fit:
            sample = self.samples[sample_id]
            spread = filter_by_sample(self.rows, sample_id).repartition(
                sample.n_tasks, *SITE
            )
            rows = with_feature_vector(spread.sortWithinPartitions(SITE)).withColumn(
                "label", expr("double(float(avg))")
            )
            try:
                return fit(sample, rows.persist())
            finally:
                rows.unpersist()

        n_tasks = {
            sample_id: jobs_each * sample.n_tasks
            for sample_id, sample in self.samples.items()
        }
        return run_concurrently(
            self.rows.sparkSession, with_rows, self.samples, n_tasks.get
        )
