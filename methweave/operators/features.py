"""Model features for estimating a site: its neighbours' values, their distances and the correlation by distance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from methweave.functions import exprs
from methweave.functions.methylation import FAR_BIN, distance_bin, within_max_distance
from methweave.functions.stats import pearson_corr
from methweave.operators.neighbours import predict_leave_one_out
from methweave.operators.quantiles import exact_quantile
from methweave.settings import DEFAULTS, Settings
from methweave.workspace import materialize_lookup_table, materialize

PREDICTORS = ["lg_b_dist", "lg_f_dist", "lg_b_meth", "lg_f_meth", "b_corr", "f_corr"]
NEIGHBOUR_COLUMNS = ["b_dist", "f_dist", "b_meth", "f_meth"]


def with_error_limit(errors: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each sample's ``error_limit`` to materialized leave-one-out rows, and flag rows below it as ``kept``.

    A site whose error reaches the limit is more likely a variant or an artefact than a useful training example.
    """
    with_quantile = errors.join(
        exact_quantile(errors, "error", settings.error_quantile), "sample_id"
    )
    return with_quantile.selectExpr(
        "* EXCEPT (quantile)", "quantile AS error_limit", "error < quantile AS kept"
    )


def trim_outliers(errors: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the materialized leave-one-out rows whose error is strictly below their sample's limit."""
    return with_error_limit(errors, settings).filter("kept")


def correlation_profile(
    pairs: DataFrame, by: Sequence[str] = ("sample_id",)
) -> DataFrame:
    """Compute the Pearson correlation between each site and the next one, per distance bin.

    Distances beyond the last bin get a correlation of zero. Bins with an undefined correlation are dropped.
    """
    corr_expr = f"IF(dist_bin = {FAR_BIN}, 0, {pearson_corr('avg', 'f_meth')}) AS corr"
    binned = pairs.selectExpr("*", f"{distance_bin('f_dist')} AS dist_bin")
    return (
        binned.groupBy(*by, "dist_bin")
        .agg(*exprs("count(*) AS n_pairs", corr_expr))
        .filter("corr IS NOT NULL")
    )


def with_predictors(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the :data:`PREDICTORS` to rows with neighbours. Distances missing from the profile get a null correlation."""
    return with_log_features(with_correlation_features(df, profile))


def with_correlation_features(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``b_corr`` and ``f_corr`` by joining the profile on sample and distance bin."""
    for side in "bf":
        lookup = profile.selectExpr(
            f"sample_id AS {side}_sample",
            f"dist_bin AS {side}_bin",
            f"corr AS {side}_corr",
        )
        join_condition = (
            f"{side}_sample = sample_id AND {side}_bin = {distance_bin(f'{side}_dist')}"
        )
        df = df.join(lookup, expr(join_condition), "left")
    return df.drop("b_sample", "b_bin", "f_sample", "f_bin")


def with_log_features(df: DataFrame) -> DataFrame:
    """Add the ``log1p`` transform of each of the four :data:`NEIGHBOUR_COLUMNS`."""
    return df.selectExpr(
        "*", *[f"log1p({name}) AS lg_{name}" for name in NEIGHBOUR_COLUMNS]
    )


@dataclass(frozen=True)
class Features:
    """The inputs for training a cohort's models.

    Attributes:
        linked: The linked sites, materialized.
        profile: Each sample's correlation profile.
        training: The observed sites used for training, with their predictors.
    """

    linked: DataFrame
    profile: DataFrame
    training: DataFrame

    @classmethod
    def of(cls, linked: DataFrame, settings: Settings = DEFAULTS) -> "Features":
        """Build features from sites linked at any distance. Outliers are trimmed before applying the distance limit."""
        linked = materialize(linked)
        examples = trim_outliers(predict_leave_one_out(linked), settings).filter(
            within_max_distance(settings.max_distance)
        )
        profile = materialize_lookup_table(correlation_profile(examples))
        return cls(linked, profile, with_predictors(examples, profile))
