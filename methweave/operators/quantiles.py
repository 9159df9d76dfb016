"""Compute an exact per-sample quantile of a high-cardinality column."""

from pyspark.sql import DataFrame

from methweave.functions import exprs
from methweave.functions.stats import quantile_index
from methweave.workspace import broadcast_if_small, materialize

# The first pass uses log-scale buckets because the range of the values is not yet known.
_COARSE_BUCKET = "floor(ln(1 + value) * 32)"


def exact_quantile(
    df: DataFrame, column: str, quantile: float, fan_out: int = 65_536
) -> DataFrame:
    """Return, per sample, the non-null value of a non-negative column whose rank is nearest to ``quantile``.

    Avoids a full sort. Each pass builds a histogram and keeps only the bucket containing the target index, which the
    next pass splits into ``fan_out`` smaller buckets, until a single value remains. ``df`` is read twice, so
    materialize it first; any further passes read only the remaining candidates.

    Returns:
        ``sample_id`` and ``quantile``, with a broadcast hint if the result is small.
    """
    values = df.selectExpr("sample_id", f"{column} AS value").filter(
        "value IS NOT NULL"
    )
    target_buckets = _find_quantile_bucket(
        values, ["sample_id"], _COARSE_BUCKET, quantile_index("n_all", quantile)
    )
    while True:
        n_samples, max_unresolved_count = target_buckets.selectExpr(
            "count(*)", "ifnull(max(IF(low < high, n, 0)), 0)"
        ).first()
        candidates = values.join(
            broadcast_if_small(target_buckets, n_samples), "sample_id"
        )
        candidates = candidates.filter("value BETWEEN low AND high")
        if max_unresolved_count <= fan_out:
            result = _find_quantile_bucket(
                candidates, ["sample_id", "index"], "value", "index"
            )
            return broadcast_if_small(
                result.selectExpr("sample_id", "low AS quantile"), n_samples
            )

        candidates = materialize(candidates)
        bucket_expr = f"floor(try_divide(value - low, high - low) * {fan_out})"
        values = candidates.select("sample_id", "value")
        target_buckets = _find_quantile_bucket(
            candidates, ["sample_id", "index"], bucket_expr, "index"
        )


def _find_quantile_bucket(
    values: DataFrame, by: list[str], bucket_expr: str, index_expr: str
) -> DataFrame:
    """Find the bucket containing the target index for each sample.

    Returns the bucket's bounds ``low`` and ``high``, its row count ``n``, and the target's ``index`` within it.
    """
    window_spec = "PARTITION BY sample_id ORDER BY low"
    return materialize(
        values.groupBy(*by, *exprs(f"{bucket_expr} AS bucket"))
        .agg(*exprs("count(*) AS n", "min(value) AS low", "max(value) AS high"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({window_spec}) - n AS n_before",
            f"sum(n) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_all",
        )
        .selectExpr(
            "sample_id", "low", "high", "n", f"{index_expr} - n_before AS index"
        )
        .filter("index >= 0 AND index < n")
    )
