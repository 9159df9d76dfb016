"""Statistical SQL expressions that handle the edge cases in methylation data."""

from methweave.functions import double_literal

# Differences smaller than this are floating-point noise.
TOLERANCE = 1e-9


def quantile_index(count: str, quantile: float) -> str:
    """Return an expression for the zero-based index nearest to ``quantile`` among ``count`` sorted values."""
    return f"floor(({count} - 1) * {double_literal(quantile)} + 0.5D)"


def zero_if_negligible(value: str, tolerance: float = TOLERANCE) -> str:
    """Replace ``value`` with exactly 0 when its magnitude is below ``tolerance``."""
    return f"IF(abs({value}) < {double_literal(tolerance)}, 0D, {value})"


def pearson_corr(x: str, y: str) -> str:
    """Return an aggregate expression for the Pearson correlation of two columns, null if either is constant.

    Spark's built-in ``corr`` fails on a constant column in ANSI mode and reports spurious correlations for
    floating-point noise.
    """
    correlation = zero_if_negligible(
        f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    )
    return f"IF(least(max({x}) - min({x}), max({y}) - min({y})) >= {double_literal(TOLERANCE)}, {correlation}, NULL)"


def error_metrics(error: str, count_alias: str) -> list[str]:
    """Return aggregate expressions for the count of non-null errors, their ``mae`` and their ``rmse``."""
    return [
        f"count({error}) AS {count_alias}",
        f"{zero_if_negligible(f'avg(abs({error}))')} AS mae",
        f"{zero_if_negligible(f'sqrt(avg({error} * {error}))')} AS rmse",
    ]
