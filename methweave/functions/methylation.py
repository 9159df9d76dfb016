"""SQL expressions over a site and its two neighbours.

The ``b_`` prefix refers to the preceding (backward) neighbour and ``f_`` to the following (forward) one. The
``_dist`` suffix is the neighbour's distance in bases and ``_meth`` is its methylation percentage.
"""

# Provenance label for values that were imputed rather than measured.
IMPUTED_LABEL = "imputed"

# Linear interpolation between the two neighbours; null if either is missing.
INTERPOLATION_EXPR = "try_divide(b_meth * f_dist + f_meth * b_dist, f_dist + b_dist)"

# Distance bins as (upper bound, bin width). Larger distances fall into FAR_BIN.
DISTANCE_BINS = ((200, 1), (500, 10), (2000, 100))
FAR_BIN = -1


def within_max_distance(max_distance: int) -> str:
    """Return a non-null predicate that both neighbours exist within ``max_distance`` bases. Always true if 0."""
    return (
        f"coalesce(b_dist <= {max_distance} AND f_dist <= {max_distance}, false)"
        if max_distance > 0
        else "true"
    )


def distance_bin(distance: str) -> str:
    """Round a distance up to its bin's upper edge. Bins widen with distance because site pairs become sparser."""
    when_clauses = [
        f"WHEN {distance} <= {upper} THEN {distance} + pmod(-{distance}, {width})"
        for upper, width in DISTANCE_BINS
    ]
    return (
        f"CASE {' '.join(when_clauses)} WHEN {distance} IS NOT NULL THEN {FAR_BIN} END"
    )


def clip_percent(value: str) -> str:
    """Clip ``value`` to the range [0, 100], preserving nulls."""
    return f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 100 THEN 100 ELSE {value} END"
