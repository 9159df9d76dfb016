"""DuckDB SQL builders for shared pipeline stages. Each stage takes its inputs as SQL subqueries."""

ALL_CALLS = "SELECT * FROM meth_calls"
SAMPLES = "SELECT DISTINCT sample_id FROM meth_calls"
BARE_CHR = "regexp_replace(chr, '[cC][hH][rR]', '', 'g')"
INTERPOLATION_EXPR = "(b_meth * f_dist + f_meth * b_dist) / (f_dist + b_dist)"

SITES_WITHOUT_BLACKLIST = (
    "SELECT DISTINCT chr, start_pos, end_pos FROM cpg_sites WHERE chr NOT IN ('X', 'Y')"
)
SITES = f"SELECT * FROM ({SITES_WITHOUT_BLACKLIST}) ANTI JOIN site_blacklist USING (chr, start_pos)"


def nearest_quantile(column: str, quantile: float) -> str:
    """Build an aggregate expression for the non-null value whose rank is nearest to ``quantile``."""
    index = f"floor((count({column}) - 1) * {quantile}::DOUBLE + 0.5)::BIGINT"
    return f"(list({column} ORDER BY {column} NULLS LAST))[{index} + 1]"


def pearson(x: str, y: str) -> str:
    """Build an aggregate expression for the Pearson correlation, which is null if either input is constant."""
    return f"CASE WHEN max({x}) - min({x}) >= 1e-9 AND max({y}) - min({y}) >= 1e-9 THEN corr({x}, {y}) END"


def distance_bin(distance: str) -> str:
    return f"""
        CASE WHEN {distance} <= 200 THEN {distance}
             WHEN {distance} <= 500 THEN ceil({distance} / 10)::BIGINT * 10
             WHEN {distance} <= 2000 THEN ceil({distance} / 100)::BIGINT * 100
             WHEN {distance} > 2000 THEN -1 END"""


def merged_sites(calls: str = ALL_CALLS, divisor: int = 1) -> str:
    return f"""
        SELECT sample_id, chr, start_pos,
               CASE WHEN min(strand) = max(strand) THEN min(strand) ELSE '+/-' END AS strand,
               sum(reads)::BIGINT AS total_coverage, sum(reads * pct) / sum(reads) AS avg
        FROM (SELECT sample_id, {BARE_CHR} AS chr, start_pos - (strand = '-')::INT AS start_pos, strand,
                     coalesce(coverage, 0) // {divisor} AS reads, coalesce(percent_methylated, 0) AS pct
              FROM (SELECT DISTINCT sample_id, chr, start_pos, end_pos, strand, coverage, percent_methylated
                    FROM ({calls}))
              WHERE strand IN ('+', '-'))
        GROUP BY sample_id, chr, start_pos HAVING sum(reads) > 0"""


def observed(sites: str = merged_sites(), min_coverage: int = 10) -> str:
    return f"""
        WITH candidates AS ({sites}),
             caps AS (SELECT sample_id, {nearest_quantile("total_coverage", 0.999)} AS cap FROM candidates GROUP BY ALL)
        SELECT candidates.* FROM candidates JOIN caps USING (sample_id)
        WHERE total_coverage >= {min_coverage} AND total_coverage < cap"""


def neighbours(
    observed_sites: str = observed(), sites: str = SITES, samples: str = SAMPLES
) -> str:
    return f"""
        WITH grid AS (SELECT unnest((SELECT list(sample_id) FROM ({samples}))) AS sample_id, * FROM ({sites})),
             aligned AS (SELECT grid.*, strand, avg FROM grid LEFT JOIN ({observed_sites}) USING (sample_id, chr, start_pos)),
             known AS (SELECT * FROM aligned WHERE avg IS NOT NULL)
        SELECT s.*, b.start_pos AS b_start, f.start_pos AS f_start, b.avg AS b_meth, f.avg AS f_meth,
               s.start_pos - b.start_pos AS b_dist, f.start_pos - s.start_pos AS f_dist
        FROM aligned s
        ASOF LEFT JOIN known b ON s.sample_id = b.sample_id AND s.chr = b.chr AND s.start_pos >= b.start_pos
        ASOF LEFT JOIN known f ON s.sample_id = f.sample_id AND s.chr = f.chr AND s.start_pos <= f.start_pos"""


def imputed(aligned_sites: str = neighbours(), max_distance: int = 1000) -> str:
    """Build the query for the interpolated cohort, including the ``is_imputed`` flag."""
    return f"""
        SELECT sample_id, chr, start_pos, end_pos, strand,
               CASE WHEN n.avg IS NULL THEN 'imputed' ELSE sample_id END AS "sample",
               coalesce(n.avg, {INTERPOLATION_EXPR}) AS avg, n.avg IS NULL AS is_imputed
        FROM ({aligned_sites}) n
        WHERE {max_distance} = 0 OR (b_dist <= {max_distance} AND f_dist <= {max_distance})"""


def imputed_calls(
    calls: str, sites: str = SITES, min_coverage: int = 10, max_distance: int = 1000
) -> str:
    """Build the query for the cohort interpolated from ``calls``, including the ``is_imputed`` flag."""
    samples = f"SELECT DISTINCT sample_id FROM ({calls})"
    return imputed(
        neighbours(observed(merged_sites(calls), min_coverage), sites, samples),
        max_distance,
    )


def result(imputed_sites: str) -> str:
    """Build the query that projects imputed rows to the output schema by dropping ``is_imputed``."""
    return f"SELECT * EXCLUDE (is_imputed) FROM ({imputed_sites})"


def leave_one_out(observed_sites: str = observed()) -> str:
    return f"""
        SELECT *, {INTERPOLATION_EXPR} AS fast_res, abs({INTERPOLATION_EXPR} - avg) AS error
        FROM (SELECT sample_id, chr, start_pos, avg, lag(avg) OVER w AS b_meth, lead(avg) OVER w AS f_meth,
                     start_pos - lag(start_pos) OVER w AS b_dist, lead(start_pos) OVER w - start_pos AS f_dist
              FROM ({observed_sites}) SEMI JOIN ({SITES}) USING (chr, start_pos)
              WINDOW w AS (PARTITION BY sample_id, chr ORDER BY start_pos))"""
