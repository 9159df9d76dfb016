"""Data quality checks on input files, calls and the catalogue for issues that would silently distort imputation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from methweave.functions import exprs
from methweave.functions.genome import (
    NORMALIZED_CHR,
    IS_STRANDED,
    SEX_CHROMOSOMES,
    SITE,
)
from methweave.functions.methylation import within_max_distance
from methweave.operators.catalogue import classify_positions
from methweave.operators.neighbours import link_neighbours, drop_overlap_rows
from methweave.settings import DEFAULTS, NO_LIMIT, Settings
from methweave.sources.bed import BED_SUFFIX, LINE_CONTENT, line_error_expr
from methweave.sources.schemas import CALL_COLUMNS
from methweave.workspace import materialize_lookup_table, materialize

_CALL_ANOMALY_CONDITIONS = {
    "n_not_one_base": "end_pos - start_pos != 1",
    "n_unknown_strand": f"NOT {IS_STRANDED}",
    "n_no_coverage": "coalesce(coverage, 0) = 0",
    "n_null_percent": "percent_methylated IS NULL",
    "n_over_100": "percent_methylated > 100",
}


def _with_sample_id(files: DataFrame, input_dir: str) -> DataFrame:
    """Add a ``sample_id`` derived from ``file_path``, or null for files that a run on ``input_dir`` would not read."""
    relative_path = f"substr(file_path, {len(input_dir) + 2})"
    is_bed = expr(
        f"endswith({relative_path}, '{BED_SUFFIX}') AND NOT startswith({relative_path}, '.') AND NOT contains({relative_path}, '/')"
    )
    is_input_file = col("file_path").startswith(f"{input_dir}/") & is_bed
    return files.withColumn(
        "sample_id",
        when(
            is_input_file,
            expr(f"left({relative_path}, length({relative_path}) - {len(BED_SUFFIX)})"),
        ),
    )


def find_malformed_lines(lines: DataFrame, input_dir: str) -> DataFrame:
    """Return the archived ``lines`` that a run on ``input_dir`` would reject as malformed, with the ``reason``."""
    files = _with_sample_id(
        lines.groupBy("file_path").agg(*exprs("min(line_no) AS first_line")), input_dir
    )
    return (
        lines.join(
            materialize_lookup_table(files.filter("sample_id IS NOT NULL")), "file_path"
        )
        .filter("line_no > first_line")
        .selectExpr(
            "file_path",
            "line_no",
            "line_text",
            f"{line_error_expr(LINE_CONTENT)} AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def build_file_manifest(lines: DataFrame, input_dir: str) -> DataFrame:
    """Return the ingestion status and line counts that a run on ``input_dir`` would give each file in ``lines``.

    The first line of a file is always skipped, so ``first_line_is_call`` warns that a call would be lost.
    """
    aggs = exprs(
        "count(*) AS n_lines",
        "count_if(is_call) - int(min_by(is_call, line_no)) AS n_calls",
        "count_if(malformed) - int(min_by(malformed, line_no)) AS n_malformed",
        "min_by(is_call, line_no) AS first_line_is_call",
    )
    files = (
        lines.selectExpr("file_path", "line_no", f"{LINE_CONTENT} AS content")
        .selectExpr("*", f"{line_error_expr('content')} IS NOT NULL AS malformed")
        .selectExpr("*", "content != '' AND NOT malformed AS is_call")
        .groupBy("file_path")
        .agg(*aggs)
    )
    return _with_sample_id(files, input_dir).selectExpr(
        "file_path",
        "n_lines",
        """CASE WHEN sample_id IS NULL THEN 'ignored' WHEN n_malformed > 0 THEN 'rejected'
                WHEN n_calls = 0 THEN 'empty' ELSE 'accepted' END AS status""",
        "sample_id",
        *[
            f"nvl2(sample_id, {name}, NULL) AS {name}"
            for name in ("n_calls", "n_malformed", "first_line_is_call")
        ],
    )


def audit_calls(calls: DataFrame) -> DataFrame:
    """Count each sample's duplicate calls, conflicting calls, and calls with an anomalous length, strand or value."""
    position_aggs = exprs(
        "sum(count) AS n_rows",
        "count(*) AS n_distinct",
        *[
            f"count_if({condition}) AS {name}"
            for name, condition in _CALL_ANOMALY_CONDITIONS.items()
        ],
    )
    sample_aggs = exprs(
        "sum(n_rows) AS n_rows",
        "sum(n_rows - n_distinct) AS n_repeated",
        "count_if(n_distinct > 1) AS n_conflicts",
        *[f"sum({name}) AS {name}" for name in _CALL_ANOMALY_CONDITIONS],
    )
    distinct_calls = calls.groupBy(CALL_COLUMNS).count()
    positions = distinct_calls.groupBy(
        "sample_id", expr(NORMALIZED_CHR), "start_pos", "strand"
    ).agg(*position_aggs)
    return positions.groupBy("sample_id").agg(*sample_aggs)


def audit_chromosome_names(calls: DataFrame, catalogue: DataFrame) -> DataFrame:
    """List each sample's raw chromosome names, their normalized names, and whether those are in the catalogue."""
    status_expr = f"CASE WHEN bare_chr IN {SEX_CHROMOSOMES} THEN 'excluded' WHEN known THEN 'known' ELSE 'unknown' END"
    return (
        calls.groupBy("sample_id", "chr")
        .count()
        .selectExpr("*", f"{NORMALIZED_CHR} AS bare_chr")
        .join(
            catalogue.selectExpr("chr AS bare_chr", "true AS known").distinct(),
            "bare_chr",
            "left",
        )
        .selectExpr(
            "sample_id",
            "chr",
            "bare_chr",
            "count AS n_rows",
            f"{status_expr} AS status",
        )
    )


def audit_catalogue(
    catalogue: DataFrame, blacklist: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the catalogue/blacklist overlap and the number of sites too isolated to impute, per chromosome."""
    positions = materialize(
        classify_positions(catalogue, blacklist).filter("chr IS NOT NULL")
    )
    # Use a placeholder value so that eligible sites are linked as if one sample had observed them all.
    linked = link_neighbours(
        positions.filter("eligible").selectExpr("*", "0D AS avg"), NO_LIMIT, by=[]
    )
    aggs = exprs(
        "count(end_pos) AS n_sites",
        "count_if(end_pos IS NOT NULL AND blacklisted) AS n_blacklisted",
        "count(start_pos) - count(end_pos) AS n_unmatched",
        "count_if(eligible) AS n_eligible",
        "max(f_dist) AS max_gap",
        f"count_if(eligible AND NOT {within_max_distance(settings.max_distance)}) AS n_isolated",
    )
    all_positions = drop_overlap_rows(linked).unionByName(
        positions.filter("NOT eligible"), allowMissingColumns=True
    )
    return all_positions.groupBy("chr").agg(*aggs)


def find_off_catalogue_sites(observed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate observed sites missing from the catalogue across samples; they suggest variants or a wrong genome build."""
    aggs = exprs(
        "count(*) AS n_samples",
        "sum(total_coverage) AS total_coverage",
        "avg(avg) AS mean_avg",
    )
    # Avoid an anti join: it could be pushed below the strand merge, so the coverage caps could not reuse that shuffle.
    catalogue_sites = catalogue.selectExpr(*SITE, "true AS listed").distinct()
    return (
        observed.groupBy(SITE)
        .agg(*aggs)
        .join(catalogue_sites, SITE, "left")
        .filter("listed IS NULL")
        .drop("listed")
    )
