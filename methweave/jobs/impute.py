"""Imputation jobs that read a table of calls or a directory of BED files and write one output per sample."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from methweave.cohort import Cohort
from methweave.learning.imputation import impute_with_best_models
from methweave.operators.catalogue import eligible_sites
from methweave.operators.imputation import interpolate_cohort
from methweave.settings import DEFAULTS, Settings
from methweave.sources.bed import (
    MalformedFile,
    find_bed_files,
    read_bed_files,
    sample_id_from_path,
)
from methweave.sources.filesystem import FileSystem
from methweave.sources.parquet import read_blacklist, read_catalogue, write_table
from methweave.sources.results import (
    TSV_WRITE,
    index_result_files,
    result_file_name,
    write_result_files,
    write_sample_folders,
)

log = logging.getLogger(__name__)

# The leading underscore makes Spark skip these directories when it reads the results alongside them.
LEADERBOARD_FOLDER = "_leaderboard"
INDEX_FOLDER = "_index"


@dataclass(frozen=True)
class RunReport:
    """Summary of the outputs a run wrote and the inputs it skipped.

    Attributes:
        written: Output paths.
        rejected_files: BED files rejected because they contain malformed lines.
        untrained_samples: Samples with too few training rows in a model-based run.
        empty_samples: Samples from accepted BED files that have no output file because they have no usable sites.
        leaderboard: Per-sample model ranking in a model-based run.
    """

    written: Sequence[str] = ()
    rejected_files: Sequence[MalformedFile] = ()
    untrained_samples: Sequence[str] = ()
    empty_samples: Sequence[str] = ()
    leaderboard: DataFrame | None = None


def impute_cohort(
    calls: DataFrame,
    catalogue: DataFrame,
    output_dir: str,
    *,
    blacklist: DataFrame | None = None,
    excluded_regions: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> RunReport:
    """Impute every sample in a table of calls and write tab-separated output partitioned by sample.

    Args:
        calls: Per-strand calls for all samples.
        catalogue: All CpG sites.
        output_dir: A new directory, which gets one ``sample_id=<name>`` partition per non-empty sample.
        blacklist: Individual positions to exclude.
        excluded_regions: Intervals to exclude.
        settings: Thresholds, strand merging, method and model limits.
    """
    cohort = Cohort.of(calls)
    imputed_df, report = run_imputation(
        cohort, eligible_sites(catalogue, blacklist, excluded_regions), settings
    )
    write_sample_folders(imputed_df, output_dir)
    _write_leaderboard(report, output_dir)
    return replace(report, written=[output_dir])


def impute_bed_folder(
    spark: SparkSession,
    input_dir: str,
    catalogue_path: str,
    output_dir: str,
    *,
    blacklist_path: str | None = None,
    pattern: str | None = None,
    header: bool = True,
    settings: Settings = DEFAULTS,
) -> RunReport:
    """Impute a directory of per-sample BED files and write ``imputed_<sample>.bed`` for each non-empty sample.

    A file with a malformed line is rejected entirely and reported; the remaining files are still processed.

    Args:
        spark: The Spark session.
        input_dir: Directory containing the ``.bed`` files.
        catalogue_path: Path to a Parquet table of all CpG sites.
        output_dir: Output directory. Existing results are never overwritten.
        blacklist_path: Path to a Parquet table of positions to exclude.
        pattern: Comma-separated regular expressions that select files.
        header: Whether each file starts with a header line to skip.
        settings: Thresholds, strand merging, method and model limits.

    Raises:
        FileNotFoundError: If no BED file is selected.
        FileExistsError: If the output directory already contains a result for a selected file.
    """
    paths = find_bed_files(spark, input_dir, pattern)
    existing_names = {
        entry.name for entry in FileSystem(spark, output_dir).entries(output_dir)
    }
    if conflicts := existing_names.intersection(
        result_file_name(sample_id_from_path(path)) for path in paths
    ):
        raise FileExistsError(
            f"{output_dir} already holds {', '.join(sorted(conflicts))}"
        )

    blacklist = read_blacklist(spark, blacklist_path) if blacklist_path else None
    sites = eligible_sites(read_catalogue(spark, catalogue_path), blacklist)
    cohort, rejected = read_bed_files(spark, paths, header).accept()
    imputed_df, report = run_imputation(cohort, sites, settings)
    written = write_result_files(imputed_df, cohort.sample_ids, output_dir)
    _write_leaderboard(report, output_dir)
    if empty_samples := sorted(
        set(cohort.sample_ids).difference(written, report.untrained_samples)
    ):
        log.warning(
            "No result for samples without a usable site: %s", ", ".join(empty_samples)
        )
    log.info("Wrote %d of %d samples to %s", len(written), len(paths), output_dir)
    return replace(
        report,
        written=list(written.values()),
        rejected_files=rejected,
        empty_samples=empty_samples,
    )


def export_indexed(
    df: DataFrame, sample_ids: Sequence[str], output_dir: str, window_bases: int = 16384
) -> DataFrame:
    """Write one coordinate-sorted BED file per sample plus a Parquet index of the files, and return the index.

    The index records the lines and bytes of each genomic window, so tools can seek instead of scanning.
    """
    written = write_result_files(df, sample_ids, output_dir)
    index_df = index_result_files(df.sparkSession, written, window_bases)
    return write_table(index_df, f"{output_dir}/{INDEX_FOLDER}")


def load_bed_folder(
    spark: SparkSession, input_dir: str, table_dir: str, pattern: str | None = None
) -> DataFrame:
    """Load the valid calls from a directory of BED files into a new table partitioned by sample, and return it."""
    bed_batch = read_bed_files(spark, find_bed_files(spark, input_dir, pattern))
    for file in bed_batch.malformed_files():
        log.warning("Left out lines of %s", file)
    return write_table(bed_batch.calls(), table_dir, split_by="sample_id")


def run_imputation(
    cohort: Cohort, sites: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, RunReport]:
    """Impute a cohort with the configured method and return the result rows and a report without output paths."""
    if settings.method == "fast":
        return interpolate_cohort(cohort, sites, settings), RunReport()
    result = impute_with_best_models(cohort, sites, settings)
    return result.rows, RunReport(
        untrained_samples=result.untrained_samples, leaderboard=result.leaderboard
    )


def _write_leaderboard(report: RunReport, output_dir: str) -> None:
    if report.leaderboard is not None:
        path = f"{output_dir}/{LEADERBOARD_FOLDER}"
        report.leaderboard.write.csv(path, mode="append", header=True, **TSV_WRITE)
        log.info("Each sample's leaderboard is in %s", path)
