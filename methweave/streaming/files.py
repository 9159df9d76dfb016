"""Impute each sample's BED file as it arrives in an input directory."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from methweave.jobs.stored import open_results_store, store_imputation
from methweave.settings import DEFAULTS, Settings
from methweave.sources.bed import (
    BED_SUFFIX,
    list_bed_files,
    read_bed_files,
    sample_id_from_path,
)
from methweave.sources.filesystem import FileEntry, FileSystem, escape_glob
from methweave.streaming import runner

# Subdirectory of the result store that holds one small marker file per rejected BED file.
REJECTED_FOLDER = "_rejected"


def watch_bed_folder(
    input_dir: str,
    sites: DataFrame,
    results_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume imputing the files that arrive in ``input_dir`` into the result store in ``results_dir``.

    Files must be moved into place atomically. A file with a malformed line is logged, recorded in
    :data:`REJECTED_FOLDER`, and skipped until it changes.

    The stream carries only the paths of new files; each micro-batch reads them in parallel with the batch reader.
    Spark's file source ignores names that start with an underscore, so those files are listed explicitly at startup
    and in each micro-batch, and a long-running job triggers a micro-batch at every ``interval``.
    """
    spark = sites.sparkSession
    result_store = open_results_store(spark, results_dir)
    results_fs = FileSystem(spark, results_dir)
    input_uri = FileSystem(spark, input_dir).qualified(input_dir)

    def get_rejection_path(file: FileEntry) -> str:
        return f"{results_dir}/{REJECTED_FOLDER}/{hashlib.sha256(repr(tuple(file)).encode()).hexdigest()}.txt"

    def impute_new_files(new_paths: set[str]) -> None:
        processed_ids = result_store.samples
        candidates = [
            file
            for file in list_bed_files(spark, input_uri)
            if file.path in new_paths or file.name[0] == "_"
        ]
        pending_files = [
            file
            for file in candidates
            if sample_id_from_path(file.path) not in processed_ids
        ]
        if files_by_name := {
            file.name: file
            for file in pending_files
            if not results_fs.exists(get_rejection_path(file))
        }:
            cohort, rejections = read_bed_files(
                spark, [file.path for file in files_by_name.values()]
            ).accept()
            for rejection in rejections:
                results_fs.write_text(
                    get_rejection_path(files_by_name[rejection.name]), f"{rejection}\n"
                )
            if cohort.sample_ids:
                store_imputation(result_store, cohort, sites, settings)

    def process_batch(batch_df: DataFrame) -> None:
        impute_new_files({row.path for row in batch_df.dropna().collect()})

    impute_new_files(set())
    path_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter=f"*{BED_SUFFIX}",
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
        )
        # A moved file keeps its original modification time and must not be skipped as too old.
        .option("maxFileAge", "36500d")
        .load(escape_glob(input_uri))
        .select("path")
    )
    if not interval:
        return runner.start(path_stream, process_batch, results_dir, interval)
    # A query with a second source needs its own checkpoint. Files reported twice are skipped as already processed.
    heartbeat_stream = (
        spark.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .selectExpr("string(NULL) AS path")
    )
    return runner.start(
        path_stream.union(heartbeat_stream),
        process_batch,
        f"{results_dir}/_continuous",
        interval,
    )
