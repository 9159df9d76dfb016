"""Write sorted lines to single, named files on any file system.

Spark range-partitions and sorts the lines, then writes each output as ordered part files. On a mounted file system,
executors copy the parts to their byte offsets in the output file in parallel; HDFS concatenates them natively. Storage
that supports neither needs each file written as one stream, so a single task sorts and writes all of a file's lines.
"""

import shutil
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from methweave.sources.filesystem import LOCAL_SCHEME, FileEntry, FileSystem
from methweave.workspace import (
    broadcast_if_small,
    create_literal_table,
    materialize,
    require_shared_storage,
)


def write_single_files(
    lines_df: DataFrame,
    folder: str,
    file_names: Sequence[str],
    sort_columns: Sequence[str],
    header: str | None = None,
    line_expr: Column | None = None,
) -> dict[str, str]:
    """Write each row's ``line_text`` to the file named in its ``file_name`` column. Each file appears atomically.

    Args:
        lines_df: The lines of all files, without line terminators.
        folder: The output folder. None of the output files may already exist.
        file_names: All possible file names. No file is written for a name with no lines.
        sort_columns: Non-null columns that determine the line order within each file.
        header: An optional header line for each file.
        line_expr: An expression that formats a line from the other columns, used instead of ``line_text``. It is
            evaluated after sorting, since numeric columns are smaller to shuffle than formatted text.

    Returns:
        A mapping from the name of each written file to its path.
    """
    spark = lines_df.sparkSession
    require_shared_storage(spark, folder)
    filesystem = FileSystem(spark, folder)
    file_numbers_df = create_literal_table(
        spark, enumerate(file_names), "file_no int, file_name string"
    )
    joined_df = lines_df.join(
        broadcast_if_small(file_numbers_df, len(file_names)), "file_name", "left"
    )
    if line_expr is None:
        joined_df = joined_df.select("file_no", *sort_columns, "line_text")
        line_expr = col("line_text")
    output_df = materialize(joined_df.drop("file_name"))
    if header is not None:
        output_df = output_df.unionByName(
            output_df.select("file_no").distinct(), allowMissingColumns=True
        )
        line_expr = when(isnull(sort_columns[0]), header).otherwise(line_expr)

    with filesystem.staging_folder(folder) as staging_path:
        is_mounted = staging_path.startswith(LOCAL_SCHEME)
        if is_mounted or filesystem.can_concat(staging_path):
            partitioned_df = output_df.repartitionByRange("file_no", *sort_columns)
        else:
            partitioned_df = output_df.repartition("file_no")
        writer = (
            partitioned_df.sortWithinPartitions("file_no", *sort_columns)
            .select("file_no", line_expr.alias("line_text"))
            .write
        )
        writer.partitionBy("file_no").option("maxRecordsPerFile", 0).text(
            staging_path, "none", lineSep="\n"
        )

        parts_by_folder = _list_part_files(filesystem, staging_path)
        merged_paths = (
            _concat_at_offsets(spark, parts_by_folder)
            if is_mounted
            else _concat_in_place(filesystem, parts_by_folder)
        )
        staged_paths = {
            file_names[int(part_folder.rpartition("=")[2])]: path
            for part_folder, path in sorted(merged_paths.items())
        }
        for name, path in staged_paths.items():
            filesystem.rename(path, f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in staged_paths}


def _list_part_files(
    filesystem: FileSystem, staging_path: str
) -> dict[str, list[FileEntry]]:
    """Return the staged part files grouped by partition folder, in task order."""
    parts_by_folder = defaultdict(list)
    for part in sorted(
        filesystem.glob(staging_path, "file_no=*/part-*"),
        key=lambda e: int(e.name.split("-")[1]),
    ):
        parts_by_folder[part.path.rpartition("/")[0]].append(part)
    return parts_by_folder


def _concat_at_offsets(
    spark: SparkSession, parts_by_folder: dict[str, list[FileEntry]]
) -> dict[str, str]:
    merged_paths = {
        part_folder: f"{part_folder}/joined" for part_folder in parts_by_folder
    }
    copy_tasks = []
    for part_folder, parts in parts_by_folder.items():
        offsets = accumulate((part.size for part in parts), initial=0)
        copy_tasks += [
            (part.path, merged_paths[part_folder], offset)
            for part, offset in zip(parts, offsets)
        ]
    spark.sparkContext.parallelize(copy_tasks).foreach(_copy_to_offset)
    return merged_paths


def _copy_to_offset(copy: tuple[str, str, int]) -> None:
    """Copy a part file to its byte offset in the target file. This is idempotent, so task retries are safe."""
    part_path, target_path = (
        Path(path.removeprefix(LOCAL_SCHEME)) for path in copy[:2]
    )
    target_path.touch()
    with part_path.open("rb") as source, target_path.open("r+b") as target:
        target.seek(copy[2])
        shutil.copyfileobj(source, target)


def _concat_in_place(
    filesystem: FileSystem, parts_by_folder: dict[str, list[FileEntry]]
) -> dict[str, str]:
    for first, *rest in parts_by_folder.values():
        if rest:
            filesystem.concat(first.path, [part.path for part in rest])
    return {
        part_folder: parts[0].path for part_folder, parts in parts_by_folder.items()
    }
