"""A Parquet table that supports atomic overwrites and upserts of individual samples.

Overwriting partitions in place can lose data if the job fails midway, and cannot empty a partition. Instead, every
write is staged outside the store and moved in as a new folder once it is complete. A small manifest, written last, maps
each partition to its current folder. Readers see a write either in full or not at all, and a failed job leaves no
partially written data in the store.
"""

import json
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from methweave.functions.genome import segment_index, sort_prefix_key
from methweave.sources.filesystem import FileSystem, ManagedFolder, escape_glob
from methweave.sources.parquet import (
    COMPRESSION,
    repartition_for_write,
    shuffle_with_delta_encoding,
)
from methweave.workspace import create_literal_table, require_shared_storage

# (sample ID, genome segment). A partition is the smallest unit of a store that can be rewritten.
PartitionKey = tuple[str, int]

# The folder name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_COLUMNS = ["part_sample", "part_segment"]


class SampleStore:
    """A table partitioned by ``sample_id`` and genome segment. Concurrent writers are not supported.

    Args:
        spark: The session used for reads and writes.
        root: The table's root folder. The latest committed version is opened, or an empty table if there is none.
        columns: The schema as a DDL string.
        segment: The SQL expression that computes a row's segment.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str,
        segment: str = segment_index(),
    ) -> None:
        self.root = root
        self._spark = spark
        self._columns = columns
        self._names = StructType.fromDDL(columns).names
        self._segment = segment
        self._filesystem = FileSystem(spark, root)
        self._written: list[ManagedFolder] = []
        self._manifest_removers: list[Callable[[], object]] = []
        parent, _, name = self._filesystem.qualified(root).rpartition("/")
        self._staging = f"{parent}/_{name}.staging"

        manifests = self._filesystem.glob(root, "_manifests/*.json")
        manifest = (
            json.loads(self._filesystem.read_text(manifests[-1].path))
            if manifests
            else {}
        )
        self._version: int = manifest.get("version", 0)
        self._runs: dict[str, int | None] = manifest.get("samples", {})
        self._folders: dict[PartitionKey, str] = {
            (sample_id, segment_id): folder
            for sample_id, segment_id, folder in manifest.get("parts", [])
        }

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return self._version == 0

    @property
    def samples(self) -> dict[str, int | None]:
        """The run ID recorded for each committed sample, including samples with no rows."""
        return dict(self._runs)

    def read(self, sample_ids: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given samples (default: all). The result stays valid through the next write."""
        return self.read_parts(
            self._folders if sample_ids is None else self._parts_of_samples(sample_ids)
        )

    def read_parts(self, partitions: Collection[PartitionKey]) -> DataFrame:
        """Read the current rows of the given partitions, without opening any other files."""
        paths = [
            escape_glob(f"{self.root}/{self._folders[partition]}")
            for partition in partitions
            if partition in self._folders
        ]
        if not paths:
            return create_literal_table(self._spark, [], self._columns)
        return self._spark.read.schema(self._columns).parquet(*paths)

    def parts_touched_by(self, df: DataFrame) -> list[PartitionKey]:
        """Return the distinct partition keys in ``df``, whether or not they exist in the store."""
        return [
            tuple(row)
            for row in df.selectExpr("sample_id", self._segment).distinct().collect()
        ]

    def replace_samples(
        self, df: DataFrame, sample_ids: Collection[str], run_id: int | None = None
    ) -> None:
        """Overwrite the given samples with ``df`` and record them as committed."""
        self._commit(
            self.stage(df),
            self._parts_of_samples(sample_ids),
            dict.fromkeys(sample_ids, run_id),
        )

    def load_distinct(self, df: DataFrame, sample_ids: Collection[str]) -> None:
        """Like :meth:`replace_samples`, but deduplicate rows. Each partition must be small enough for a single task."""
        deduplicated_df = shuffle_with_delta_encoding(
            self._with_part(df),
            lambda keyed_df: keyed_df.repartition(*_PARTITION_COLUMNS).distinct(),
        )
        self._commit(
            self._write(deduplicated_df),
            self._parts_of_samples(sample_ids),
            dict.fromkeys(sample_ids),
        )

    def replace_parts(
        self,
        df: DataFrame,
        partitions: Collection[PartitionKey],
        are_gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``.

        Set ``are_gathered`` to skip the shuffle when the rows are already clustered by partition key.
        """
        if partitions:
            staged_folder = (
                self._write(self._with_part(df)) if are_gathered else self.stage(df)
            )
            self._commit(
                staged_folder,
                partitions,
                {sample_id: self._runs.get(sample_id) for sample_id, _ in partitions},
            )

    def upsert(
        self, changes_df: DataFrame, key_columns: list[str], deleted: str
    ) -> None:
        """Upsert ``changes_df``, deleting the rows whose change satisfies the SQL condition ``deleted``.

        ``changes_df`` must be materialized and unique on ``key_columns``. Key comparison is null-safe. Regardless of
        how many rows change, the merge and the write share a single shuffle: a task processes one chromosome of a
        partition, or the whole partition if the key does not include ``chr``.
        """
        partitions = self.parts_touched_by(changes_df)
        existing_df = self._with_part(
            self.read_parts(partitions), "false AS is_change", "true AS stays"
        )
        incoming_df = self._with_part(
            changes_df, "true AS is_change", f"NOT ({deleted}) AS stays"
        )
        shuffle_keys = (
            [*_PARTITION_COLUMNS, "chr"] if "chr" in key_columns else _PARTITION_COLUMNS
        )
        sort_prefix = (
            [sort_prefix_key(*shuffle_keys)] if "start_pos" in key_columns else []
        )
        is_newest_expr = f"is_change = max(is_change) OVER (PARTITION BY {', '.join([*sort_prefix, *key_columns, *_PARTITION_COLUMNS])}) AS is_newest"
        versions_df = shuffle_with_delta_encoding(
            existing_df.unionByName(incoming_df),
            lambda df: df.repartition(*shuffle_keys),
        )
        self.replace_parts(
            versions_df.selectExpr("*", is_newest_expr).filter("is_newest AND stays"),
            partitions,
            are_gathered=True,
        )

    def stage(self, df: DataFrame) -> ManagedFolder:
        """Write ``df`` to a new staging folder next to the store."""
        return self._write(
            repartition_for_write(self._with_part(df), *_PARTITION_COLUMNS)
        )

    def superseded_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier or incomplete writes, for the table's owner to delete."""
        active_folders = self._folders_in_use()
        folders = self._filesystem.glob(
            self.root, "v[0-9]*-*"
        ) + self._filesystem.entries(self._staging)
        return [entry.path for entry in folders if entry.name not in active_folders]

    def _with_part(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(
            *self._names,
            "sample_id AS part_sample",
            f"{self._segment} AS part_segment",
            *extra_exprs,
        )

    def _write(self, partitioned_df: DataFrame) -> ManagedFolder:
        if not self._written:
            require_shared_storage(self._spark, self._staging)
        folder = self._filesystem.new_folder(self._staging, f"v{self._version + 1}-")
        partitioned_df.write.partitionBy(_PARTITION_COLUMNS).parquet(
            folder.path, compression=COMPRESSION
        )
        return folder

    def _folders_in_use(self) -> set[str]:
        return {path.partition("/")[0] for path in self._folders.values()}

    def _parts_of_samples(self, sample_ids: Collection[str]) -> list[PartitionKey]:
        requested_ids = set(sample_ids)
        return [
            partition for partition in self._folders if partition[0] in requested_ids
        ]

    def _commit(
        self,
        staged_folder: ManagedFolder,
        replaced_partitions: Collection[PartitionKey],
        run_ids: dict[str, int | None],
    ) -> None:
        staged_folder = self._filesystem.move_folder(staged_folder, self.root)
        folders = {
            partition: self._folders[partition]
            for partition in self._folders.keys() - replaced_partitions
        }
        for entry in self._filesystem.glob(
            staged_folder.path, "part_sample=*/part_segment=*"
        ):
            folder_names = entry.path.split("/")[-2:]
            sample_id, segment = (
                unquote(name.partition("=")[2]) for name in folder_names
            )
            folders[
                "" if sample_id == _HIVE_DEFAULT_PARTITION else sample_id, int(segment)
            ] = "/".join([staged_folder.name, *folder_names])

        version = self._version + 1
        run_ids = self._runs | run_ids
        manifest = {
            "version": version,
            "samples": run_ids,
            "parts": [
                [*partition, folders[partition]] for partition in sorted(folders)
            ],
        }
        manifest_path = f"{self.root}/_manifests/{version:012d}.json"
        self._manifest_removers.append(
            self._filesystem.write_text(manifest_path, json.dumps(manifest))
        )

        # Retain the previous version so that it stays readable.
        if len(self._manifest_removers) > 2:
            self._manifest_removers.pop(0)()
        self._remove_own_folders(keep=self._folders_in_use())
        self._written.append(staged_folder)
        self._version, self._runs, self._folders = version, run_ids, folders

    def _remove_own_folders(self, keep: Collection[str]) -> None:
        """Delete superseded folders created by this writer, so that a long-running stream does not fill the disk."""
        for folder in self._written:
            if folder.name not in keep:
                folder.remove()
        self._written = [folder for folder in self._written if folder.name in keep]
