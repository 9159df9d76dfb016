"""Read per-sample files, including those with names that Spark cannot read directly."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from methweave.sources.filesystem import FileSystem, escape_glob
from methweave.workspace import broadcast_if_small, create_literal_table

# The checksum file lookup fails for local file names containing a colon. Bypass the file system cache so that other
# readers do not inherit this setting.
_WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class SampleFiles:
    """A set of files on one file system, each mapped to a sample ID.

    Spark skips file names with a leading underscore and fails on names containing a colon. Such files are read in
    place through an alias in a Hadoop ViewFs mount table that is private to this reader.

    Attributes:
        paths: The paths to pass to a Spark reader.
        options: The reader options required for these paths.
    """

    def __init__(
        self, spark: SparkSession, sample_id_by_path: Mapping[str, str]
    ) -> None:
        filesystem = FileSystem(spark, next(iter(sample_id_by_path)))
        mount_table = f"aliases{uuid.uuid4().hex}"
        self.options, sample_id_by_read_path = {}, {}
        for index, (path, sample_id) in enumerate(sample_id_by_path.items()):
            path = filesystem.qualified(path)
            if (name := path.rpartition("/")[2]).startswith("_") or ":" in name:
                self.options[f"fs.viewfs.mounttable.{mount_table}.link./{index}"] = (
                    filesystem.uri(path)
                )
                self.options |= _WITHOUT_CHECKSUMS
                path = f"viewfs://{mount_table}/{index}"
            sample_id_by_read_path[path] = sample_id
        self.paths = [escape_glob(path) for path in sample_id_by_read_path]
        rows = [
            (filesystem.uri(path), sample_id)
            for path, sample_id in sample_id_by_read_path.items()
        ]
        self._samples = broadcast_if_small(
            create_literal_table(spark, rows, "file_path string, owner string"),
            len(rows),
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add a ``sample_id`` column by joining on ``file_path``, which must come from Spark's ``_metadata``."""
        sample_id_expr = "coalesce(owner, raise_error(concat('No sample is known for ', file_path))) AS sample_id"
        return df.join(self._samples, "file_path", "left").selectExpr(
            "* EXCEPT (owner)", sample_id_expr
        )
