"""Read and write Parquet tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from methweave.functions.genome import segment_index, tile_index
from methweave.sources import schemas
from methweave.sources.filesystem import FileSystem

# Site lists derived from BED files usually keep the BED column names.
_BED_COLUMN_RENAMES = {"start": "start_pos", "end": "end_pos"}

_TASKS_PER_KEY = 3

COMPRESSION = "zstd"


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of all CpG sites: ``chr``, ``start_pos`` (or ``start``) and ``end_pos`` (or ``end``)."""
    return _read_site_list(spark, path, schemas.CATALOGUE_SCHEMA)


def read_blacklist(spark: SparkSession, path: str) -> DataFrame:
    """Read the positions to exclude: ``chr`` and ``start_pos`` (or ``start``)."""
    return _read_site_list(spark, path, schemas.BLACKLIST_SCHEMA)


def shuffle_with_delta_encoding(
    df: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle_fn`` with ``end_pos``, if present, encoded as an offset from ``start_pos``.

    The offset is nearly constant, so it compresses well in the shuffle.
    """
    if not {"start_pos", "end_pos"} <= set(df.columns):
        return shuffle_fn(df)
    encoded_df = df.withColumn("end_pos", expr("end_pos - coalesce(start_pos, 0)"))
    return shuffle_fn(encoded_df).withColumn(
        "end_pos", expr("end_pos + coalesce(start_pos, 0)")
    )


def repartition_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that the output is written as a few large files.

    Each key is salted across a few tasks, and Spark splits oversized partitions further. Rows with a position are
    salted by tile, since neighbouring sites compress well together.
    """
    # Exclude doubles: a recomputed value may differ in its last bit, and partitioning must be deterministic on retry.
    deterministic_columns = [name for name, dtype in df.dtypes if "double" not in dtype]
    salt_input = (
        tile_index()
        if "start_pos" in deterministic_columns
        else ", ".join(deterministic_columns)
    )
    salted_key = f"xxhash64({', '.join(keys)}, pmod(hash({salt_input}), {_TASKS_PER_KEY})) AS lane"
    return shuffle_with_delta_encoding(
        df.selectExpr("*", salted_key),
        lambda salted_df: salted_df.hint("rebalance", "lane"),
    ).drop("lane")


def write_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back.

    Rows with a position can be partitioned by ``split_by``, which must be a non-null string column.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if split_by is None:
        df.write.parquet(path, compression=COMPRESSION)
        return reader.parquet(path)
    repartition_for_write(df, split_by, segment_index()).write.partitionBy(
        split_by
    ).parquet(path, compression=COMPRESSION)
    # Spark reads an empty-string partition value back as null.
    return reader.parquet(path).fillna("", [split_by]).select(df.columns)


def _read_site_list(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a site list and cast it to ``schema_ddl``, since other tools store positions as various integer types."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"There is no site list at {path}")
    sites_df = spark.read.parquet(path)
    sites_df = sites_df.withColumnsRenamed(
        {
            old: new
            for old, new in _BED_COLUMN_RENAMES.items()
            if new not in sites_df.columns
        }
    )
    return sites_df.select(
        [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema_ddl)
        ]
    )
