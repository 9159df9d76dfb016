"""Helpers for fault-tolerant checkpointing of intermediate results and size-checked broadcasts."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from methweave.sources.filesystem import LOCAL_SCHEME, FileSystem

# Maximum row count for broadcasting a narrow lookup table. Larger tables use a shuffle join.
BROADCAST_ROWS = 500_000


def on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is a ``file:`` path on a cluster and executor writes to it are not visible to the driver.

    A missing directory is not created, since writers reject existing paths. Its nearest existing ancestor is probed instead.
    """
    filesystem = FileSystem(spark, folder)
    if on_one_machine(spark) or not filesystem.qualified(folder).startswith(
        LOCAL_SCHEME
    ):
        return
    n_tasks = spark.sparkContext.defaultParallelism
    with filesystem.staging_folder(filesystem.nearest_existing(folder)) as probe_dir:
        spark.range(n_tasks, numPartitions=n_tasks).write.parquet(probe_dir)
        if len(filesystem.glob(probe_dir, "part-*")) < n_tasks:
            raise RuntimeError(
                f"{folder} is not shared by all executors: use a common mount or a distributed store"
            )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which is accessible to all executors.

    The setting is optional only in local mode, where it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or current_dir.rpartition("/")[0] != FileSystem(
            spark, configured_dir
        ).qualified(configured_dir):
            require_shared_storage(spark, configured_dir)
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not on_one_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="methweave-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that subsequent actions read identical rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, a known upper bound on the row count, is within the broadcast threshold."""
    return broadcast(df) if max_rows <= BROADCAST_ROWS else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table, count its rows, and add a broadcast hint if it is small enough."""
    materialized_df = materialize(df)
    return broadcast_if_small(materialized_df, materialized_df.count())


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it needs no Python worker."""
    schema = ddl_to_arrow_schema(columns)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
