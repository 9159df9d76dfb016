"""Spark session configuration tuned for methylation data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that only take effect when a session is created.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Jobs repeat the same few stages for every batch and pass; cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training creates thousands of tiny broadcasts, and each one allocates a full block.
    "spark.broadcast.blockSize": "256k",
    # Without this, a long-running stream would retain the checkpointed intermediate results of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

RUNTIME_DEFAULTS = {
    # A call compresses to a few bytes, so Spark's default partition sizes would leave most cores idle on a small
    # study and make tasks spill on a large one.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "24m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Most aggregations here have about as many keys as rows, so the two-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Lets different queries reuse the compiled code of identical stages.
    "spark.sql.codegen.useIdInClassName": "false",
    # Use a shuffled hash join when the catalogue is too large to broadcast but its partitions are small. This avoids
    # sorting the sites.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Late updates are never dropped, so streaming state grows without bound and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target about a million calls per shuffle partition, and cap the partition count to limit scheduling overhead.
_CALL_BYTES_PER_PARTITION = 8 * 2**20
_MAX_PARTITIONS = 200_000

# Streaming state partitions are never coalesced, and each task reports a metric for every partition, so the data sent
# to the driver per batch grows quadratically with the partition count.
_MAX_STATE_PARTITIONS = 512

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def start_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with this module's settings, overridden by ``options``."""
    builder = SparkSession.builder.appName("methweave").config(
        map={**STARTUP_OPTIONS, **(options or {})}
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_DEFAULTS` and a core-based shuffle partition count, without overriding existing settings.

    On a cluster, only shuffles that adaptive query execution (AQE) can coalesce start with thousands of partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    partition_conf = {_SHUFFLE_PARTITIONS_KEY: cores}
    if (
        not spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        partition_conf = {
            _SHUFFLE_PARTITIONS_KEY: min(4 * cores, _MAX_STATE_PARTITIONS),
            _INITIAL_PARTITIONS_KEY: max(2000, 8 * cores),
        }
    for key, value in {**RUNTIME_DEFAULTS, **partition_conf}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))
    return spark


def make_room(spark: SparkSession, parquet_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit ``parquet_bytes`` of calls. AQE coalesces small partitions."""
    cores = spark.sparkContext.defaultParallelism
    required_partitions = min(
        parquet_bytes // (_CALL_BYTES_PER_PARTITION * cores) * cores, _MAX_PARTITIONS
    )
    if required_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)
