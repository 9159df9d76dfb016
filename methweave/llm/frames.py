"""DataFrame utilities: materialization, row keys, salted joins for skewed keys and running totals."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from methweave.sources.filesystem import FileSystem, escape_glob
from methweave.workspace import broadcast_if_small, new_scratch_path, get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Only the most frequent keys are salted. Any other key accounts for less than 0.01% of the rows.
_HOT_KEYS = 10_000
_ROWS_PER_SALT = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return max(
        int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files as soon as it completes, unless the session already sets this option."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def store(
    frame: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet in the shared folder and read it back, so that executor loss cannot change it."""
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    with shuffle_cleanup(spark):
        frame.write.options(**_FAST_ZSTD_OPTIONS).parquet(
            path, partitionBy=list(partition_by)
        )
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    parent = get_shared_folder(spark)
    table_ids = count()
    folder = FileSystem(spark, parent).new_folder(parent, "scratch-")
    try:
        yield lambda frame: store(frame, f"{folder.path}/{next(table_ids)}")
    finally:
        folder.remove()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise re-evaluate it for every element in an array function."""
    return transform(array(value), body)[0]


def row_key() -> Column:
    """Return a hash key that distinguishes null or duplicate ``doc_id`` rows. Rows with equal id and text share a key."""
    return xxhash64("doc_id", coalesce("text", lit("")))


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results``, keyed by ``doc_id`` and ``row_key``, back to their source documents.

    The output has each input row in the struct ``doc``, alongside the columns of ``results``.
    """
    keyed_df = docs.select(
        struct("*").alias("doc"), "doc_id", row_key().alias("row_key")
    )
    renamed_df = results.withColumnsRenamed(
        {"doc_id": "found_id", "row_key": "found_key"}
    )
    # Written so that row_key is the only join key: a later step keyed by row_key then avoids reshuffling the texts.
    join_condition = "row_key = found_key AND coalesce(doc_id = found_id, doc_id IS NULL AND found_id IS NULL)"
    return keyed_df.join(renamed_df, expr(join_condition), how).drop(
        "found_id", "found_key"
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Sequence[str],
    how: str = "inner",
    weights: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``table`` on ``key``, salting hot keys to spread their rows over many tasks.

    ``weights``, by default ``table`` itself, has one row per key, with ``n_rows`` estimating how many rows of ``df``
    have that key. ``salt_by`` names columns that vary among those rows, and ``strategy`` is a join hint.
    """
    n_salts = least(
        ceil(col("n_rows") / _ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    frequent_keys_df = (table if weights is None else weights).filter(
        col("n_rows") > _ROWS_PER_SALT
    )
    hot_keys_df = broadcast(
        frequent_keys_df.orderBy(desc("n_rows"), key)
        .limit(_HOT_KEYS)
        .select(key, n_salts.alias("ways"))
    )
    salt_range = coalesce("ways", lit(1))
    left = (
        df.join(hot_keys_df, key, "left")
        .withColumn("salt", pmod(xxhash64(*salt_by), salt_range))
        .drop("ways")
    )
    right = (
        table.join(hot_keys_df, key, "left")
        .withColumn("salt", explode(sequence(lit(0), salt_range - 1)))
        .drop("ways")
    )
    return left.join(
        right.hint(strategy) if strategy else right, [key, "salt"], how
    ).drop("salt")


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row count for each ``key`` as ``n_rows``."""
    return df.groupBy(key).agg(F.count("*").alias("n_rows"))


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``: the sum of ``weight_col`` over all preceding rows, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and summed within each partition; only the partition totals go through a single task.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = store(
        df.repartitionByRange(n_partitions, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy("range").agg(F.sum(weight_col).alias("total"))
    totals_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    offsets_df = totals_df.select(
        "range", (F.sum("total").over(totals_window) - col("total")).alias("base")
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (
        col("base") + F.sum(weight_col).over(partition_window) - col(weight_col)
    )
    return partitioned_df.join(
        broadcast_if_small(offsets_df, n_partitions), "range"
    ).select(*df.columns, running_total.alias("before"))
