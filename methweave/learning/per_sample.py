"""Run per-sample Spark jobs concurrently, each reading only its own partition."""

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from methweave.sources.parquet import write_table
from methweave.workspace import new_scratch_path

_MAX_THREADS = 64


def partition_by_sample(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, partitioned by ``sample_id`` to enable partition pruning."""
    return write_table(
        df, new_scratch_path(df.sparkSession, "by-sample"), split_by="sample_id"
    )


def filter_by_sample(df: DataFrame, sample_id: str) -> DataFrame:
    return df.filter(col("sample_id") == sample_id)


def run_concurrently[Key, Value](
    spark: SparkSession,
    job: Callable[[Key], Value],
    keys: Iterable[Key],
    n_tasks: Callable[[Key], int] = lambda _: 1,
) -> dict[Key, Value]:
    """Run ``job`` for each key on enough threads to saturate the cluster, given ``n_tasks`` parallel tasks per job.

    A running fit holds its rows in executor memory, so large jobs are limited to two at a time.
    """
    futures = {}
    running = {}
    task_limit = 2 * spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        try:
            for key in keys:
                while len(running) > 1 and sum(running.values()) >= task_limit:
                    for completed in wait(running, return_when=FIRST_COMPLETED).done:
                        completed.result()
                        del running[completed]
                # Wrap per key so that each call gets its own copy of the caller's job group and scheduler pool.
                futures[key] = pool.submit(inheritable_thread_target(spark)(job), key)
                running[futures[key]] = n_tasks(key)
            return {key: future.result() for key, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
