"""Shared helpers for the streaming jobs.

Spark replays a micro-batch if a job stops before completing it. Every job here only upserts or overwrites rows in
persisted tables. These writes are idempotent, so a restart neither loses nor duplicates data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from methweave.sources import schemas


def read_update_feed(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of re-calls and withdrawals from the Parquet files that arrive in ``feed_dir``."""
    reader = spark.readStream.schema(schemas.UPDATES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame], None],
    job_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows to ``handle``, checkpointing under ``job_dir``.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: handle(batch_df))
        .option("checkpointLocation", f"{job_dir}/_progress")
        .trigger(**trigger)
        .start()
    )
