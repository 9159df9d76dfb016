"""A self-join on hash buckets that keeps group sizes bounded when buckets are skewed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr

from methweave.llm.frames import get_shuffle_partitions
from methweave.workspace import broadcast_if_small

# The value of ``side`` in a diagonal tile, which joins one part of a bucket with itself.
BOTH_SIDES = 0


def assign_tiles(
    entries: DataFrame,
    rows_per_part: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replicate ``entries`` so that any two with the same ``bucket`` are paired in exactly one small ``tile``.

    Each bucket is hash-partitioned by ``node`` into parts of up to about ``rows_per_part`` entries, and each pair of
    parts is a tile, so no bucket is truncated and a skewed bucket is spread over many tasks. Two entries in a tile
    form a pair if their ``side`` differs or is :data:`BOTH_SIDES`. The result is partitioned and sorted by ``tile``.
    """
    part_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / rows_per_part).alias("parts")
    )
    skewed_buckets = materialize_temp(part_counts.filter("parts > 1"))
    tiled = (
        entries.join(
            broadcast_if_small(skewed_buckets, skewed_buckets.count()), "bucket", "left"
        )
        .withColumn("part", expr("pmod(xxhash64(node), coalesce(parts, 1))"))
        .withColumn("other", expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
        .select(
            expr("xxhash64(bucket, least(part, other), greatest(part, other))").alias(
                "tile"
            ),
            expr("tinyint(sign(part - other))").alias("side"),
            *entries.drop("bucket").columns,
        )
    )
    return tiled.repartition(
        get_shuffle_partitions(entries.sparkSession), "tile"
    ).sortWithinPartitions("tile")
