"""A blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key lie in one cache line."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    col,
    expr,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

# A block is eight 64-bit words. One hash of the key selects the block, and a second selects one bit in each word.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


def build_bloom_filter(
    keys: DataFrame, bits_per_key: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter over the ``key`` column of a materialized table, as an array with one block per row.

    ``max_bytes`` caps the size that is collected and broadcast. Beyond it, more keys only raise the false positive rate.
    """
    n_blocks = max(min(keys.count() * bits_per_key // 8, max_bytes) // _BLOCK_BYTES, 1)
    word_aggs = [
        bit_or(expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))")).alias(
            f"word{word}"
        )
        for word in range(_WORDS_PER_BLOCK)
    ]
    block_table = (
        keys.select(inline(array(_hash_key(col("key"), n_blocks))))
        .groupBy("block")
        .agg(*word_aggs)
        .toArrow()
    )
    blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.int64)
    blocks[block_table["block"].to_numpy()] = np.column_stack(
        [word.to_numpy() for word in block_table.columns[1:]]
    )
    return blocks


def make_bloom_probe(
    keys: DataFrame, bits_per_key: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Return a function that tests each string in an array column for membership in ``keys``, with no false negatives."""
    blocks = build_bloom_filter(keys, bits_per_key, max_bytes)
    broadcast_blocks = keys.sparkSession.sparkContext.broadcast(blocks)
    n_blocks = len(blocks)
    probe_udf = arrow_udf(
        lambda key_hashes: _probe_blocks(key_hashes, broadcast_blocks.value),
        "array<boolean>",
    )
    return lambda strings: probe_udf(
        transform(strings, lambda key: _hash_key(key, n_blocks))
    )


def _hash_key(key: Column, n_blocks: int) -> Column:
    return struct(
        pmod(xxhash64(key), lit(n_blocks)).alias("block"),
        xxhash64(lit(1), key).alias("bits"),
    )


def _probe_blocks(key_hashes: pa.ListArray, blocks: np.ndarray) -> pa.Array:
    block_ids, bits = (field.to_numpy() for field in key_hashes.flatten().flatten())
    is_set = (
        blocks[block_ids] >> (bits[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK) & 63) & 1
    )
    offsets = key_hashes.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], is_set.all(axis=1))
