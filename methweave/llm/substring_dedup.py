"""Exact substring deduplication (Lee et al., 2022), with one external suffix sort per shard.

A *window* is any ``min_bytes`` consecutive bytes of a document, and its *anchor* (minimizer) is the smallest hash of
the shorter substrings inside it. Equal windows have equal anchors, so sharding by anchor co-locates them:

1. Consecutive windows with the same anchor form a segment. A segment whose anchor occurs once cannot contain a repeat.
2. All other segments are routed by their anchor's ``home``, one of the text blocks in which the anchor occurs. The
   segments of a duplicated passage share that block, so they are shuffled as one contiguous run of text.
3. Each shard deduplicates identical runs and suffix-sorts the rest to find every window with an earlier occurrence.
4. A skewed anchor is salted across several shards. The text that remains there is searched again with longer anchors.

Hashes are only used for partitioning. Bytes are removed only after an exact comparison.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from methweave.llm.batches import get_bytes_and_offsets, group_start_mask
from methweave.llm.frames import (
    join_documents,
    let,
    row_key,
    scratch_tables,
    get_shuffle_partitions,
    salted_join,
    store,
)
from methweave.llm.induced_sort import BLOCK_SIZE, iter_sorted_suffixes
from methweave.llm.spill import BucketQueue, spill_to_memmap

_SEGMENTS_SCHEMA = "piece long, start long, windows int, anchor long, recurs boolean"
_REPEATS_SCHEMA = "doc_id long, row_key long, start long, end long, bytes binary"

# A run never extends beyond the block in which its segments start.
_BLOCK_BYTES = 4096
_HASH_BATCH_SIZE = 1 << 16
_RUN_BATCH_SIZE = 512
# A shard caches this many bytes of runs to detect exact duplicates. The suffix sort finds duplicates of uncached runs.
_MAX_CACHED_BYTES = 1 << 24
_SEPARATOR = b"\xff"
# The state of each byte position in a shard's text.
_NO_WINDOW, _FIRST, _REPEAT = 0, 1, 2
# The queue buckets in which a shard stores its run metadata.
_COPIES, _SPOOLED, _MARKED = 0, 1, 2


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    crowd: int = 256,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one. Matches may overlap
    but never cross documents. Returns, per input row, ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte
    ranges, ends exclusive) and ``kept`` (the remaining bytes; a span boundary may fall inside a UTF-8 character).

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Null ids sort last, and different
    texts with the same id are ordered by their hash. Rows with the same id and text count as one document and get the
    same result. Empty input gives empty output. ``crowd`` (the target number of segments per anchor per shard) and
    ``block_size`` (which controls a shard's memory use) do not affect the result.
    """
    if min_bytes < 1 or crowd < 4:
        raise ValueError("min_bytes must be positive, and crowd at least 4")
    spark = docs.sparkSession
    pieces = docs.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        lit(0).cast("long").alias("start"),
        col("text").cast("binary").alias("bytes"),
    )
    with scratch_tables(spark) as materialize_temp:
        repeats = []
        for iteration in count():
            anchor_bytes = min(
                max(min_bytes * (32 + 52 * iteration) // 100, 1), min_bytes
            )
            runs = _extract_runs(
                pieces,
                materialize_temp(
                    _route_to_shards(
                        pieces,
                        min_bytes,
                        anchor_bytes,
                        iteration,
                        crowd,
                        materialize_temp,
                    )
                ),
                min_bytes,
            )
            shards = runs.repartition(get_shuffle_partitions(spark), "route")
            sorted_shards = shards.sortWithinPartitions(
                asc_nulls_last("doc_id"), "row_key", "start"
            ).drop("route")
            results = materialize_temp(
                sorted_shards.mapInArrow(
                    partial(_search_shard, window=min_bytes, block_size=block_size),
                    _REPEATS_SCHEMA,
                )
            )
            repeats.append(results.filter("bytes IS NULL"))
            pieces = results.filter("bytes IS NOT NULL")
            if pieces.isEmpty():
                break
        spans = store(_merge_spans(reduce(DataFrame.union, repeats)))

    joined = join_documents(docs.select("doc_id", "text"), spans, "left").select(
        "doc_id",
        coalesce("doc.text", lit("")).cast("binary").alias("bytes"),
        coalesce("spans", array()).alias("spans"),
    )
    deduplicated_text = let(struct("bytes", "spans"), _text_outside_spans)
    return joined.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        deduplicated_text.alias("kept"),
    )


def _route_to_shards(
    pieces: DataFrame,
    window: int,
    anchor_bytes: int,
    seed: int,
    crowd: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each text piece's runs of candidate duplicate windows, with the partition key (``route``) of each run."""
    split_segments = partial(
        _split_into_segments, window=window, anchor_bytes=anchor_bytes, seed=seed
    )
    with scratch_tables(pieces.sparkSession) as materialize_intermediate:
        keyed = pieces.select(xxhash64("row_key", "start").alias("piece"), "bytes")
        segments = materialize_intermediate(
            keyed.mapInArrow(split_segments, _SEGMENTS_SCHEMA)
        )
        block_hash = expr(f"xxhash64(piece, start div {_BLOCK_BYTES})")
        anchors = segments.groupBy("anchor").agg(
            F.count("*").alias("n_rows"),
            F.min(block_hash).alias("home"),
            bool_or("recurs").alias("recurs"),
        )
        repeated_anchors = materialize_intermediate(
            anchors.filter("n_rows > 1 OR recurs").drop("recurs")
        )
        # Round up to a power of two so that adjacent anchors with similar counts are salted the same way.
        n_salts = F.pow(2, ceil(log2(ceil(col("n_rows") / crowd)))).cast("long")
        routed = materialize_temp(
            salted_join(
                segments.drop("recurs"), repeated_anchors, "anchor", ["piece", "start"]
            ).select(
                "piece",
                "start",
                "windows",
                xxhash64("home", n_salts, pmod(block_hash, n_salts)).alias("route"),
                (n_salts > 1).alias("split"),
            )
        )

    segments = routed.distinct().selectExpr(
        "*", "start + windows AS end", f"start div {_BLOCK_BYTES} AS block"
    )
    runs = _merge_overlapping_ranges(
        segments.repartition("piece"), "piece", "block", "route", "split"
    )
    return runs.groupBy("piece").agg(
        collect_list(struct("start", "end", "route", "split")).alias("runs")
    )


def _merge_overlapping_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ranges (``start`` to ``end``) within each group of ``keys``."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = ranges.withColumn(
        "opens", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    grouped = with_group_starts.withColumn(
        "start",
        F.max("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return grouped.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def _merge_spans(repeats: DataFrame) -> DataFrame:
    spans = _merge_overlapping_ranges(repeats, "doc_id", "row_key")
    return spans.groupBy("doc_id", "row_key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _extract_runs(pieces: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct run, with its bytes followed by a separator."""

    def with_bytes(data: Column, run: Column) -> Column:
        run_bytes = data.substr(
            (run["start"] + 1).cast("int"),
            (run["end"] - run["start"] + window - 1).cast("int"),
        )
        return run.withField("bytes", concat(run_bytes, lit(_SEPARATOR)))

    routed = pieces.withColumn("piece", xxhash64("row_key", "start")).join(
        routes, "piece"
    )
    runs = explode(
        let(
            col("bytes"),
            lambda data: transform("runs", lambda run: with_bytes(data, run)),
        )
    )
    exploded = routed.select("doc_id", "row_key", "start", runs.alias("run"))
    return exploded.selectExpr(
        "doc_id",
        "row_key",
        "start + run.start AS start",
        "run.route",
        "run.split",
        "run.bytes",
    ).distinct()


def _text_outside_spans(doc: Column) -> Column:
    starts = array_prepend(doc["spans"]["end"], lit(0).cast("long"))
    ends = array_append(doc["spans"]["start"], length(doc["bytes"]).cast("long"))

    def slice_text(start: Column, end: Column) -> Column:
        return (
            doc["bytes"]
            .substr((start + 1).cast("int"), (end - start).cast("int"))
            .cast("string")
        )

    return array_join(zip_with(starts, ends, slice_text), "").cast("binary")


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values to one value, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. ``recurs`` flags a segment that contains its anchor more than once."""
    byte_hashes = np.random.default_rng(seed).integers(0, 2**64, 256, np.uint64)
    for batch in batches:
        (data, text_offsets), piece_ids = (
            get_bytes_and_offsets(batch["bytes"]),
            batch["piece"].to_numpy(),
        )
        boundaries = np.unique(
            np.concatenate([text_offsets, text_offsets[1:] - window + 1])
        )
        for low in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
            hashes = _sliding_window_reduce(
                byte_hashes.take(data[low : low + _HASH_BATCH_SIZE + window - 1]),
                anchor_bytes,
                _combine_hashes,
            )
            anchors = _sliding_window_reduce(
                hashes, window - anchor_bytes + 1, np.minimum
            )
            high = low + len(anchors)

            # A new occurrence starts where the anchor changes or has just left the window, and at text boundaries.
            is_start = group_start_mask(anchors)
            is_start[1:] |= (hashes[: len(anchors)] == anchors)[:-1]
            is_start[
                boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
            ] = True
            starts = low + np.flatnonzero(is_start)
            rows = np.searchsorted(text_offsets, starts, "right") - 1
            anchors, offsets, is_full_window = (
                anchors[starts - low],
                starts - text_offsets[rows],
                starts + window <= text_offsets[rows + 1],
            )

            first_indices = np.flatnonzero(
                group_start_mask(anchors, rows, is_full_window, offsets // _BLOCK_BYTES)
            )
            columns = {
                "piece": piece_ids[rows[first_indices]],
                "start": offsets[first_indices],
                "windows": np.diff(starts[first_indices], append=high).astype(np.int32),
                "anchor": anchors[first_indices].view(np.int64),
                "recurs": np.diff(first_indices, append=len(starts)) > 1,
            }
            yield pa.record_batch(
                {
                    name: column[is_full_window[first_indices]]
                    for name, column in columns.items()
                }
            )


def _search_shard(
    batches: Iterable[pa.RecordBatch], window: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Find the windows in a shard that have an earlier occurrence. Runs must arrive in corpus order.

    Yields the byte ranges of those windows. Ranges of salted (``split``) runs that may still have a duplicate in
    another shard are also yielded, with their bytes.
    """
    with BucketQueue(_RUN_BATCH_SIZE) as metadata_queue:

        def iter_deduplicated_text() -> Iterator[np.ndarray]:
            seen, cache_bytes_left = set(), _MAX_CACHED_BYTES
            for batch in batches:
                for offset in range(0, len(batch), _RUN_BATCH_SIZE):
                    chunk = batch[offset : offset + _RUN_BATCH_SIZE]
                    is_duplicate = np.zeros(len(chunk), bool)
                    for row, content in enumerate(chunk["bytes"].to_pylist()):
                        is_duplicate[row] = content in seen
                        if cache_bytes_left > 0 and not is_duplicate[row]:
                            seen.add(content)
                            cache_bytes_left -= len(content)
                    runs = _extract_run_metadata(chunk)
                    metadata_queue.append(_COPIES, runs[:, is_duplicate])
                    metadata_queue.append(_SPOOLED, runs[:, ~is_duplicate])
                    yield get_bytes_and_offsets(chunk["bytes"].filter(~is_duplicate))[0]

        def iter_initial_states() -> Iterator[np.ndarray]:
            for runs in metadata_queue.drain(_SPOOLED):
                metadata_queue.append(_MARKED, runs)
                yield _init_window_states(_FIRST, runs, window)

        text = spill_to_memmap(iter_deduplicated_text(), np.uint8)
        states = spill_to_memmap(iter_initial_states(), np.uint8)
        _mark_repeats(iter_sorted_suffixes(text, window, block_size), states, window)

        low = 0
        for runs in metadata_queue.drain(_MARKED):
            high = low + runs[0].sum()
            yield _build_repeats_batch(runs, text[low:high], states[low:high], window)
            low = high
        for runs in metadata_queue.drain(_COPIES):
            yield _build_repeats_batch(
                runs, text[:0], _init_window_states(_REPEAT, runs, window), window
            )


def _extract_run_metadata(runs: pa.RecordBatch) -> np.ndarray:
    """Return each run as a tuple of size, document id, null-id flag, row key, start offset and split flag."""
    doc_ids = runs["doc_id"]
    fields = [
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        runs["row_key"],
        runs["start"],
        runs["split"],
    ]
    return np.stack(
        [
            np.diff(get_bytes_and_offsets(runs["bytes"])[1]),
            *(field.cast(pa.int64()).to_numpy() for field in fields),
        ]
    )


def _init_window_states(state: int, runs: np.ndarray, window: int) -> np.ndarray:
    """Return a state per byte of ``runs``: ``state`` where a full window starts, ``_NO_WINDOW`` elsewhere."""
    lengths = np.column_stack([runs[0] - window, np.full(runs.shape[1], window)])
    return np.repeat(
        np.tile(np.uint8([state, _NO_WINDOW]), runs.shape[1]), lengths.ravel()
    )


def _mark_repeats(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]], states: np.ndarray, window: int
) -> None:
    """In each group of adjacent suffixes that share a full window, mark all but the earliest window as repeats."""
    earliest = sentinel = len(states)
    for positions, lcp in suffixes:
        # Prepend the earliest window of the previous block's last group, which may continue in this block.
        positions = np.append(
            earliest, np.where(states[positions] == _NO_WINDOW, sentinel, positions)
        )
        group_starts = np.flatnonzero(np.append(True, lcp < window))
        first_positions = np.repeat(
            np.minimum.reduceat(positions, group_starts),
            np.diff(group_starts, append=len(positions)),
        )
        states[positions[(positions > first_positions) & (positions < sentinel)]] = (
            _REPEAT
        )
        earliest = first_positions[-1]


def _build_repeats_batch(
    runs: np.ndarray, text: np.ndarray, states: np.ndarray, window: int
) -> pa.RecordBatch:
    sizes, doc_ids, is_null_id, row_keys, doc_offsets, is_split = runs
    run_offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(group_start_mask(states))
    ends, rows = (
        np.append(starts[1:], len(states)) + window - 1,
        np.searchsorted(run_offsets, starts, "right") - 1,
    )
    is_unresolved = (states[starts] == _FIRST) & (is_split[rows] == 1)
    mask = is_unresolved | (states[starts] == _REPEAT)
    starts, ends, rows, is_unresolved = (
        starts[mask],
        ends[mask],
        rows[mask],
        is_unresolved[mask],
    )
    contents = [
        text[start:end].tobytes() if unresolved else None
        for start, end, unresolved in zip(starts, ends, is_unresolved)
    ]
    shift = doc_offsets[rows] - run_offsets[rows]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids[rows], mask=is_null_id[rows] == 1),
            "row_key": row_keys[rows],
            "start": starts + shift,
            "end": ends + shift,
            "bytes": pa.array(contents, pa.binary()),
        }
    )
