"""External-memory induced suffix sorting (SA-IS) using disk-backed priority queues.

A suffix is *L-type* if it is larger than the next suffix of the text, and *S-type* otherwise. An *LMS* (leftmost
S-type) suffix, also called a valley, is an S-type suffix that follows an L-type one. Given the sorted LMS suffixes, an
ascending pass induces the order of all L-type suffixes and a descending pass that of all S-type ones. The LMS suffixes
are sorted by recursing on a text of at most half the length (Nong, Zhang and Chan, 2009). As in Bingmann, Fischer and
Osipov (2013), the passes do not store a suffix array: they stream tuples through priority queues and induce longest
common prefix (LCP) lengths along the way.

A tuple is ``(context, position, payload)``. The context packs the suffix's first symbol and at least one preceding
symbol below a sentinel bit, so that induction rarely needs random access to the text.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from methweave.llm.batches import group_start_mask
from methweave.llm.spill import BucketQueue, spill_to_memmap, sort_by_first_field

BLOCK_SIZE = 1 << 16
_CONTEXT_BITS = 62
_SHORT_SUBSTRING_LENGTH = 5
_EMPTY_TUPLES = np.empty((3, 0), np.int64)
_ASCENDING, _DESCENDING = 1, -1


def iter_sorted_suffixes(
    text: np.ndarray, depth: int, block_size: int = BLOCK_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte array in descending order, as blocks of positions and LCP lengths.

    Each LCP is relative to the previous suffix in the output and capped at ``depth``. Memory holds a fixed number of
    blocks of ``block_size`` tuples, regardless of the text length; texts are only memory-mapped from disk.
    """
    if len(text):
        level = _RecursionLevel(text, np.arange(257), block_size)
        for tuples in _induce_sort(
            level, _sort_lms_suffixes(level), _LcpTracker(text, depth)
        ):
            yield tuples[1], tuples[2]


class _RecursionLevel:
    """The text at one level of the recursion.

    ``bounds`` partitions its alphabet into buckets, one per queue priority. Each bucket covers either a single symbol
    or fewer suffixes than fit in a block.
    """

    def __init__(self, text: np.ndarray, bounds: np.ndarray, block_size: int) -> None:
        self.text = text
        self.bounds = bounds
        self.block_size = block_size
        self.bits = max(int(bounds[-1] - 1).bit_length(), 1)
        self.mask = (1 << self.bits) - 1
        if 2 * self.bits > _CONTEXT_BITS:
            raise ValueError(
                "The text has too many distinct stretches: split it into more shards"
            )

    def priorities(self, tuples: np.ndarray) -> np.ndarray:
        symbols = tuples[0] & self.mask
        return (
            symbols
            if len(self.bounds) > self.bounds[-1]
            else np.searchsorted(self.bounds, symbols, "right") - 1
        )

    def contexts(self, positions: np.ndarray) -> np.ndarray:
        packed = np.ones(len(positions), np.int64)
        for offset in reversed(range(_CONTEXT_BITS // self.bits)):
            packed <<= self.bits
            packed |= self.text.take(positions - offset, mode="clip")
        return packed

    def valleys(self) -> Iterator[np.ndarray]:
        """Yield the tuples of all LMS suffixes in text order, each with its own position as the payload."""
        last_change = np.empty(0, np.int64)
        for start in range(0, len(self.text), 2 * self.block_size):
            chunk = self.text[start : start + 2 * self.block_size + 1]
            changes = np.concatenate(
                [last_change, start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])]
            )
            is_decrease = self.text.take(changes) < self.text.take(changes - 1)
            positions = changes.take(
                np.flatnonzero(is_decrease[:-1] & ~is_decrease[1:])
            )
            last_change = changes[-1:]
            yield np.stack([self.contexts(positions), positions, positions])

    def induces(
        self, tuples: np.ndarray, is_seed: np.ndarray | bool, direction: int
    ) -> np.ndarray:
        """Return a mask of the tuples that induce the suffix one position earlier in this pass."""
        symbols = tuples[0] & self.mask
        prev_symbols = tuples[0] >> self.bits & self.mask
        # An equal symbol implies the same suffix type. Seeds have the opposite type, so they need a strict inequality.
        return (
            (
                prev_symbols - symbols
                if direction == _ASCENDING
                else symbols - prev_symbols
            )
            >= is_seed
        ) & (tuples[1] > 0)

    def predecessors(self, tuples: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the tuples of the suffixes one position before those in ``rows``."""
        contexts, positions, _ = prev_tuples = tuples.take(rows, axis=1)
        contexts >>= self.bits
        positions -= 1
        if len(exhausted := np.flatnonzero(contexts < 1 << 2 * self.bits)):
            contexts[exhausted] = self.contexts(positions[exhausted])
        return prev_tuples

    def slope_lengths(
        self, positions: np.ndarray, low: int, high: int, direction: int
    ) -> np.ndarray:
        """Count the consecutive suffixes that each position induces while the symbols stay within ``low:high``."""
        lengths = np.zeros(len(positions), np.int64)
        rows = np.arange(len(positions))
        width = 1
        while len(rows):
            indices = positions[rows] - lengths[rows] - np.arange(width + 1)[:, None]
            symbols = self.text.take(indices, mode="clip").astype(np.int64)
            in_range = (symbols[1:] >= low) & (symbols[1:] < high) & (indices[1:] >= 0)
            in_run = np.logical_and.accumulate(
                in_range & (direction * np.diff(symbols, axis=0) >= 0)
            )
            lengths[rows] += in_run.sum(axis=0)
            rows, width = rows[in_run[-1]], 2 * width
        return lengths


class _LcpTracker:
    """Maintains each tuple's payload as its LCP length with the previously visited suffix of a byte text."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._text, self._depth = text, depth
        self._heads = sliding_window_view(
            spill_to_memmap([text, np.zeros(depth + 1)], np.uint8), depth + 1
        )
        self.restart(_ASCENDING)

    def restart(self, direction: int) -> None:
        self._way, self._visited = direction, len(self._text)
        # Per symbol, the minimum LCP seen since a suffix was last induced into its bucket; -1 before the first.
        self._shortest = np.full(256, -1)
        if direction == _ASCENDING:
            self._shortest[self._text[-1]] = 0

    def visit(
        self,
        tuples: np.ndarray,
        is_seed: bool,
        inducers: np.ndarray,
        induced: np.ndarray,
    ) -> None:
        """Set each induced suffix's LCP to one plus the minimum LCP between its inducer and the bucket's previous one."""
        if is_seed and self._way == _ASCENDING:
            tuples[2] = self._compare(tuples[1])
        elif is_seed:
            tuples[2] = np.concatenate([self._compare(tuples[1, :1]), tuples[2, :-1]])
        self._visited = tuples[1, -1]

        lengths = np.append(tuples[2], [self._depth] * 2).astype(
            np.min_scalar_type(self._depth)
        )
        order = np.argsort(symbols := induced[0].astype(np.uint8), kind="stable")
        is_first = group_start_mask(symbols := symbols[order])
        is_last = np.roll(is_first, -1)
        # For each symbol, split the whole block after each of its inducers to compute the range minima.
        slots = np.arange(len(order)) + 2 * np.cumsum(is_first) - 1
        split_points = np.zeros(len(order) + 2 * is_first.sum(), np.int64)
        split_points[slots], split_points[slots[is_last] + 1] = (
            inducers[order] + 1,
            len(lengths) - 1,
        )
        minima = np.minimum.reduceat(lengths, split_points).astype(np.int64)
        inducer_lcps = minima[slots - 1]
        inducer_lcps[is_first] = np.minimum(
            inducer_lcps[is_first], self._shortest[symbols[is_first]]
        )
        induced[2, order] = np.minimum(inducer_lcps + 1, self._depth)
        self._shortest = np.minimum(self._shortest, lengths.min())
        self._shortest[symbols[is_last]] = minima[slots[is_last]]

    def _compare(self, positions: np.ndarray) -> np.ndarray:
        positions = np.append(self._visited, positions)
        prefixes = self._heads[positions]
        differs = prefixes[1:] != prefixes[:-1]
        differs[:, -1] = True
        return np.minimum(
            differs.argmax(axis=1),
            len(self._text) - np.maximum(positions[1:], positions[:-1]),
        )


def _induce_sort(
    level: _RecursionLevel,
    lms_blocks: Iterable[np.ndarray],
    lcp_tracker: _LcpTracker | None = None,
    only_valleys: bool = False,
) -> Iterator[np.ndarray]:
    """Yield all suffixes, or only the LMS suffixes, in the descending order induced by ``lms_blocks``."""
    with BucketQueue(level.block_size) as l_type_queue:
        with BucketQueue(level.block_size) as seeds:
            for tuples in lms_blocks:
                seeds.push(level.priorities(tuples), tuples)
            for priority, tuples, is_seed, is_inducer in _induction_pass(
                level, seeds, _ASCENDING, lcp_tracker
            ):
                if is_seed is not True:
                    l_type_queue.append(
                        priority,
                        _drop_tuples(
                            tuples, is_seed | is_inducer if only_valleys else is_seed
                        ),
                    )
        for _, tuples, is_seed, is_inducer in _induction_pass(
            level, l_type_queue, _DESCENDING, lcp_tracker
        ):
            if not only_valleys:
                yield tuples
            elif is_seed is not True:
                yield _drop_tuples(tuples, is_seed | is_inducer | (tuples[1] == 0))


def _drop_tuples(tuples: np.ndarray, drop_mask: np.ndarray | bool) -> np.ndarray:
    return (
        tuples
        if drop_mask is False
        else tuples.take(np.flatnonzero(~drop_mask), axis=1)
    )


def _induction_pass(
    level: _RecursionLevel,
    seeds: BucketQueue,
    direction: int,
    lcp_tracker: _LcpTracker | None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray | bool, np.ndarray]]:
    """Yield ``(priority, tuples, is_seed, is_inducer)`` for the seeds and all suffixes they induce, in order."""
    with BucketQueue(level.block_size) as queue:
        if direction == _ASCENDING:
            # The end of the text is a sentinel smaller than any symbol, and induces the last suffix.
            end = np.array([len(level.text)])
            last_suffix = np.stack(
                [level.contexts(end - 1), end - 1, 0 * end if lcp_tracker else end]
            )
            queue.push(level.priorities(last_suffix), last_suffix)
        if lcp_tracker:
            lcp_tracker.restart(direction)
        for priority in range(len(level.bounds) - 1)[::direction]:
            queued_blocks, seed_blocks = queue.drain(priority), seeds.drain(
                priority, newest_first=direction == _DESCENDING
            )
            if (
                is_multi_symbol := level.bounds[priority + 1] - level.bounds[priority]
                > 1
            ):
                blocks = [
                    _sort_bucket_in_memory(
                        level,
                        priority,
                        next(queued_blocks, _EMPTY_TUPLES),
                        next(seed_blocks, _EMPTY_TUPLES),
                        direction,
                    )
                ]
            else:
                blocks = chain(
                    ((tuples, False) for tuples in queued_blocks),
                    ((tuples, True) for tuples in seed_blocks),
                )
            for tuples, is_seed in blocks:
                is_inducer = level.induces(tuples, is_seed, direction)
                induced = level.predecessors(
                    tuples, inducers := np.flatnonzero(is_inducer)
                )
                if lcp_tracker:
                    lcp_tracker.visit(tuples, is_seed, inducers, induced)
                queue.push(
                    level.priorities(induced),
                    induced,
                    skip=priority if is_multi_symbol else None,
                )
                yield priority, tuples, is_seed, is_inducer


def _sort_bucket_in_memory(
    level: _RecursionLevel,
    priority: int,
    queued: np.ndarray,
    seeds: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a multi-symbol bucket in memory, including the suffixes induced within it. Return the tuples and a seed mask.

    For each symbol, tuples queued from other buckets come first, then tuples induced within this bucket, then seeds.
    """
    low, high = level.bounds[priority : priority + 2]
    tuples = np.hstack([queued, seeds])
    n_input = tuples.shape[1]
    prev_symbols = tuples[0] >> level.bits & level.mask
    roots = np.flatnonzero((prev_symbols >= low) & (prev_symbols < high))
    roots = roots[
        level.induces(tuples.take(roots, axis=1), roots >= queued.shape[1], direction)
    ]
    lengths = 1 + level.slope_lengths(tuples[1, roots] - 1, low, high, direction)
    root = np.repeat(roots, lengths)
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    positions = tuples[1, root] - 1 - steps
    inducer = np.where(steps > 0, n_input + np.arange(len(steps)) - 1, root)
    tuples = np.hstack(
        [tuples, [level.contexts(positions), positions, tuples[2, root]]]
    )
    source_order = np.repeat([0, 2, 1], [queued.shape[1], seeds.shape[1], len(inducer)])
    symbols = (
        (tuples[0] & level.mask) - low
        if direction == _ASCENDING
        else high - 1 - (tuples[0] & level.mask)
    )

    # Tuples induced here are ranked by their inducers. Follow these chains by pointer doubling until ranks are unique.
    keys = (3 * symbols[inducer] + source_order[inducer]) * n_input + np.where(
        inducer < n_input, inducer, 0
    )
    ancestors = np.where(inducer < n_input, np.arange(len(inducer)), inducer - n_input)
    unique_keys, ranks = np.unique(keys, return_inverse=True)
    while len(unique_keys) < len(ranks):
        unique_keys, ranks = np.unique(
            ranks * len(ranks) + ranks[ancestors], return_inverse=True
        )
        ancestors = ancestors[ancestors]

    order = np.concatenate(
        [
            np.arange(queued.shape[1]),
            n_input + np.argsort(ranks),
            np.arange(queued.shape[1], n_input),
        ]
    )
    order = order[
        np.argsort(symbols[order].astype(np.min_scalar_type(high - low)), kind="stable")
    ]
    return tuples.take(order, axis=1), source_order[order] == 2


def _sort_lms_suffixes(level: _RecursionLevel) -> Iterator[np.ndarray]:
    """Return blocks of LMS suffix tuples in ascending suffix order."""
    reduced = _build_reduced_level(level)
    n_lms = len(reduced.text)
    ranks = (
        reduced.text if reduced.bounds[-1] == n_lms else _compute_suffix_ranks(reduced)
    )

    def iter_ranked_blocks() -> Iterator[np.ndarray]:
        start = 0
        for tuples in level.valleys():
            yield np.vstack([ranks[start : start + tuples.shape[1]], tuples])
            start += tuples.shape[1]

    return (
        block[1:]
        for block in sort_by_first_field(iter_ranked_blocks(), n_lms, level.block_size)
    )


def _compute_suffix_ranks(level: _RecursionLevel) -> np.ndarray:
    """Return the inverse suffix array: for each position, the number of smaller suffixes."""

    def iter_ranked_blocks() -> Iterator[np.ndarray]:
        remaining = len(level.text)
        for tuples in _induce_sort(level, _sort_lms_suffixes(level)):
            yield np.stack([tuples[1], remaining - 1 - np.arange(tuples.shape[1])])
            remaining -= tuples.shape[1]

    blocks = sort_by_first_field(
        iter_ranked_blocks(), len(level.text), level.block_size
    )
    return spill_to_memmap((block[1] for block in blocks), level.text.dtype)


def _build_reduced_level(level: _RecursionLevel) -> _RecursionLevel:
    """Build the next recursion level by replacing each LMS substring with its lexicographic name (rank)."""
    n_names, splitters = 0, []

    def iter_named_blocks() -> Iterator[np.ndarray]:
        # Unsorted LMS seeds suffice to sort the LMS substrings. Each tuple's payload is its substring's end position.
        nonlocal n_names
        previous, n_seen = np.full((2, 1), len(level.text)), 0
        for tuples in _induce_sort(level, level.valleys(), only_valleys=True):
            spans = np.hstack([previous, tuples[1:]])
            is_new = _differs_from_previous(level.text, *spans)
            names = n_names + np.cumsum(is_new)
            splitters.extend(
                names[-n_seen % level.block_size :: level.block_size].tolist()
            )
            previous, n_seen, n_names = (
                spans[:, -1:],
                n_seen + len(names),
                n_names + int(is_new.sum()),
            )
            yield np.stack([spans[0, 1:], names])

    # Names are assigned in descending substring order, then reversed once the total count is known.
    blocks = sort_by_first_field(iter_named_blocks(), len(level.text), level.block_size)
    text = spill_to_memmap(
        (n_names - block[1] for block in blocks), np.min_scalar_type(-len(level.text))
    )
    split_points = n_names - np.array(splitters, np.int64)
    return _RecursionLevel(
        text,
        np.unique(np.concatenate([[0, n_names], split_points, split_points + 1])),
        level.block_size,
    )


def _differs_from_previous(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each substring after the first differs from the previous one.

    ``ends`` are inclusive, and the end of the text counts as a unique sentinel.
    """
    lengths = np.where(ends < len(text), ends - starts, -1 - np.arange(len(ends)))
    differs = lengths[1:] != lengths[:-1]
    # Most substrings are short, so compare the first few symbols of all rows before filtering.
    for offset in range(_SHORT_SUBSTRING_LENGTH):
        symbols = text.take(np.minimum(starts + offset, ends), mode="clip")
        differs |= symbols[1:] != symbols[:-1]
    rows = np.flatnonzero(~differs & (lengths[1:] >= _SHORT_SUBSTRING_LENGTH))
    offset = _SHORT_SUBSTRING_LENGTH
    while len(rows):
        stop = offset + min(offset, len(differs) // len(rows))
        offsets = np.minimum(np.arange(offset, stop)[:, None], lengths[rows])
        differs[rows] = (
            text.take(starts[rows] + offsets) != text.take(starts[rows + 1] + offsets)
        ).any(axis=0)
        rows = rows[~differs[rows] & (lengths[rows] >= stop)]
        offset = stop
    return differs
