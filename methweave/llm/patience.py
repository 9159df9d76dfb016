"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Sequence

Match = tuple[int, int]


def align_words(left: Sequence[str], right: Sequence[str]) -> list[Match]:
    """Return the index pairs of matching words, in ascending order on both sides.

    Words that occur exactly once on each side are anchor candidates. Their longest increasing subsequence is matched
    first, then the gaps between anchors are aligned in the same way, since more words are unique within a gap.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        # Extend existing matches over adjacent equal words, which do not need an anchor.
        for end, borders_match in (
            (0, left_range.start > 0),
            (-1, left_range.stop < len(left)),
        ):
            while (
                borders_match
                and left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range, right_range = (
                    (left_range[1:], right_range[1:])
                    if end == 0
                    else (left_range[:-1], right_range[:-1])
                )
        if (
            left_range
            and right_range
            and (
                anchors := longest_increasing_subsequence(
                    _find_anchor_candidates(left, left_range, right, right_range)
                )
            )
        ):
            matches += anchors
            lows, highs = [(left_range.start - 1, right_range.start - 1), *anchors], [
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in zip(lows, highs)
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile + 1 : pile + 2] = [pair[1]], [
            (pair, chains[pile])
        ]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchor_candidates(
    left: Sequence[str], left_range: range, right: Sequence[str], right_range: range
) -> list[Match]:
    """Return index pairs of words that occur once in each range, falling back to pairing occurrences in order."""
    right_positions = defaultdict(deque)
    for j in right_range:
        right_positions[right[j]].append(j)
    left_counts = Counter(left[i] for i in left_range)
    unique_pairs = [
        (i, right_positions[left[i]][0])
        for i in left_range
        if left_counts[left[i]] == len(right_positions[left[i]]) == 1
    ]
    return unique_pairs or [
        (i, right_positions[left[i]].popleft())
        for i in left_range
        if right_positions[left[i]]
    ]
