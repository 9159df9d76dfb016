"""Synthetic text generation and reference implementations shared by several tests."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnoprstué"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
