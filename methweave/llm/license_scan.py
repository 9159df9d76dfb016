"""Detect license texts and notices in documents using patience alignment against templates."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from methweave.llm.license_templates import SYNONYMS, TEMPLATES, LicenseTemplate
from methweave.llm.patience import Match, align_words
from methweave.workspace import ddl_to_arrow_schema

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCH_SCHEMA = "license string, category string, coverage double, start long, end long"
# Penalty per unmatched word between aligned words. Each aligned word scores 1.
_GAP_PENALTY = 0.5


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and the license ``matches`` for each input row, best match first.

    Each match has the template's ``license`` and ``category``, ``start`` and exclusive ``end`` offsets in code points,
    and ``coverage``: the fraction of template words found in order and close together. Case, punctuation and line
    breaks are ignored. When matches overlap, the highest-scoring one is kept, with ties broken by template order.

    Null or empty texts have no matches, and long texts are not truncated. Rows are processed independently regardless
    of their ids. Empty input produces empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie in (0, 1]")
    patterns = [_CompiledTemplate(template, min_coverage) for template in templates]
    scan = partial(
        _scan_batches,
        patterns=patterns,
        match_type=pa.list_(pa.struct(ddl_to_arrow_schema(_MATCH_SCHEMA))),
    )
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts_df.mapInArrow(
        scan, f"doc_id long, matches array<struct<{_MATCH_SCHEMA}>>"
    )


def _words(text: str) -> list[str]:
    return [
        SYNONYMS.get(word, word) for word in map(str.lower, _WORD_PATTERN.findall(text))
    ]


class _AlignedSpan(NamedTuple):
    """A text span aligned to a template, from word index ``first`` to ``last`` inclusive, ranked by ``merit``."""

    merit: float
    coverage: float
    first: int
    last: int
    template: LicenseTemplate


class _CompiledTemplate:
    """A template preprocessed for search.

    Every match contains at least one of the keywords in ``cues``, so alignment only runs on windows around them.
    """

    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        self.template = template
        self.words = _words(template.text)
        self.required = set(_words(template.required))
        if not self.words or not self.required <= set(self.words):
            raise ValueError(
                f"The template of {template.license} is empty or lacks a required word"
            )
        self.needed = math.ceil(len(self.words) * min_coverage - 1e-9)
        self.counts = Counter(self.words)
        # Take one more word than a match is allowed to miss, preferring long words because they are the rarest.
        longest_words = sorted(self.words, key=len, reverse=True)[
            : len(self.words) - self.needed + 1
        ]
        self.cues = (
            {max(_words(template.required), key=len)}
            if self.required
            else set(longest_words)
        )

    def search(
        self, words: list[str], word_positions: dict[str, list[int]]
    ) -> Iterator[_AlignedSpan]:
        if not self.required <= word_positions.keys() or not self._could_fit(
            lambda word: len(word_positions.get(word, ()))
        ):
            return
        keywords = [
            (offset, word)
            for offset, word in enumerate(self.words)
            if word in self.cues
        ]
        min_start = 0
        for template_start in sorted(
            {
                pos - offset
                for offset, word in keywords
                for pos in word_positions.get(word, ())
            }
        ):
            if initial := self._align_at(words, template_start, min_start):
                # Realign, since a word repeated in the template may have shifted the window off centre.
                centred = (
                    self._align_at(
                        words,
                        (initial.first + initial.last + 1 - len(self.words)) // 2,
                        min_start,
                    )
                    or initial
                )
                yield (best := max(initial, centred))
                min_start = best.last + 1

    def _align_at(
        self, words: list[str], template_start: int, min_start: int
    ) -> _AlignedSpan | None:
        """Align the template in a window around its expected position, ignoring words before ``min_start``."""
        margin = len(self.words) // 2 + 1
        window_start = max(template_start - margin, min_start)
        window = words[window_start : max(template_start + len(self.words) + margin, 0)]
        if not self._could_fit(Counter(window).__getitem__):
            return None
        matches, score = _best_scoring_span(align_words(window, self.words))
        if len(matches) < self.needed or not self.required <= {
            window[pos] for pos, _ in matches
        }:
            return None
        net_score = score - (len(self.words) - len(matches))
        coverage = len(matches) / len(self.words)
        return _AlignedSpan(
            net_score,
            coverage,
            window_start + matches[0][0],
            window_start + matches[-1][0],
            self.template,
        )

    def _could_fit(self, get_count: Callable[[str], int]) -> bool:
        return (
            sum(min(count, get_count(word)) for word, count in self.counts.items())
            >= self.needed
        )


def _best_scoring_span(matches: list[Match]) -> tuple[list[Match], float]:
    """Return the highest-scoring span of an alignment and its score, excluding distant outlier matches."""
    best_slice = slice(0)
    best_score = 0.0
    start = 0
    score = 0.0
    for index, (pos, _) in enumerate(matches):
        score -= _GAP_PENALTY * (pos - matches[index - 1][0] - 1) if index else 0
        if score < 0:
            start, score = index, 0.0
        score += 1
        if score >= best_score:
            best_slice = slice(start, index + 1)
            best_score = score
    return matches[best_slice], best_score


def _find_matches(
    text: str, patterns: list[_CompiledTemplate], vocabulary: set[str]
) -> list[tuple]:
    words = _words(text)
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        if word in vocabulary:
            word_positions[word].append(pos)
    candidates = [
        span for pattern in patterns for span in pattern.search(words, word_positions)
    ]
    if not candidates:
        return []
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    matched_positions = set()
    matches = []
    for span in sorted(candidates, key=lambda span: -span.merit):
        if matched_positions.isdisjoint(
            span_positions := range(span.first, span.last + 1)
        ):
            matched_positions.update(span_positions)
            matches.append(
                (
                    *span.template[:2],
                    span.coverage,
                    word_offsets[span.first][0],
                    word_offsets[span.last][1],
                )
            )
    return matches


def _scan_batches(
    batches: Iterable[pa.RecordBatch],
    patterns: list[_CompiledTemplate],
    match_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    vocabulary = {word for pattern in patterns for word in pattern.words}
    keywords = {keyword for pattern in patterns for keyword in pattern.cues}
    search_terms = sorted(
        keywords | {synonym for synonym, word in SYNONYMS.items() if word in keywords}
    )
    keyword_regex = f"(?:^|[^a-z0-9])(?:{'|'.join(search_terms)})(?:[^a-z0-9]|$)"
    for batch in batches:
        # Prefilter with a single regex pass so that most texts are never tokenized.
        matches = [[]] * len(batch)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], keyword_regex, ignore_case=True)
        ).to_pylist():
            matches[row] = _find_matches(
                batch["text"][row].as_py(), patterns, vocabulary
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "matches": pa.array(matches, match_type)}
        )
