"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the distinct n-grams of up to four bytes that two lower-cased texts share,
normalized so that self-similarity is 1. A few hundred landmark texts span its Nystrom approximation (Williams and
Seeger, 2001), on which a one-vs-rest ridge regression is fitted for each language.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from methweave.llm.batches import (
    get_bytes_and_offsets,
    group_start_mask,
    iter_text_slices,
)
from methweave.llm.frames import scratch_tables
from methweave.workspace import broadcast_if_small

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, which bounds the size of a text's n-gram set and of the model.
_NGRAM_HASH_BITS = 20
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_BYTES_AT_ONCE, _TEXTS_AT_ONCE = 1 << 17, 128
_TEXTS_PER_STRATUM = 4
_TEXTS_PER_TRAINING_TASK = 700
_KERNEL_NGRAM_BATCH_SIZE = 8192
# Inverse softmax temperature. Decision values are fitted to -1 and 1, and scaled by this factor before the softmax.
_SHARPNESS = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier over ``languages``, with one row of ``weights`` for each n-gram in ``grams``.

    The kernel is a dot product of presence vectors, so the landmark coefficients convert exactly to these weights.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the most likely language of the whole text, ``lang_pred``, and its ``score`` from 0 to 1.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
        languages. Ties are broken alphabetically. Invalid UTF-8 bytes are read as the replacement character.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.languages, self.grams, self.weights)
        )
        classify = arrow_udf(
            lambda texts: _predict_languages(texts, *broadcast_model.value),
            "lang_pred string, score double",
        )
        return classify(make_valid_utf8(text))


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    n_landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``texts_per_language`` distinct, untruncated texts per language.

    Texts are sampled by hash, so the model is independent of row order and duplicate rows. Rows with a null language
    or no letters are ignored. The ``n_landmarks`` landmarks that span the kernel are split equally among the
    languages, with at least one each. If there are no valid rows, the model has no languages.
    """
    spark = labelled_df.sparkSession
    with scratch_tables(spark) as materialize:
        valid_df = labelled_df.filter(col("text").rlike(r"\p{L}") & isnotnull("lang"))
        keyed_df = valid_df.select(
            "lang", make_valid_utf8("text").alias("text")
        ).withColumn("draw", xxhash64("text"))
        sample_keys_df = materialize(_sample_per_language(keyed_df, texts_per_language))
        if not (n_texts := sample_keys_df.count()):
            return LanguageModel(
                (), np.empty(0, np.int32), np.empty((0, 0), np.float32)
            )
        sample_df = materialize(
            keyed_df.join(
                broadcast_if_small(sample_keys_df, n_texts), ["lang", "draw"]
            ).distinct()
        )
        languages = tuple(
            sorted(
                row.lang for row in sample_keys_df.select("lang").distinct().collect()
            )
        )

        ngram_sets = arrow_udf(_ngram_sets, "array<int>")("text").alias("grams")
        landmarks_df = sample_df.filter(
            col("turn") <= max(n_landmarks // len(languages), 1)
        ).select("lang", "draw", ngram_sets)
        landmark_ngrams = landmarks_df.toArrow().sort_by(
            [("lang", "ascending"), ("draw", "ascending")]
        )["grams"]
        ngrams, membership = _landmark_matrix(
            [ngram_set.values.to_numpy() for ngram_set in landmark_ngrams]
        )
        basis = _nystrom_basis(membership)

        space = spark.sparkContext.broadcast(
            (ngrams, np.packbits(membership, axis=1), basis)
        )
        train_df = sample_df.select("lang", "text").repartition(
            math.ceil(n_texts / _TEXTS_PER_TRAINING_TASK)
        )
        partial_sums_df = train_df.mapInArrow(
            partial(_accumulate_normal_equations, space=space, languages=languages),
            "cell int, x double",
        )
        sums = (
            partial_sums_df.groupBy("cell")
            .agg(F.sum("x").alias("x"))
            .toArrow()
            .sort_by("cell")["x"]
            .to_numpy()
        )

    xtx, xty = np.split(sums.reshape(basis.shape[1], -1), [basis.shape[1]], axis=1)
    coefficients = basis @ np.linalg.solve(xtx + ridge * np.eye(len(xtx)), xty)
    weights = np.vstack(
        [block @ coefficients for block in _iter_row_blocks(membership)]
    )
    return LanguageModel(languages, ngrams, weights.astype(np.float32))


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``text`` scores at least ``min_score`` for a model language."""
    prediction = model.predict(docs.sparkSession, col("text"))
    scored_df = docs.select(struct("*").alias("doc"), inline(array(prediction)))
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("doc.*")


def _sample_per_language(keyed_df: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample the smallest distinct ``draw`` hashes of each language, with their rank in ``turn``.

    Each language is split into many strata that each contribute a few rows, so that even a dominant language is
    spread over many tasks.
    """
    n_strata = math.ceil(texts_per_language / _TEXTS_PER_STRATUM)
    rank = row_number().over(
        Window.partitionBy("lang", pmod("draw", lit(n_strata))).orderBy("draw")
    )
    sampled_df = (
        keyed_df.select("lang", "draw")
        .distinct()
        .withColumn("turn", rank)
        .filter(f"turn <= {texts_per_language // n_strata}")
    )
    return sampled_df.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each chunk of texts, yield its slice and its sorted, distinct (row in chunk, n-gram) pairs as two arrays."""
    for chunk in iter_text_slices(texts, _BYTES_AT_ONCE, _TEXTS_AT_ONCE):
        data, offsets = get_bytes_and_offsets(
            pa.array(
                [(text or "").lower() for text in texts[chunk].to_pylist()], pa.string()
            )
        )
        pairs = np.empty(0, np.uint32)
        for start in range(0, len(data), _BYTES_AT_ONCE):
            codes = data[start : start + _BYTES_AT_ONCE + _MAX_NGRAM_LENGTH - 1].astype(
                np.uint32
            )
            sizes = np.diff(np.clip(offsets, start, start + len(codes)))
            text_ids = np.repeat(
                np.arange(len(sizes), dtype=np.uint32) << _NGRAM_HASH_BITS, sizes
            )
            pair_blocks = [pairs]
            hashes = np.ones(len(codes) + 1, np.uint32)
            for shift in range(min(_MAX_NGRAM_LENGTH, len(codes))):
                hashes = (hashes[:-1] + codes[shift:]) * np.uint32(0x9E3779B1)
                hashes ^= hashes >> 15
                start_text_ids = text_ids[: len(hashes)]
                pair_blocks.append(
                    (start_text_ids | hashes & _NUM_NGRAM_BUCKETS - 1)[
                        start_text_ids == text_ids[shift:]
                    ]
                )
            pairs = np.sort(np.concatenate(pair_blocks))
            pairs = pairs[group_start_mask(pairs)]
        yield chunk, (pairs >> _NGRAM_HASH_BITS).astype(np.intp), (
            pairs & _NUM_NGRAM_BUCKETS - 1
        ).astype(np.intp)


def _presence_matrices(
    texts: pa.Array, vocab: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each chunk of texts, yield its slice, its normalized presence vectors and each column's index in ``vocab``."""
    vocab_lookup = np.full(_NUM_NGRAM_BUCKETS, len(vocab), np.int32)
    vocab_lookup[vocab] = np.arange(len(vocab))
    for chunk, rows, ngrams in _extract_ngrams(texts):
        sizes = np.bincount(rows, minlength=chunk.stop - chunk.start)
        vocab_ids = vocab_lookup.take(ngrams)
        is_used = np.zeros(len(vocab) + 1, bool)
        is_used[vocab_ids] = is_used[-1] = True
        matrix = np.zeros((len(sizes), np.count_nonzero(is_used)), np.float32)
        matrix[rows, np.cumsum(is_used).take(vocab_ids) - 1] = np.repeat(
            np.maximum(sizes, 1) ** -0.5, sizes
        )
        yield chunk, matrix[:, :-1], np.flatnonzero(is_used[:-1])


def _ngram_sets(texts: pa.Array) -> pa.Array:
    sets = []
    for chunk, rows, ngrams in _extract_ngrams(texts):
        sets += np.split(
            ngrams.astype(np.int32),
            np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start)),
        )
    return pa.array(sets, pa.list_(pa.int32()))


def _landmark_matrix(ngram_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the landmarks and a boolean n-gram-by-landmark membership matrix."""
    ngrams = np.unique(np.concatenate(ngram_sets)).astype(np.int32)
    membership = np.zeros((len(ngrams), len(ngram_sets)), bool)
    for landmark, ngram_set in enumerate(ngram_sets):
        membership[np.searchsorted(ngrams, ngram_set), landmark] = True
    return ngrams, membership


def _iter_row_blocks(membership: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(membership), _KERNEL_NGRAM_BATCH_SIZE):
        yield membership[start : start + _KERNEL_NGRAM_BATCH_SIZE].astype(np.float32)


def _nystrom_basis(membership: np.ndarray) -> np.ndarray:
    """Return the matrix that maps a normalized presence vector's overlaps with the landmarks to its Nystrom features."""
    overlaps = sum(block.T @ block for block in _iter_row_blocks(membership)).astype(
        np.float64
    )
    scales = np.diag(overlaps)[:, None] ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(scales * overlaps * scales.T)
    return (
        scales
        * eigenvectors[:, eigenvalues > 1e-6]
        / np.sqrt(eigenvalues[eigenvalues > 1e-6])
    )


def _accumulate_normal_equations(
    batches: Iterable[pa.RecordBatch], space: Broadcast, languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of ``X.T @ X`` and ``X.T @ Y``, for Nystrom features X and targets Y."""
    ngrams, packed_membership, basis = space.value
    sums = np.zeros((basis.shape[1], basis.shape[1] + len(languages)))
    for batch in batches:
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for chunk, presence, columns in _presence_matrices(batch["text"], ngrams):
            features = (
                presence
                @ np.unpackbits(
                    packed_membership[columns], axis=1, count=len(basis)
                ).astype(np.float32)
                @ basis
            )
            targets = np.where(
                labels[chunk, None] == np.arange(len(languages)), 1.0, -1.0
            )
            sums += features.T @ np.hstack([features, targets])
    yield pa.record_batch(
        {"cell": np.arange(sums.size, dtype=np.int32), "x": sums.ravel()}
    )


def _predict_languages(
    texts: pa.Array, languages: tuple[str, ...], ngrams: np.ndarray, weights: np.ndarray
) -> pa.Array:
    label_ids = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for chunk, presence, columns in _presence_matrices(texts, ngrams):
            decision_values = (presence @ weights.take(columns, axis=0)).astype(
                np.float64
            )
            odds = np.exp(
                _SHARPNESS
                * (decision_values - decision_values.max(axis=1, keepdims=True))
            )
            label_ids[chunk] = np.where(
                has_letter[chunk], decision_values.argmax(axis=1), len(languages)
            )
            scores[chunk] = has_letter[chunk] / odds.sum(axis=1)
    labels = pa.array([*languages, UNDETERMINED]).take(label_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores.round(4))], ["lang_pred", "score"]
    )
