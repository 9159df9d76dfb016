"""Pack documents into training sequences, placing similar documents next to each other.

Each document's bag of tokens is feature-hashed, randomly projected to a few dimensions and mapped to a Hilbert curve.
The token ids of all documents are concatenated in curve order into one stream, which is then split into sequences.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from methweave.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    group_start_mask,
    iter_text_slices,
)
from methweave.llm.frames import with_running_total, store
from methweave.llm.hilbert import hilbert_keys
from methweave.llm.tokens import BulkEncoder

_ENCODED_SCHEMA = (
    "doc_id long, text_hash long, curve_key long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_FEATURE_BITS = 16
_BYTES_AT_ONCE, _TEXTS_AT_ONCE = 1 << 21, 1 << 14


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 1024,
    separator_id: int = 0,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split the tokens into pieces that fill sequences.

    Every sequence has exactly ``max_tokens`` tokens, except that the remainder of the stream is split into
    power-of-two lengths, so no padding is needed. Returns one row per piece with ``doc_id``, ``start`` (token offset
    in the document), ``length``, ``ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (token
    offset in the sequence).

    A null or empty text yields only the separator, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with a null id. Ties on the Hilbert key are broken by id and then by text hash, so
    the result does not depend on partitioning. Empty input produces empty output.
    """
    if max_tokens < 1 or not 1 <= dimensions <= 63:
        raise ValueError("max_tokens must be positive, and dimensions between 1 and 63")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Store and shuffle token ids in the narrowest dtype that fits them.
    id_type = (
        "<u2"
        if max(BulkEncoder(definition).vocabulary_size - 1, separator_id) < 2**16
        else "<u4"
    )
    encode = partial(
        _tokenize_batches,
        definition=docs.sparkSession.sparkContext.broadcast(definition),
        separator_id=separator_id,
        dimensions=dimensions,
        id_type=id_type,
    )
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "make_valid_utf8(text) AS text",
    )
    # The file and row index in the stored table form a unique key, even for duplicate rows.
    encoded_df = store(texts_df.mapInArrow(encode, _ENCODED_SCHEMA)).selectExpr(
        "*", "xxhash64(_metadata.file_name) AS file", "_metadata.row_index AS row"
    )
    offsets_df = with_running_total(
        encoded_df.drop("ids"),
        ["curve_key", "doc_id", "text_hash", "file", "row"],
        "doc_tokens",
    )
    total = encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0
    joined_df = encoded_df.join(
        offsets_df.select("file", "row", "before"), ["file", "row"]
    ).select("doc_id", "before", "ids")
    return joined_df.mapInArrow(
        partial(
            _split_at_sequence_boundaries,
            total=total,
            max_tokens=max_tokens,
            id_type=id_type,
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, token ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    separator_id: int,
    dimensions: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    projection = np.random.default_rng(0).normal(size=(dimensions, 1 << _FEATURE_BITS))
    encoder = None
    for batch in batches:
        encoder = encoder or BulkEncoder(definition.value)
        for chunk in iter_text_slices(batch["text"], _BYTES_AT_ONCE, _TEXTS_AT_ONCE):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            token_ids = np.insert(token_ids, offsets[1:], separator_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "text_hash": batch["text_hash"][chunk],
                    "curve_key": _compute_hilbert_keys(
                        token_ids, np.diff(offsets), projection
                    ),
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids.astype(id_type), offsets),
                }
            )


def _compute_hilbert_keys(
    token_ids: np.ndarray, doc_lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Project each document's L2-normalized vector of square-root token counts and return its Hilbert key."""
    doc_prefixes = np.repeat(
        np.arange(len(doc_lengths), dtype=np.uint32) << _FEATURE_BITS, doc_lengths
    )
    pairs = np.sort(
        doc_prefixes | token_ids * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    )
    pair_starts = np.flatnonzero(group_start_mask(pairs))
    weights = np.sqrt(np.diff(pair_starts, append=len(pairs)))
    pairs = pairs[pair_starts].astype(np.intp)
    doc_starts = np.flatnonzero(group_start_mask(pairs >> _FEATURE_BITS))
    features = pairs & (1 << _FEATURE_BITS) - 1
    points = np.column_stack(
        [
            np.add.reduceat(weights * axis.take(features), doc_starts)
            for axis in projection
        ]
    )
    # Coordinates are standard normal, so this tanh approximation of the normal CDF makes them nearly uniform on [0, 1].
    quantiles = (1 + np.tanh(0.85 * points / np.sqrt(doc_lengths)[:, None])) / 2
    bits = min(63 // len(projection), 16)
    return hilbert_keys(np.minimum(quantiles * 2**bits, 2**bits - 1), bits)


def _split_at_sequence_boundaries(
    batches: Iterable[pa.RecordBatch], total: int, max_tokens: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, using the ``before`` column as each one's offset in the token stream."""
    n_full, remainder = divmod(total, max_tokens)
    # Start offsets of the short trailing sequences, relative to the end of the full-length ones.
    tail_offsets = np.cumsum(
        [
            0,
            *(
                1 << bit
                for bit in reversed(range(remainder.bit_length()))
                if remainder >> bit & 1
            ),
        ]
    )

    def get_sequence_ids(positions: np.ndarray) -> np.ndarray:
        return positions // max_tokens + np.searchsorted(
            tail_offsets[1:], positions - n_full * max_tokens, "right"
        )

    for batch in batches:
        for chunk in iter_text_slices(batch["ids"], _BYTES_AT_ONCE, _TEXTS_AT_ONCE):
            data, offsets = get_bytes_and_offsets(batch["ids"][chunk])
            token_ids = data.view(id_type)
            doc_starts = batch["before"][chunk].to_numpy()
            offsets //= token_ids.itemsize
            first_sequence_ids = get_sequence_ids(doc_starts)
            piece_counts = (
                get_sequence_ids(doc_starts + np.diff(offsets) - 1)
                - first_sequence_ids
                + 1
            )
            doc_indices = np.repeat(np.arange(len(doc_starts)), piece_counts)
            sequence_ids = (
                np.arange(len(doc_indices))
                + (first_sequence_ids - np.cumsum(piece_counts) + piece_counts)[
                    doc_indices
                ]
            )
            sequence_starts = (
                np.minimum(sequence_ids, n_full) * max_tokens
                + tail_offsets[np.maximum(sequence_ids - n_full, 0)]
            )
            piece_starts = np.maximum(sequence_starts - doc_starts[doc_indices], 0)
            piece_bounds = np.append(
                offsets[doc_indices] + piece_starts, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "start": piece_starts,
                    "length": np.diff(piece_bounds),
                    "ids": to_binary_array(token_ids.astype("<u4"), piece_bounds),
                    "doc_tokens": np.diff(offsets)[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": doc_starts[doc_indices] + piece_starts - sequence_starts,
                }
            )
