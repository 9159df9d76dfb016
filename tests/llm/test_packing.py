"""Tests for sequence packing: Hilbert keys, bulk tokenization, and the document-to-sequence round trip."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from methweave.llm import queries
from methweave.llm.hilbert import hilbert_keys
from methweave.llm.packing import assemble_sequences, pack_documents
from methweave.llm.tokens import BulkEncoder, get_tokenizer_path
from tests.llm.made_up import random_text, collect_row_counts

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "'",
    "'s",
    "ll",
    "the",
    "7",
    ".",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "é", "猫", "×", "<|endoftext|>"])
    ).map("".join)
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_bulk_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = BulkEncoder(tokenizer_json)

    @settings(max_examples=400)
    @given(st.lists(TEXTS, max_size=6))
    def assert_same_token_ids(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_same_token_ids()


def test_edge_case_rows_round_trip_without_padding(table, encode):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice over")] * 2,
        (3, "same id"),
        (4, random_text(0, 20_000)),
    ]
    sequences = sorted(
        assemble_sequences(
            pack_documents(table(rows), TOKENIZER_PATH, max_tokens=100)
        ).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {len(row.ids) // 4 for row in sequences} <= {100, 64, 32, 16, 8, 4, 2, 1}

    token_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    token_doc_ids = [
        np.repeat(row.doc_ids, np.diff([*row.offsets, len(row.ids) // 4]))
        for row in sequences
    ]
    eos_positions = np.flatnonzero(token_ids == 0)
    unpacked_docs = zip(
        np.concatenate(token_doc_ids)[eos_positions],
        map(tuple, np.split(token_ids, eos_positions + 1)),
    )
    assert Counter(unpacked_docs) == Counter(
        (doc_id, tuple(encode(text))) for doc_id, text in rows
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(table):
    topic_vocabs = [random_text(topic, 30).split() for topic in range(6)]
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, " ".join(rng.choice(topic_vocabs[doc_id % 6], 150)))
        for doc_id in range(240)
    ]
    pieces = collect_row_counts(
        pack_documents(table(rows), TOKENIZER_PATH),
        "sequence_id",
        "offset",
        "doc_id",
        "start",
    )
    topic_order = [doc_id % 6 for _, _, doc_id, start in sorted(pieces) if start == 0]
    assert np.mean([prev == curr for prev, curr in pairwise(topic_order)]) > 0.8
    repacked = pack_documents(table(rows[::-1]).coalesce(1), TOKENIZER_PATH)
    assert (
        collect_row_counts(repacked, "sequence_id", "offset", "doc_id", "start")
        == pieces
    )


def test_empty_input(table):
    assert pack_documents(table([]), TOKENIZER_PATH).collect() == []


def test_query_covers_documents_and_sequences_without_gaps_or_overlaps(
    spark, corpus_dir, encode
):
    docs = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {doc_id: encode(text) for doc_id, text in docs}
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (row.start, row.offset, row.doc_tokens) == (
            packed_counts[row.doc_id],
            sequence_lengths[row.sequence_id],
            len(tokens_by_doc[row[0]]),
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[row.doc_id][row.start :][: row.length], "<u4")
        )
        packed_counts[row.doc_id] += row.length
        sequence_lengths[row.sequence_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert all(
        length <= 1024 and length.bit_count() == 1
        for length in sequence_lengths.values()
    )
    assert sum(length < 1024 for length in sequence_lengths.values()) <= 10
