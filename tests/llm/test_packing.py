"""Tests that sequence packing preserves all tokens, bounds padding and follows the best-fit rule."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybox.llm.packing import BestFitPacker, Piece, pack_sequences, explode_pieces
from tallybox.llm.tokenizing import load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library_encoder,
    random_text,
)

TOKENIZER = "word_bpe_49k.json"


def pieces(*lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[len(piece.ids) for piece in window] for window in windows]


def test_uses_best_fit_and_emits_fullest_window_first():
    packer = BestFitPacker(length=10, n_open=2, max_padding=10)
    assert get_piece_lengths(packer.pack(pieces(5, 7, 2, 6, 4))) == [[7, 2], [6, 4]]
    assert get_piece_lengths(packer.leftovers()) == [[5]]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 70), max_size=60),
    st.integers(1, 5),
    st.sampled_from([0, 3, 32]),
)
def test_packs_each_token_once_with_bounded_padding(lengths, n_open, max_padding):
    packer = BestFitPacker(32, n_open, max_padding)
    windows = list(packer.pack(pieces(*lengths)))
    assert len(packer.leftovers()) <= n_open
    windows += packer.finish()
    packed_pieces = [piece for window in windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in packed_pieces)
    assert sorted(
        (piece.doc_id, token_id) for piece in packed_pieces for token_id in piece.ids
    ) == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]
    paddings = sorted(32 - sum(window) for window in get_piece_lengths(windows))
    assert all(padding >= 0 for padding in paddings)
    assert all(padding <= max_padding for padding in paddings[:-1])
    if max_padding == 32:
        assert all(
            len(piece.ids) == piece.doc_tokens
            for piece in packed_pieces
            if piece.doc_tokens <= 32
        )


@pytest.mark.parametrize("partitions", [1, 20])
def test_packed_token_ids_match_encoded_documents(spark, partitions):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, random_text(0, 20_000)),
    ]
    rows += [(100 + n, random_text(n, n % 70)) for n in range(300)]
    docs_df = make_documents_df(spark, rows, partitions).withColumn(
        "sequence_id", F.lit("stale")
    )
    sequences_df = pack_sequences(
        docs_df,
        load_tokenizer(TOKENIZER),
        end_id=2,
        length=512,
        n_open=4,
        max_padding=8,
    )

    packed_tokens = Counter()
    sequence_lengths = Counter()
    for piece in (
        explode_pieces(sequences_df).orderBy("sequence_id", "offset").collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        indexed_tokens = enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, position, token_id)
            for position, token_id in indexed_tokens
        )
    encoded_docs = [
        (doc_id, [*library_encoder(TOKENIZER)(text), 2]) for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), *entry)
        for doc_id, token_ids in encoded_docs
        for entry in enumerate(token_ids)
    )
    assert sorted(
        map(tuple, sequences_df.select("sequence_id", "n_tokens").collect())
    ) == sorted(sequence_lengths.items())
    assert max(sequence_lengths.values()) == 512
    assert sum(n < 512 - 8 for n in sequence_lengths.values()) <= 2


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_sequences(
            make_documents_df(spark, []), load_tokenizer(TOKENIZER), end_id=2
        ).count()
        == 0
    )
