"""Tests that token counts and IDs match the tokenizer libraries' output on unchunked texts."""

import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybox.llm.token_counts import with_token_counts
from tallybox.llm.tokenizing import DocumentEncoder, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library_encoder,
    random_text,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    " ",
    "▁",
    "́",
    "a",
    "The",
    "'s",
    "7",
    ".",
    "漢",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    max_size=5,
)


@pytest.fixture(
    scope="module",
    params=["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"],
)
def pair(request):
    return load_tokenizer(request.param), library_encoder(request.param)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_chunking_at_safe_boundaries_preserves_token_counts(pair, texts):
    tokenizer, encode = pair
    lengths = tokenizer.lengths(
        pa.array(texts, pa.string()), chunk_chars=1, batch_bytes=20
    )
    assert lengths.tolist() == [len(encode(text)) for text in texts]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    batches=st.lists(EDGE_CASE_TEXTS_STRATEGY, max_size=3),
    memo_bytes=st.sampled_from([0, 10**6]),
)
def test_word_cache_does_not_change_token_ids(pair, batches, memo_bytes):
    tokenizer, encode = pair
    encoder = DocumentEncoder(tokenizer, 2, memo_bytes)
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == [[*encode(text), 2] for text in texts]


def test_token_counts_for_edge_case_and_long_texts(spark, pair):
    tokenizer, encode = pair
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, random_text(0, 30_000)),
        (51, "twice"),
        (51, "twice"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"n_tokens": F.lit("stale"), "other": F.lit(1)}
    )
    counts_df = with_token_counts(docs_df, tokenizer)
    assert sorted(counts_df.columns) == [
        "doc_id",
        "n_bytes",
        "n_tokens",
        "other",
        "text",
    ]
    actual_rows = counts_df.collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(encode(row.text)),
        )


def test_token_counts_handle_empty_input_and_invalid_utf8(spark):
    tokenizer = load_tokenizer("piece_bpe_32k.model")
    assert with_token_counts(make_documents_df(spark, []), tokenizer).count() == 0
    # Deliberately invalid UTF-8.
    invalid_utf8_df = with_token_counts(
        spark.sql("SELECT string(X'61FF62') AS text"), tokenizer
    )
    assert invalid_utf8_df.select("n_tokens").first()[0] == len(
        library_encoder("piece_bpe_32k.model")("a�b")
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="json"):
        load_tokenizer("byte_bpe_50k.tiktoken")
