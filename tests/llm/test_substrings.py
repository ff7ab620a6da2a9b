"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybox.llm.automaton import SuffixAutomaton
from tallybox.llm.substrings import remove_repeated_passages
from tallybox.llm.words import split_words
from tallybox.sizing import BROADCAST_LIMIT_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    random_words,
    tokenize,
)


def join_and_split_words(texts):
    return split_words(pa.array([" ".join(text) for text in texts], pa.string()))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abc", max_size=14), max_size=3),
    st.lists(st.text("abcd", max_size=14), max_size=3),
)
def test_automaton_finds_longest_matching_suffixes(reference_texts, query_texts):
    lengths, ends = SuffixAutomaton(join_and_split_words(reference_texts)).match(
        join_and_split_words(query_texts)
    )
    prefixes = [text[: n + 1] for text in query_texts for n in range(len(text))]
    for prefix, length, end in zip(prefixes, lengths, ends, strict=True):
        suffixes = (prefix[n:] for n in range(len(prefix)))
        longest_match = next(
            (
                suffix
                for suffix in suffixes
                if any(suffix in text for text in reference_texts)
            ),
            "",
        )
        assert length == len(longest_match)
        assert "".join(reference_texts)[: end + 1].endswith(longest_match)


def remove_duplicate_spans(texts, window):
    tokenized_texts = [tokenize(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized_texts, ngrams_by_doc):
        duplicate_positions = {
            pos
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(n, n + window)
        }
        yield [word for pos, word in enumerate(words) if pos not in duplicate_positions]


def make_texts_with_duplicate_spans(window):
    rng = random.Random(0)
    passage = random_words(1, 3 * window)
    common_line = random_text(2, window - 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * window,
        "b " * (window + 1),
        "c d e " * 2000,
        random_text(3, 20_000),
        random_text(3, 15_000),
    ]
    texts += [
        random_text(4, window),
        random_text(4, window),
        random_text(5, window).upper(),
        random_text(5, window),
    ]
    texts += [
        f"{random_text(6, window + 3)}\n\n{random_text(7, 9)}\t{random_text(6, window + 3)}"
    ]
    for n in range(100, 200):
        start = rng.randrange(2 * window)
        excerpt = " ".join(passage[start : start + rng.randrange(2 * window)])
        # The common line is one word short of a window, so it only matches where an adjacent word is also shared (rare).
        texts.append(
            f"{random_text(n, n % 17)} {excerpt} {random_text(-n, 5)} {common_line} after{n % 70}"
        )
    return texts + [" ".join(random_words(n, 300, 2)) for n in range(5)]


@pytest.mark.parametrize(
    "window, shard_words, broadcast_limit", [(12, 2000, 2**26), (35, 400, 0)]
)
def test_deduplication_matches_brute_force(
    spark, settings, window, shard_words, broadcast_limit
):
    settings({BROADCAST_LIMIT_CONF: broadcast_limit})
    texts = make_texts_with_duplicate_spans(window)
    actual_rows = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), window, shard_words
    ).collect()
    for row, text, expected_words in zip(
        sorted(actual_rows), texts, remove_duplicate_spans(texts, window), strict=True
    ):
        assert tokenize(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(tokenize(text)),
            len(tokenize(text)) - len(expected_words),
        )
        assert row.n_removed or row.text == text


def test_preserves_whitespace_extra_columns_and_null_or_duplicate_ids(spark):
    rows = [
        (1, " keep\tthis\nx y  z\nand\r\nthat "),
        (None, "x y z"),
        (1, "same id"),
        (2, "p q r"),
        (2, "p q r"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"key": F.lit("own"), "n_words": F.lit("stale")}
    )
    actual_df = remove_repeated_passages(docs_df, 3)
    assert actual_df.columns == [
        "doc_id",
        "text",
        "key",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert Counter(
        (row.doc_id, row.text, row.key, *row.removed_spans)
        for row in actual_df.collect()
    ) == {
        (1, " keep\tthis\nand\r\nthat ", "own", (2, 5)): 1,
        (None, "", "own", (0, 3)): 1,
        (1, "same id", "own"): 1,
        (2, "", "own", (0, 3)): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
