"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybox.llm.link_tiles import find_verified_links
from tallybox.llm.minhash import (
    MinHasher,
    estimate_similarity,
    count_odd_bits,
    odd_sketches,
)
from tallybox.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tallybox.scratch import store
from tallybox.sizing import BROADCAST_LIMIT_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_words_of,
    random_text,
    random_words,
)
from tests.support.compare import get_executed_plan


def brute_force_groups(texts, percent):
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in map(lower_words_of, texts)
    ]
    group_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def replace_random_words(words, seed, n_edits):
    edit_indices = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"edit{seed}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def make_near_duplicate_texts():
    base_words = random_words(1, 200)
    chain_words = random_words(2, 400)
    boundary_words = random_words(3, 104)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "éTÉ",
        "ÉTÉ",
        *(random_text(n, 60) for n in range(10, 40)),
    ]
    texts += [" ".join(base_words)] * 40 + [
        replace_random_words(base_words, seed, 1 + seed % 6) for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    # Threshold boundary: a text with 100 shingles, a prefix with exactly 85 of them and a suffix with 84.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[-88:]),
    ]
    texts += [
        random_text(4, 50_000),
        random_text(4, 50_000) + " and more",
        random_text(4, 25_000),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "percent, block_shingles, broadcast_limit", [(85, 8000, 0), (80, 2**19, 2**26)]
)
def test_groups_match_brute_force(
    spark, settings, percent, block_shingles, broadcast_limit
):
    settings({BROADCAST_LIMIT_CONF: broadcast_limit})
    texts = make_near_duplicate_texts()
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "digest", F.lit("stale")
    )
    groups_df = near_duplicate_groups(
        docs_df, SimilarityConfig(percent, block_shingles=block_shingles)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(texts, percent)


def test_tiles_compare_every_probe_with_every_member(spark):
    # Documents n and n + 30 have equal shingle sets. All sketches are identical, so only the sets determine a match.
    members_df = spark.range(60).selectExpr(
        "7L AS group",
        "id AS doc_id",
        "1L AS n_shingles",
        "id AS component",
        "id < 40 AND id % 30 < 25 AS is_probe",
    )
    profiles_df = spark.range(60).selectExpr(
        "id AS doc_id",
        "array(0L) AS sketch",
        "array(id + 100, 7L) AS bands",
        "array(id % 30) AS shingles",
    )
    links = find_verified_links(
        members_df, profiles_df, 85, 10, block_shingles=3000, by_band=True
    ).collect()
    assert sorted(map(sorted, links)) == [[n, n + 30] for n in range(25)]


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.95])
def test_sketches_estimate_similarity_and_accept_pairs_at_threshold(similarity):
    hasher = MinHasher(similarity)
    rng = np.random.default_rng(0)
    shingle_hashes = rng.integers(2**64, size=(1000, 200), dtype=np.uint64)
    full_signatures = hasher.samples(list(shingle_hashes))
    subset_signatures = hasher.samples(
        list(shingle_hashes[:, : round(200 * similarity)])
    )
    odd_bit_counts = count_odd_bits(
        odd_sketches(full_signatures), odd_sketches(subset_signatures)
    )
    assert estimate_similarity(odd_bit_counts).mean() == pytest.approx(
        similarity, abs=0.005
    )
    assert estimate_similarity(odd_bit_counts).std() < 0.03
    assert odd_bit_counts.max() <= hasher.max_odd_bits
    assert (
        (hasher.band_keys(full_signatures) == hasher.band_keys(subset_signatures))
        .any(axis=1)
        .all()
    )
    assert (
        count_odd_bits(
            odd_sketches(full_signatures),
            odd_sketches(hasher.samples(list(shingle_hashes[:, :60]))),
        ).min()
        > hasher.max_odd_bits
    )


def test_keeps_one_unchanged_row_per_group(spark):
    text = random_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"kept": F.lit("own"), "row": F.lit(0)}
    )
    expected = [(5, text), (None, text), (7, None), (8, None), (9, "other")]
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        (*row, "own", 0) for row in expected
    )


@pytest.mark.parametrize("limit", [0, 10**6], ids=["shuffled", "broadcast"])
def test_keeps_min_text_for_duplicate_ids(spark, settings, limit):
    settings({BROADCAST_LIMIT_CONF: limit})
    rows = [
        (1, "pears"),
        (1, "apples"),
        (2, "plums"),
        (3, "plums"),
        (3, "plums"),
        (4, None),
        (4, None),
    ]
    actual = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [(1, "apples"), (2, "plums"), (4, None)]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    docs_df = store(
        make_documents_df(spark, [(n, random_text(n // 2, 50)) for n in range(10)]),
        "documents",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 4, 6, 8]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
