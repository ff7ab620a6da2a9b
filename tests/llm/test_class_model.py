"""Tests that the class model is normalized, matches a count-based reference and recovers known word classes."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybox.llm.class_model import fit_class_model, score_documents
from tallybox.llm.exchange import exchange_classes, log_likelihood
from tallybox.llm.word_classes import END_TOKEN, ClusteringConfig
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, lower_words_of

WORD_CLASSES = [
    ["The", "a", "each"],
    ["cat", "dog", "hen", "fox"],
    ["sees", "bites", "likes"],
]


def random_sentences(seed, n_sentences):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class)
        for _ in range(n_sentences)
        for word_class in WORD_CLASSES
    )


def test_exchange_clustering_reaches_local_optimum():
    bigrams = np.random.default_rng(0).poisson(0.8, (20, 20)).astype(float) ** 3
    classes = exchange_classes(bigrams, 5, max_sweeps=100)
    final_log_likelihood = log_likelihood(bigrams, classes, 5)
    for unit in range(1, 20):
        for target_class in range(1, 5):
            assert (
                log_likelihood(
                    bigrams, np.where(np.arange(20) == unit, target_class, classes), 5
                )
                <= final_log_likelihood + 1e-9
            )


@pytest.mark.parametrize("n_leading", [10, 7], ids=["in turn", "partly in parallel"])
def test_recovers_known_classes_and_predicts_held_out_text(spark, n_leading):
    # "this" and "helps" are the rarest words and would share a class without a separate sweep.
    texts = [random_sentences(seed, 20) for seed in range(50)] + ["this cat helps"] * 25
    model = fit_class_model(
        make_documents_df(spark, enumerate(texts)),
        ClusteringConfig(4, n_leading, n_endings=0),
    )
    word_classes = [
        [*WORD_CLASSES[0], "this"],
        WORD_CLASSES[1],
        [*WORD_CLASSES[2], "helps"],
    ]
    assigned_classes = [
        set(model.counts.classes.of(pa.array([word.lower() for word in word_class])))
        for word_class in word_classes
    ]
    assert sorted(map(list, assigned_classes)) == [[1], [2], [3]]
    held_out_text = random_sentences(99, 20)
    docs_df = make_documents_df(
        spark, [(0, held_out_text), (1, " ".join(reversed(held_out_text.split())))]
    )
    original_row, reversed_row = (
        score_documents(docs_df, model).orderBy("doc_id").collect()
    )
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(original_row.base_score)
    )
    assert original_row.base_score < original_row.score
    assert original_row.perplexity < 4


def test_scores_match_count_based_reference(spark):
    texts = [*EDGE_CASE_TEXTS, random_sentences(0, 200_000), "twice over", "twice over"]
    model = fit_class_model(
        make_documents_df(spark, enumerate(texts)),
        ClusteringConfig(6, n_leading=8, n_endings=5, min_count=2),
    )
    rows = [*enumerate(texts), (None, "never seen cats"), (3, "one")]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"block": F.lit("stale"), "word": F.lit(1)}
    )
    scored_rows = score_documents(docs_df, model, block_bytes=2**18).collect()

    tokens_by_doc = {
        doc_id: [*lower_words_of(text), END_TOKEN] for doc_id, text in rows
    }
    distinct_tokens = sorted(
        {token for doc_tokens in tokens_by_doc.values() for token in doc_tokens}
    )
    class_by_token = dict(
        zip(
            distinct_tokens, model.counts.classes.of(pa.array(distinct_tokens)).tolist()
        )
    )
    train_tokens = [
        token for doc_id in range(len(texts)) for token in tokens_by_doc[doc_id]
    ]
    token_counts = Counter(train_tokens)
    classes = [class_by_token[token] for token in train_tokens]
    bigram_counts = Counter(zip([class_by_token[END_TOKEN], *classes], classes))
    class_counts = Counter(classes)
    class_sizes = Counter(map(class_by_token.get, token_counts))
    successor_counts = Counter(left for left, _ in bigram_counts)

    def bigram_probability(prev_token, token):
        left = class_by_token[prev_token]
        right = class_by_token[token]
        smoothing_weight = max(successor_counts[left], 1)
        transition = (
            bigram_counts[left, right]
            + smoothing_weight * (class_counts[right] + 1) / (len(train_tokens) + 6)
        ) / (class_counts[left] + smoothing_weight)
        return (
            transition
            * (token_counts[token] + 1)
            / (class_counts[right] + class_sizes[right] + 1)
        )

    assert dict(model.vocabulary.collect()) == token_counts
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        doc_tokens = tokens_by_doc[row.doc_id]
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (len(train_tokens) + len(token_counts) + 1)
            )
            for token in doc_tokens
        )
        score = sum(
            n * math.log10(bigram_probability(*bigram))
            for bigram, n in Counter(zip([END_TOKEN, *doc_tokens], doc_tokens)).items()
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in token_counts for token in doc_tokens),
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))

    outcome_classes = np.array([*map(class_by_token.get, token_counts), *range(6)])
    emissions = 10 ** model.counts.log_emissions(
        outcome_classes, np.array([*token_counts.values(), *[0] * 6])
    )
    assert 10 ** model.counts.log_transitions()[
        :, outcome_classes
    ] @ emissions == pytest.approx(1)


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_class_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    row = score_documents(make_documents_df(spark, [(1, "some words")]), model).first()
    assert (model.counts.n_tokens, row.n_tokens, row.n_known, row.base_score) == (
        0,
        3,
        0,
        0,
    )
    assert -math.inf < row.score < 0
