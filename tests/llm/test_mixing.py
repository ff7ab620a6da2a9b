"""Tests that data mixing meets its targets, respects the repetition limit and is deterministic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybox.llm.mixing import (
    assign_cyclic_weights,
    apply_mix,
    plan_mix,
    with_copy_counts,
)
from tallybox.llm.words import word_count
from tallybox.sizing import BROADCAST_LIMIT_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, tokenize

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(name,) for name in ["🙂", None, "b", "B", "￮", "", "b"]], "source string"
    )
    expected = {"": 3, "B": 1, "b": 2, "￮": 3, "🙂": 1, None: 2}
    assert dict(assign_cyclic_weights(sources_df, [3, 1, 2]).collect()) == expected


def test_word_count_handles_edge_cases_and_long_texts(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 200_000)]))
    actual = make_documents_df(spark, rows).select("doc_id", word_count()).collect()
    assert dict(actual) == {doc_id: len(tokenize(text)) for doc_id, text in rows}


def test_redistributes_excess_until_no_source_exceeds_its_limit(spark):
    rows = [
        (1, "a", 10),
        (2, "b", 200),
        (3, "c", 390),
        (4, "d", 300),
        (5, "empty", None),
        (6, "unweighted", 100),
    ]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SIZES_SCHEMA),
        weights(spark, a=9, b=2, c=2, d=1, empty=5),
        [1.5, 9],
        2,
    )
    targets = {(row.budget, row.source): row.target for row in plan_df.collect()}
    sources = ["a", "b", "c", "d", "empty", "unweighted"]
    assert [targets[1.5, source] for source in sources] == pytest.approx(
        [20, 400, 720, 360, 0, 0]
    )
    assert [targets[9, source] for source in sources] == [20, 400, 780, 600, 0, 0]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_nested_budgets_are_met_within_half_a_document(
    spark, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_CONF: broadcast_limit})
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["hot", "hot", "hot", "a", None]), rng.randrange(40))
        for n in range(20_000)
    ]
    sizes_df = spark.createDataFrame(rows, SIZES_SCHEMA)
    plan_df = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, [3, 1, 2]), [0.2, 0.7, 1.5], 2
    )

    previous_copies = Counter()
    for budget in (0.2, 0.7, 1.5):
        mixed_rows = with_copy_counts(
            sizes_df, plan_df.filter(F.col("budget") == budget)
        ).collect()
        sampled_sizes, targets = Counter(), {
            row.source: row.target for row in mixed_rows
        }
        for row in mixed_rows:
            sampled_sizes[row.source] += row.size * row.copies
            assert previous_copies[row.doc_id] <= row.copies <= 2
            previous_copies[row.doc_id] = row.copies
        assert len(mixed_rows) == len(rows)
        assert sum(targets.values()) == pytest.approx(
            budget * sum(size for _, _, size in rows)
        )
        assert all(
            abs(sampled_sizes[source] - target) <= 20
            for source, target in targets.items()
        )


def test_mix_repeats_rows_unchanged_regardless_of_partitioning(spark):
    rows = [(n, "ab"[n % 2], 5) for n in range(50)] + [(None, "a", 5), (3, "b", 5)]
    docs_df = spark.createDataFrame(rows, SIZES_SCHEMA).withColumns(
        {name: F.lit("own") for name in ("copies", "row", "draw")}
    )
    first_mix, second_mix = (
        apply_mix(
            docs_df,
            plan_mix(docs_df.repartition(n), weights(spark, a=1, b=3), [1.0], 2),
        ).collect()
        for n in (1, 5)
    )
    assert Counter(first_mix) == Counter(second_mix)
    assert set(first_mix) <= set(docs_df.collect())
    assert Counter(row.source for row in first_mix) == pytest.approx(
        {"a": 13, "b": 39}, abs=1
    )


def test_empty_input_returns_empty_mix(spark):
    sizes_df = spark.createDataFrame([], SIZES_SCHEMA)
    assert (
        apply_mix(
            sizes_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1]), [1.5], 2)
        ).count()
        == 0
    )
