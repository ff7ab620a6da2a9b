"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallybox.llm import queries, queries_sql
from tallybox.scratch import store
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, tokenize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.near_duplicates,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="near_duplicates",
        ),
        pytest.param(
            queries.exact_neighbours,
            queries_sql.EXACT_NEIGHBOURS,
            id="exact_neighbours",
        ),
        pytest.param(
            queries.repeated_passages,
            queries_sql.REPEATED_PASSAGES,
            id="repeated_passages",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    actual_df = query(spark, corpus_dir)
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_quality_model_accuracy_on_held_out_labels(spark, corpus_dir):
    scored_df = queries.quality_scores(spark, corpus_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    accuracies = (
        labelled_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(accuracies) == 2 and all(accuracy >= 0.95 for _, accuracy in accuracies)


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    held_out_df = queries.class_model_scores(spark, corpus_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def test_recall_against_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[n], neighbour_id)
        for n in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-scores[n])[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.approximate_neighbours(spark, corpus_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.97 * len(expected)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Synthetic data: low-quality texts are uppercase with exclamation marks, and two documents share a passage.
    passage = random_text(1000, 60)
    texts = {
        n: (
            random_text(n, 150)
            if n % 4
            else random_text(n, 150).upper().replace(" ", "!! ")
        )
        for n in range(80)
    }
    texts |= {
        100: texts[1],
        101: f"{texts[2]} again",
        102: f"{random_text(102, 99)} {passage}",
    }
    texts |= {
        103: f"{passage} {random_text(103, 99)}",
        None: random_text(104, 150),
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
        for n, text in texts.items()
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(80)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    conflicting_columns = {
        name: F.lit("own")
        for name in ("score", "kept", "n_words", "size", "copies", "row", "start")
    }
    docs_df = spark.createDataFrame([*rows, rows[3]], DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, packed = stage_outputs

    assert {row.doc_id for row in filtered if row.doc_id in range(80)} == {
        n for n in range(80) if n % 4
    }
    assert Counter(row.doc_id for row in filtered) - Counter(
        row.doc_id for row in deduplicated
    ) == {3: 1, 100: 1, 101: 1}
    changed_rows = {row.doc_id: row for row in set(trimmed) - set(deduplicated)}
    assert {n: tokenize(row.text) for n, row in changed_rows.items()} == {
        n: tokenize(random_text(n, 99)) for n in (102, 103)
    }
    assert all(row.n_chars == len(row.text) for row in changed_rows.values())
    assert set(mixed) <= set(trimmed)
    word_counts = [
        sum(len(tokenize(row.text)) for row in stage_rows)
        for stage_rows in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=3 * 75)
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
