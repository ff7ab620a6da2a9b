"""Convert raw documents into packed training sequences using the operators in :mod:`tallybox.llm`.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. Usage::

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.llm import queries
from tallybox.llm.mixing import apply_mix
from tallybox.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallybox.llm.quality import filter_high_quality
from tallybox.llm.substrings import remove_repeated_passages
from tallybox.scratch import store
from tallybox.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    return filter_high_quality(
        docs,
        queries.fit_standard_quality_model(
            docs, queries.read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% similarity on 5-word shingles, keeping the lowest ID per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 or more words, and drop documents that become empty as a result."""
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row")), window=50
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return (
        cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice appears in two rows."""
    return apply_mix(docs, queries.plan_standard_mix(queries.compute_word_counts(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece with its token IDs."""
    return queries.build_standard_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared checkpoint directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
