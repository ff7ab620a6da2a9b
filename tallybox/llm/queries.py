"""Queries that run the LLM operators with production parameters on the full tables of a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``), ``labels.parquet`` (``doc_id``,
``quality``) and ``embeddings.parquet`` (``vec_id``, ``embedding``). Tokenizers are loaded from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybox.llm.class_model import fit_class_model, score_documents
from tallybox.llm.collision_search import nearest_neighbours
from tallybox.llm.exact_search import top_inner_products
from tallybox.llm.mixing import assign_cyclic_weights, plan_mix, with_copy_counts
from tallybox.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tallybox.llm.packing import pack_sequences, explode_pieces
from tallybox.llm.quality import QualityModel, fit_quality_model, with_quality_scores
from tallybox.llm.substrings import remove_repeated_passages
from tallybox.llm.token_counts import with_token_counts
from tallybox.llm.token_files import read_token_files, write_token_files
from tallybox.llm.tokenizing import load_tokenizer
from tallybox.llm.words import single_spaced_text, word_count
from tallybox.scratch import store
from tallybox.session import new_run_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LENGTH = 4096
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` (cast to string) modulo ``n_folds`` equals ``fold``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and word count (``size``), materialized so the texts are scanned only once."""
    return store(docs.select("doc_id", "source", word_count().alias("size")), "sizes")


def plan_standard_mix(word_counts: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 150% of all words, cyclic 3:1:2 source weights and at most two epochs per source."""
    return plan_mix(
        word_counts,
        assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_EPOCHS,
    )


def fit_standard_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the ``quality`` classifier, holding out a third of the labels for evaluation."""
    return fit_quality_model(
        docs, labels.filter(~in_fold(1, 3)).selectExpr("doc_id", "quality AS label")
    )


def build_standard_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids and their checksum."""
    sequences = pack_sequences(
        docs, load_tokenizer(TRAINING_TOKENIZER), end_id=2, length=CONTEXT_LENGTH
    )
    return explode_pieces(sequences).withColumn("ids_crc32", F.crc32("token_ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, including repeats."""
    word_counts = compute_word_counts(read_corpus_table(spark, data_dir, "documents"))
    mixed = with_copy_counts(word_counts, plan_standard_mix(word_counts))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_standard_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return with_quality_scores(docs, model).select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, read them back and return each one's position and checksum."""
    folder = new_run_folder(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, folder, load_tokenizer(TRAINING_TOKENIZER), end_id=1)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a class model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_class_model(docs.filter(~in_fold(2, 7)))
    return score_documents(docs, model).select(
        "doc_id",
        in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(percent=85, shingle_words=5))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th vector by integer inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th vector by collision counting, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = with_token_counts(docs, load_tokenizer(COUNTING_TOKENIZER))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a SHA-256 digest of the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs, window=35)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced_text(), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = build_standard_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
