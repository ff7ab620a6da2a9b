"""Text quality classifier: a support vector machine on Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count
ratio between high-quality and low-quality texts, and a linear model with hinge loss is fitted to the
scaled vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallybox.llm.batches import (
    broadcast,
    rebatch_by_text_size,
    distinct,
    limit_batches,
    to_list_array,
    lengths_to_offsets,
    map_texts,
)
from tallybox.llm.words import (
    hash_ngrams,
    hash_strings,
    select_id_and_text,
    mix_hashes,
    split_words,
    sanitized_text,
)

_FEATURE_BITS = 20
_N_FEATURES = 1 << _FEATURE_BITS

# A word shape is the word's first byte and last two bytes, with letters and digits mapped to their character class.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")

# Sigmoid slope that maps margins of +1 and -1 to scores of about 0.95 and 0.05.
_SCORE_SLOPE = 3.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


class BinaryFeatures(NamedTuple):
    """Distinct feature indices per text in CSR layout: text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    offsets: np.ndarray


class QualityModel(NamedTuple):
    """A fitted classifier. Its size is 8 MiB regardless of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, where 0.5 is the decision boundary."""
        features, offsets = extract_features(texts)
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        dot_products = np.add.reduceat(values * self.weights[features], offsets[:-1])
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return 0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * margins)


def extract_features(texts: pa.Array) -> BinaryFeatures:
    """Extract hashed unigrams and bigrams of words and word shapes, plus two document-level features.

    Every text gets a bucketed length and a bucketed ratio of distinct word bigrams, which an n-gram set
    cannot capture. A word that repeats the previous word gets a separate shape hash.
    """
    words = split_words(texts)
    vocabulary, codes = words.encoded()
    row_keys = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_FEATURE_BITS)
    word_row_keys = np.repeat(row_keys[:-1], words.counts)
    is_same_text = word_row_keys[:-1] == word_row_keys[1:]

    def build_keys(prefixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return distinct(prefixes | hashes >> np.uint64(64 - _FEATURE_BITS))

    shapes = _shape_hashes(vocabulary)[codes]
    repeat_indices = np.flatnonzero(is_same_text & (codes[1:] == codes[:-1])) + 1
    shapes[repeat_indices] = mix_hashes(shapes[repeat_indices])
    key_arrays = []
    for hashes in (shapes, hash_strings(vocabulary)[codes]):
        key_arrays += [
            build_keys(word_row_keys, hashes),
            build_keys(
                word_row_keys[1:][is_same_text], hash_ngrams(hashes, 2)[is_same_text]
            ),
        ]
    bigram_diversity = (
        10
        * np.diff(np.searchsorted(key_arrays[-1], row_keys))
        // np.maximum(words.counts - 1, 1)
    )
    for feature_type, buckets in enumerate(
        (2 * np.log2(words.counts + 1), np.minimum(bigram_diversity, 9)), start=1
    ):
        key_arrays.append(
            build_keys(
                row_keys[:-1],
                mix_hashes(buckets.astype(np.uint64) + np.uint64(feature_type << 32)),
            )
        )
    keys = distinct(np.concatenate(key_arrays))
    return BinaryFeatures(
        (keys & np.uint64(_N_FEATURES - 1)).astype(np.int32),
        np.searchsorted(keys, row_keys),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_example_bytes: int = 32 * 2**20,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to documents whose ``doc_id`` has a ``label`` of 1 (high quality) or 0 in ``labels``.

    Training uses a hash-based sample of whole texts, limited to ``max_examples`` texts and
    ``max_example_bytes`` in total. ``cost`` weights the hinge loss relative to the L2 penalty.
    Other labels and null ids are ignored, duplicate rows count once, and conflicting labels for an id resolve
    to the minimum. With a single class the model always predicts that class; with no examples it scores 0.5.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield batch.drop_columns("text").append_column(
                "features", to_list_array(*extract_features(batch["text"]))
            )

    limit_batches(docs.sparkSession)
    sample = _sample_training_data(
        select_id_and_text(docs), labels, max_examples, max_example_bytes, seed
    )
    table = sample.mapInArrow(
        featurise, "draw bigint, label int, features array<int>"
    ).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    rows = [features.values.to_numpy() for features in table["features"]]
    examples = [rows[i] for i in order]
    signs = 2.0 * table["label"].to_numpy()[order] - 1

    if len(set(signs)) < 2:
        zeros = np.zeros(_N_FEATURES, np.float32)
        return QualityModel(zeros, zeros, float(signs[:1].sum()))
    ratios = log_count_ratios(examples, signs)
    weights, bias = dual_coordinate_descent(examples, signs, ratios, cost, seed)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` for each full text, including empty ones, and ``predicted`` (1 if ``score >= 0.5``, else 0).

    The score depends only on the text. It is a monotonic function of the margin, not a probability.
    No shuffle is required.
    """
    limit_batches(docs.sparkSession)
    broadcast_model = broadcast(docs.sparkSession, model)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_texts(batches, broadcast_model.value.scores, pa.float64())

    # Mark the UDF as nondeterministic so that a downstream filter on the score does not evaluate it again.
    scored = docs.withColumn("score", score.asNondeterministic()(sanitized_text()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_high_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that the model classifies as high quality, unchanged."""
    scored = with_quality_scores(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter("predicted = 1").select("row.*")


def log_count_ratios(examples: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive versus negative examples.

    Smoothing pseudo-counts are proportional to class size, so an unseen feature has a log ratio of zero.
    """
    counts = {sign: np.zeros(_N_FEATURES) for sign in (1, -1)}
    for features, sign in zip(examples, signs):
        counts[sign][features] += 1
    class_sizes = {sign: np.count_nonzero(signs == sign) for sign in counts}
    pos_freq, neg_freq = (
        counts[sign] / class_sizes[sign] + 1 / min(class_sizes.values())
        for sign in counts
    )
    return np.log(pos_freq / neg_freq)


def dual_coordinate_descent(
    examples: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|weights|^2 + bias^2) / 2 + cost * hinge loss`` over the scaled, L2-normalised examples."""
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(examples))
    norms = [np.linalg.norm(ratios[features]) for features in examples]
    rng = np.random.default_rng(seed)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            features, sign = examples[i], signs[i]
            vector = ratios[features] / (norms[i] or 1)
            gradient = sign * (weights[features] @ vector + bias) - 1
            curvature = 2 if norms[i] else 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * sign * vector
                bias += step * sign
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy())
    word_bytes = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.zeros(len(vocabulary), np.uint64)
    for byte_indices in (first, np.maximum(first, last - 1), last):
        shapes = shapes << np.uint64(8) | _BYTE_SHAPES[word_bytes[byte_indices]]
    return mix_hashes(shapes)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample ``draw``, ``label`` and ``text`` rows by hash and size, so that only the selected texts are shuffled."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    hashed_docs = docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    candidates = (
        hashed_docs.select("doc_id", "draw", F.octet_length("text").alias("n_bytes"))
        .join(doc_labels, "doc_id")
        .distinct()
    )
    sampled_rows = []
    for row in candidates.orderBy("draw").limit(max_rows).collect():
        if row.n_bytes <= max_bytes:
            max_bytes -= row.n_bytes
            sampled_rows.append({"draw": row.draw, "label": row.label})
    table = pa.Table.from_pylist(
        sampled_rows, pa.schema({"draw": pa.int64(), "label": pa.int32()})
    )
    texts = hashed_docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(table)), "draw"
    )
    return texts.select("draw", "label", "text").dropDuplicates(["draw"])
