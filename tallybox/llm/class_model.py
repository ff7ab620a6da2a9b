"""A class-based bigram language model (Brown et al., 1992) for scoring documents by perplexity.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Each text is tokenized into ASCII-lowercased words followed by one end-of-text token. Every distinct token in
the corpus is counted in a table that is never collected to the driver. For class assignment, see
:mod:`tallybox.llm.word_classes`.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallybox.llm.batches import broadcast, rebatch_by_text_size, limit_batches
from tallybox.llm.word_classes import (
    ClusteringConfig,
    WordClasses,
    class_sizes,
    cluster_words,
    preceding_classes,
    tokenize_texts,
)
from tallybox.llm.words import select_id_and_text, lookup_word_indices, sanitized_text
from tallybox.scratch import store
from tallybox.sizing import get_shuffle_partitions

_MAX_BUFFERED_WORDS = 2**19

_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


class ClassCounts(NamedTuple):
    """The bounded-size part of a model: word classes, class bigram counts and distinct word counts per class."""

    classes: WordClasses
    transitions: np.ndarray
    distinct_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transitions.sum())

    def log_transitions(self) -> np.ndarray:
        """Return log10 P(column class | row class), Witten-Bell interpolated with the class unigram frequencies."""
        frequencies = self.transitions.sum(axis=0) + 1
        n_successors = np.maximum(np.count_nonzero(self.transitions, axis=1), 1)[
            :, None
        ]
        smoothed = self.transitions + n_successors * frequencies / frequencies.sum()
        return np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))

    def log_emissions(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return log10 P(word | class) with add-one smoothing, reserving one unknown word per class."""
        return np.log10(
            (counts + 1)
            / (self.transitions.sum(axis=0) + self.distinct_words + 1)[classes]
        )


class ClassModel(NamedTuple):
    """A fitted model. ``vocabulary`` holds the ``count`` of each ``word`` and is read from shared storage."""

    vocabulary: DataFrame
    counts: ClassCounts


def fit_class_model(
    docs: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> ClassModel:
    """Fit the model on the full ``text`` of every row, including duplicates.

    An empty text counts as one end-of-text token. An empty input produces an empty vocabulary.
    """
    if config.n_classes < 2:
        raise ValueError(
            "n_classes must be at least 2, since the end of a text has a class of its own"
        )
    limit_batches(docs.sparkSession)
    texts = docs.select(sanitized_text())
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count bigint")
    vocabulary = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    classes, transitions = cluster_words(texts, vocabulary, config)
    sizes = class_sizes(vocabulary, classes, config.n_classes)
    return ClassModel(vocabulary, ClassCounts(classes, transitions, sizes))


def score_documents(
    docs: DataFrame, model: ClassModel, block_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under an
    add-one unigram model with the same counts. ``n_known`` is the number of in-vocabulary tokens. An empty text
    is scored as a single end-of-text token. Ids may be null or duplicated.

    Documents are hash-partitioned into blocks of about ``block_bytes``, and each block's distinct words are
    joined to the vocabulary. This avoids loading the full vocabulary in any task and join skew from frequent words.
    """
    limit_batches(docs.sparkSession)
    texts = select_id_and_text(docs)
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 16))).first()[0]
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = texts.withColumn("block", block_id).repartitionById(n_blocks, "block")
    broadcast_counts = broadcast(docs.sparkSession, model.counts)

    def extract_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            for words in _count_tokens(itertools.chain([first_batch], batches)):
                yield pa.record_batch(
                    {
                        "asker": pa.repeat(first_batch["block"][0], len(words)),
                        "word": words["word"],
                    }
                )

    def score_block(rows: pa.Table, word_counts: pa.Table) -> pa.Table:
        scored = (
            _score_batch(batch, word_counts, broadcast_counts.value)
            for batch in rebatch_by_text_size(rows.to_batches())
        )
        return pa.Table.from_batches(scored, _SCORES_SCHEMA)

    block_vocab = blocks.mapInArrow(extract_block_words, "asker int, word string").join(
        model.vocabulary, "word"
    )
    grouped_vocab = block_vocab.repartitionById(n_blocks, "asker").groupBy("asker")
    scores = (
        blocks.groupBy("block")
        .cogroup(grouped_vocab)
        .applyInArrow(score_block, from_arrow_schema(_SCORES_SCHEMA))
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partial ``count`` per ``word``, pre-aggregated in a bounded buffer to limit task memory."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables).combine_chunks()
        words = table["word"].chunk(0).dictionary_encode()
        counts = np.bincount(
            words.indices.to_numpy(), table["count"].to_numpy()
        ).astype(np.int64)
        return pa.table({"word": words.dictionary, "count": counts})

    buffer = []
    for batch in rebatch_by_text_size(batches):
        tokens = tokenize_texts(batch["text"])
        buffer.append(
            pa.table({"word": tokens.vocabulary, "count": np.bincount(tokens.codes)})
        )
        if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_WORDS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_WORDS:
                yield from buffer.pop().to_batches(_MAX_BUFFERED_WORDS // 8)
    if buffer:
        yield from merge_counts(buffer).to_batches(_MAX_BUFFERED_WORDS // 8)


def _score_batch(
    batch: pa.RecordBatch, word_counts: pa.Table, model: ClassCounts
) -> pa.RecordBatch:
    vocabulary, codes, offsets = tokenize_texts(batch["text"])
    # Out-of-vocabulary words have index -1, which selects the appended zero count.
    counts = np.append(word_counts["count"].to_numpy(), 0)[
        lookup_word_indices(word_counts["word"].cast(pa.string()), vocabulary)
    ]
    classes = model.classes.of(vocabulary)
    token_classes = classes[codes]
    unigram_scores = np.log10(
        (counts + 1) / (model.n_tokens + model.distinct_words.sum() + 1)
    )
    bigram_scores = (
        model.log_transitions()[preceding_classes(token_classes), token_classes]
        + model.log_emissions(classes, counts)[codes]
    )
    token_metrics = [
        (counts > 0).astype(np.int64)[codes],
        unigram_scores[codes],
        bigram_scores,
    ]
    doc_totals = [np.add.reduceat(values, offsets[:-1]) for values in token_metrics]
    return pa.record_batch(
        [batch["doc_id"], np.diff(offsets), *doc_totals], schema=_SCORES_SCHEMA
    )
