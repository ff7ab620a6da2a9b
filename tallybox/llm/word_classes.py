"""Word classes for a class-based language model, built by exchange clustering over corpus bigrams.

Reassigning a very frequent word changes the best class for all other words, so those words are exchanged
sequentially, using a bounded count matrix in which the remaining words are grouped by suffix. Reassigning
a less frequent word has little effect, so those are then exchanged in parallel across tasks. Words too rare
to cluster by their own contexts keep the class of their suffix, so even unseen words get a class.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybox.llm.batches import (
    broadcast,
    group_batches_by_key,
    rebatch_by_text_size,
    columns,
    buffer_parts,
    to_list_array,
    find_run_starts,
)
from tallybox.llm.exchange import (
    BOUNDARY,
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
)
from tallybox.llm.words import lookup_word_indices, split_words
from tallybox.sizing import get_shuffle_partitions

# End-of-text token. It cannot collide with a word.
END_TOKEN = " "

_SUFFIX_CHARS = 3
# Longer words are classified by suffix regardless of frequency, which bounds the size of the class table.
_MAX_CLUSTERED_WORD_BYTES = 64
_MAX_BUFFERED_CONTEXTS = 2**22
_WORDS_PER_TASK = 2**14
_WORDS_PER_BATCH = 2**18

_CellIndexer = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


class ClusteringConfig(NamedTuple):
    """Word clustering parameters.

    The ``n_leading`` most frequent words and ``n_endings`` most frequent suffixes are exchanged sequentially
    for at most ``leading_sweeps`` iterations. Then ``parallel_sweeps`` iterations, each costing two passes
    over the corpus, assign the remaining words that occur at least ``min_count`` times. ``max_words`` caps
    the size of the broadcast class table.
    """

    n_classes: int = 64
    n_leading: int = 1536
    n_endings: int = 512
    leading_sweeps: int = 8
    parallel_sweeps: int = 1
    min_count: int = 20
    max_words: int = 1_000_000


class Tokens(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each token's index into it, and the text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Split each text into ASCII-lowercased words and append :data:`END_TOKEN`."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary, codes = words.encoded()
    return Tokens(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
        np.insert(codes, words.offsets[1:], len(vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def preceding_classes(classes: np.ndarray) -> np.ndarray:
    """Return the previous class for each token. The first word of a text follows the boundary class."""
    return np.concatenate([[BOUNDARY], classes[:-1]])


class WordClasses(NamedTuple):
    """Class assignments per *unit*, ordered as: end token, ``words``, ``endings``, catch-all for other words."""

    words: pa.Array
    endings: pa.Array
    unit_classes: np.ndarray

    def units_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the unit index of each token. Tokens must be distinct."""
        word_indices = lookup_word_indices(self.words, tokens)
        suffix_indices = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -_SUFFIX_CHARS), value_set=self.endings
        )
        fallback_indices = (
            len(self.words) + suffix_indices.fill_null(len(self.endings)).to_numpy()
        )
        is_end = pc.equal(tokens, END_TOKEN).to_numpy(zero_copy_only=False)
        return np.where(
            is_end,
            BOUNDARY,
            1 + np.where(word_indices >= 0, word_indices, fallback_indices),
        )

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the class of each token. Tokens must be distinct."""
        return self.unit_classes[self.units_of(tokens)]


def cluster_words(
    texts: DataFrame, vocabulary: DataFrame, config: ClusteringConfig
) -> tuple[WordClasses, np.ndarray]:
    """Return word classes and class transition counts for ``texts``. ``vocabulary`` holds its token counts."""
    words = vocabulary.filter(F.col("word") != END_TOKEN)
    eligible_words = words.filter(F.octet_length("word") <= _MAX_CLUSTERED_WORD_BYTES)
    top_words = _get_most_frequent(eligible_words, config.n_leading)
    suffix = F.right("word", F.lit(_SUFFIX_CHARS)).alias("word")
    remaining_words = words.filter(~F.col("word").isin(top_words.to_pylist()))
    suffixes = _get_most_frequent(
        remaining_words.groupBy(suffix).agg(F.sum("count").alias("count")),
        config.n_endings,
    )

    n_units = len(top_words) + len(suffixes) + 2
    unit_bigrams = _count_transitions(
        texts, WordClasses(top_words, suffixes, np.arange(n_units)), n_units
    )
    classes = WordClasses(
        top_words,
        suffixes,
        exchange_classes(unit_bigrams, config.n_classes, config.leading_sweeps),
    )
    transitions = count_class_bigrams(
        unit_bigrams, classes.unit_classes, config.n_classes
    )

    tail_words = _get_most_frequent(
        eligible_words.filter(F.col("count") >= config.min_count), config.max_words
    )[len(top_words) :]
    if len(tail_words):
        tail_units = range(1 + len(top_words), 1 + len(top_words) + len(tail_words))
        unit_classes = np.insert(
            classes.unit_classes, tail_units.start, classes.of(tail_words)
        )
        classes = WordClasses(
            pa.concat_arrays([top_words, tail_words]), suffixes, unit_classes
        )
        for _ in range(config.parallel_sweeps):
            classes = _exchange_in_parallel(texts, classes, transitions, tail_units)
            transitions = _count_transitions(texts, classes, config.n_classes)
    return classes, transitions


def class_sizes(
    vocabulary: DataFrame, classes: WordClasses, n_classes: int
) -> np.ndarray:
    """Count the distinct tokens in each class."""
    broadcast_classes = broadcast(vocabulary.sparkSession, classes)

    def iter_class_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in buffer_parts(batches, _WORDS_PER_BATCH):
            yield broadcast_classes.value.of(
                pa.concat_batches(chunk)["word"].cast(pa.string())
            )

    return _histogram(vocabulary.select("word"), iter_class_ids, n_classes)


def _get_most_frequent(counts: DataFrame, n: int) -> pa.Array:
    table = counts.orderBy(F.desc("count"), "word").limit(n).toArrow()
    return table["word"].cast(pa.string()).combine_chunks()


def _count_transitions(
    texts: DataFrame, classes: WordClasses, n_classes: int
) -> np.ndarray:
    broadcast_classes = broadcast(texts.sparkSession, classes)

    def iter_transition_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in rebatch_by_text_size(batches):
            tokens = tokenize_texts(batch["text"])
            class_ids = broadcast_classes.value.of(tokens.vocabulary)[tokens.codes]
            yield preceding_classes(class_ids) * n_classes + class_ids

    return _histogram(texts, iter_transition_indices, n_classes**2).reshape(
        n_classes, n_classes
    )


def _histogram(df: DataFrame, cell_indexer: _CellIndexer, n_cells: int) -> np.ndarray:
    """Count the occurrences of each index in ``range(n_cells)`` that ``cell_indexer`` yields for ``df``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for indices in cell_indexer(batches):
            np.add.at(counts, indices, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    totals = (
        df.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    histogram = np.zeros(n_cells)
    nonzero_cells, counts = columns(totals.toArrow(), "cell", "count")
    histogram[nonzero_cells] = counts
    return histogram


def _exchange_in_parallel(
    texts: DataFrame, classes: WordClasses, transitions: np.ndarray, unit_range: range
) -> WordClasses:
    """Reassign each unit in ``unit_range`` to the class that best fits its left and right context classes.

    Units are partitioned round-robin into groups, and one task sums the context counts of each group.
    """
    broadcast_classes = broadcast(texts.sparkSession, classes)
    n_classes = len(transitions)
    n_groups = max(
        math.ceil(len(unit_range) / _WORDS_PER_TASK),
        min(len(unit_range), get_shuffle_partitions(texts.sparkSession)),
    )
    shape = math.ceil(len(unit_range) / n_groups), 2, n_classes
    cells_per_group = math.prod(shape)

    def get_context_indices(batch: pa.RecordBatch) -> np.ndarray:
        tokens = tokenize_texts(batch["text"])
        units = broadcast_classes.value.units_of(tokens.vocabulary)[tokens.codes]
        token_indices = np.flatnonzero(
            (units >= unit_range.start) & (units < unit_range.stop)
        )
        row, group = np.divmod(units[token_indices] - unit_range.start, n_groups)
        left_classes, right_classes = (
            broadcast_classes.value.unit_classes[units[token_indices + shift]]
            for shift in (-1, 1)
        )
        base_index = group * cells_per_group + row * 2 * n_classes
        return np.concatenate(
            [base_index + left_classes, base_index + n_classes + right_classes]
        )

    def build_count_batch(buffered_indices: list[np.ndarray]) -> pa.RecordBatch:
        indices = np.sort(np.concatenate(buffered_indices))
        run_starts = find_run_starts(indices)
        groups, cells = np.divmod(indices[run_starts], cells_per_group)
        offsets = np.append(find_run_starts(groups), len(groups))
        list_columns = {
            "cells": cells,
            "counts": np.diff(run_starts, append=len(indices)),
        }
        list_columns = {
            name: to_list_array(values.astype(np.int32), offsets)
            for name, values in list_columns.items()
        }
        return pa.record_batch(
            {"group": groups[offsets[:-1]].astype(np.int32), **list_columns}
        )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            build_count_batch,
            buffer_parts(
                map(get_context_indices, rebatch_by_text_size(batches)),
                _MAX_BUFFERED_CONTEXTS,
            ),
        )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_batches in group_batches_by_key(batches, "group"):
            context_counts = np.zeros(cells_per_group, np.int64)
            for batch in group_batches:
                cells, counts = (
                    batch[name].flatten().to_numpy().astype(np.int64)
                    for name in ("cells", "counts")
                )
                np.add.at(context_counts, cells, counts)
            units = np.array(unit_range[batch["group"][0].as_py() :: n_groups])
            left_counts, right_counts = context_counts.reshape(shape)[
                : len(units)
            ].swapaxes(0, 1)
            yield pa.record_batch(
                {
                    "unit": units,
                    "class": find_best_classes(left_counts, right_counts, transitions),
                }
            )

    partial_counts = texts.mapInArrow(
        count_contexts, "group int, cells array<int>, counts array<int>"
    )
    assignments = partial_counts.repartitionById(n_groups, "group").mapInArrow(
        assign_classes, "unit bigint, class bigint"
    )
    unit_classes = classes.unit_classes.copy()
    units, best_classes = columns(assignments.toArrow(), "unit", "class")
    unit_classes[units] = best_classes
    return classes._replace(unit_classes=unit_classes)
