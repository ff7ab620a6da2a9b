"""Executor-side logic for :mod:`tallybox.llm.substrings`: anchor selection, segment extraction and matching.

A *passage* is a slice of a document, described by the document's ``key`` and ``tag``, the slice's word
offset (``start``) and its ``text``. A window is identified by its starting word offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybox.llm.automaton import SuffixAutomaton
from tallybox.llm.batches import rebatch_by_text_size, concat_ranges, find_run_starts
from tallybox.llm.words import Words, doubling_steps, hash_ngrams, split_words

PASSAGE_KEY = ["key", "tag", "start"]
_PASSAGE_KEY_SCHEMA = "key bigint, tag int, start int"
RUN_SCHEMA = f"{_PASSAGE_KEY_SCHEMA}, anchor bigint, first int, n_windows int"
SEGMENT_SCHEMA = f"{_PASSAGE_KEY_SCHEMA}, n_words int, text string, owner bigint, is_reference boolean"
# The text is null for spans to remove and non-null for passages that need another round.
MATCH_SCHEMA = f"{_PASSAGE_KEY_SCHEMA}, n_words int, text string"

_POSITION_MASK = np.uint64(2**32 - 1)


def anchor_runs(
    passages: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the n-gram with the smallest hash, taking the leftmost on ties.
    It depends only on the words in the window, so identical windows have identical anchors.
    """
    for batch in rebatch_by_text_size(passages):
        words = split_words(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
        minimizers = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        for step in doubling_steps(window - anchor_words + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_starts = _window_starts(words, window)
        anchor_positions = (minimizers[window_starts] & _POSITION_MASK).astype(np.int64)
        run_starts = find_run_starts(anchor_positions)
        row_indices = (
            np.searchsorted(words.offsets, window_starts[run_starts], side="right") - 1
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in PASSAGE_KEY},
                "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
                "first": (
                    window_starts[run_starts] - words.offsets[row_indices]
                ).astype(np.int32),
                "n_windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
            }
        )


def stretches(
    passages: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract each passage's ``runs`` as segments, merging adjacent runs with equal ``owner`` and ``is_reference``."""
    for batch in rebatch_by_text_size(passages):
        texts = _Passages(batch, window)
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        starts = (
            texts.words.offsets[pc.list_parent_indices(batch["runs"]).to_numpy()]
            + runs["first"].to_numpy()
        )
        run_lengths = runs["n_windows"].to_numpy()
        owners = runs["owner"].to_numpy()
        is_reference = runs["is_reference"].to_numpy(zero_copy_only=False)
        group_starts = find_run_starts(
            starts - np.cumsum(run_lengths) + run_lengths, owners, is_reference
        )
        segments = texts.part(
            starts[group_starts],
            np.add.reduceat(run_lengths, group_starts),
            with_text=True,
        )
        for name in ("owner", "is_reference"):
            segments = segments.append_column(name, runs[name].take(group_starts))
        yield segments


class ReferenceShard:
    """Reference passages and their suffix automaton. Matching does not mutate the shard."""

    def __init__(self, reference: pa.RecordBatch, window: int):
        self._reference = _Passages(reference, window)
        self._window = window
        self._automaton = SuffixAutomaton(self._reference.words)

    def inner_findings(self) -> pa.RecordBatch:
        """Return the spans that occur more than once within the reference."""
        lengths, earlier_ends = self._automaton.repeats
        ends = np.flatnonzero(lengths >= self._window)
        return self._reference.covered(
            np.union1d(ends, earlier_ends[ends]) - self._window + 1
        )

    def findings(self, probe_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the maximal matching spans of at least one window, on both the probe and reference sides.

        Unmatched windows are also yielded, as passages, because they may still duplicate each other.
        """
        texts = _Passages(probe_batch, self._window)
        lengths, reference_ends = self._automaton.match(texts.words)
        window_starts = _window_starts(texts.words, self._window)
        ends = window_starts + self._window - 1
        is_match = lengths[ends] >= self._window
        yield texts.covered(window_starts[is_match])
        yield self._reference.covered(
            np.flatnonzero(np.bincount(reference_ends[ends[is_match]]))
            - self._window
            + 1
        )
        yield texts.covered(window_starts[~is_match], with_text=True)


class _Passages:
    def __init__(self, batch: pa.RecordBatch, window: int):
        self.words = split_words(batch["text"])
        self._keys = batch.select(PASSAGE_KEY)
        self._window = window

    def covered(
        self, window_starts: np.ndarray, with_text: bool = False
    ) -> pa.RecordBatch:
        """Return one span per run of consecutive windows. ``window_starts`` must be in ascending order."""
        run_starts = find_run_starts(window_starts - np.arange(len(window_starts)))
        return self.part(
            window_starts[run_starts],
            np.diff(run_starts, append=len(window_starts)),
            with_text,
        )

    def part(
        self, starts: np.ndarray, n_windows: np.ndarray, with_text: bool
    ) -> pa.RecordBatch:
        """Return the spans that begin at ``starts`` and cover exactly ``n_windows`` windows each."""
        row_indices = np.searchsorted(self.words.offsets, starts, side="right") - 1
        keys = self._keys.take(row_indices)
        n_words = n_windows + self._window - 1
        return pa.record_batch(
            {
                "key": keys["key"],
                "tag": keys["tag"],
                "start": (
                    keys["start"].to_numpy() + starts - self.words.offsets[row_indices]
                ).astype(np.int32),
                "n_words": n_words.astype(np.int32),
                "text": (
                    self.words.joined(starts, n_words)
                    if with_text
                    else pa.nulls(len(row_indices), pa.string())
                ),
            }
        )


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Return each window's start offset in the flattened words. Windows never cross text boundaries."""
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
