"""Executor-side wrappers for Hugging Face tokenizers (``.json``) and SentencePiece models (``.model``).

No BOS, EOS or padding tokens are added and nothing is truncated. Special tokens inside a text follow
the underlying library's default behaviour.
"""

import abc
import itertools
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallybox.llm.batches import (
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from tallybox.llm.words import lookup_word_indices, split_words

# Token ids are passed between operators as a binary column of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The tokenizer libraries use about 100 times the input text size in memory.
CHUNK_CHARS = 8192
BATCH_BYTES = 128 * 2**10

# Each DocumentEncoder call scans the word cache once, so use large slices to amortize the cost.
ENCODE_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 48 * 2**20

# Chunking and per-word encoding are enabled only if they reproduce the library's token ids for this text.
_PROBE_TEXT = "It's 12 345.67 km,  isn't it ?\nOf the\tÉTÉ é ́x ΟΔΟΣ  \n\n  漢字 かな 🙂 a  b ▁ c <s> 'll -- \r\n end "


class Tokenizer(abc.ABC):
    """Encodes whole texts of any length, in batches of bounded size."""

    # Matches a safe split point at a space. The matched text is excluded from both chunks.
    _boundary: re.Pattern

    def __init__(self, vocabulary_size: int):
        self.vocabulary_size = vocabulary_size
        self._may_cut = self._same_ids(self._boundary.split(_PROBE_TEXT))

    @abc.abstractmethod
    def _ids(self, texts: list[str]) -> Sequence[list[int]]:
        """Encode the texts in a single call to the underlying library."""

    def lengths(
        self,
        texts: pa.Array,
        chunk_chars: int = CHUNK_CHARS,
        batch_bytes: int = BATCH_BYTES,
    ) -> np.ndarray:
        """Return the token count of each text, materializing token ids only one batch at a time."""
        lengths = np.zeros(len(texts), np.int64)
        for text_indices, ids in self._encoded_batches(texts, chunk_chars, batch_bytes):
            np.add.at(lengths, text_indices, list(map(len, ids)))
        return lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        lengths = np.zeros(len(texts), np.int64)
        id_arrays = [np.empty(0, TOKEN_ID_DTYPE)]
        for text_indices, ids in self._encoded_batches(texts, CHUNK_CHARS, BATCH_BYTES):
            np.add.at(lengths, text_indices, list(map(len, ids)))
            id_arrays.append(
                np.fromiter(itertools.chain.from_iterable(ids), TOKEN_ID_DTYPE)
            )
        return np.concatenate(id_arrays), lengths_to_offsets(lengths)

    def works_by_word(self) -> bool:
        """Return whether encoding word by word, ignoring whitespace, gives the same ids as encoding the full text."""
        return self._same_ids(split_words(pa.array([_PROBE_TEXT])).flat.to_pylist())

    def _same_ids(self, chunks: list[str]) -> bool:
        return self._ids([_PROBE_TEXT])[0] == list(
            itertools.chain.from_iterable(self._ids(chunks))
        )

    def _chunks(self, text: str, chunk_chars: int) -> Iterator[str]:
        """Split the text at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        while self._may_cut and (
            boundary := self._boundary.search(text, start + chunk_chars)
        ):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]

    def _encoded_batches(
        self, texts: pa.Array, chunk_chars: int, batch_bytes: int
    ) -> Iterator[tuple[list[int], Sequence[list[int]]]]:
        """Yield the source text indices and token ids for each batch of chunks."""
        text_indices, chunks = [], []
        for text_index, text in enumerate(texts.to_pylist()):
            chunks.extend(self._chunks(text, chunk_chars))
            text_indices.extend([text_index] * (len(chunks) - len(text_indices)))
        for batch in slice_by_size(
            np.array([len(chunk.encode()) for chunk in chunks], np.int64), batch_bytes
        ):
            yield text_indices[batch], self._ids(chunks[batch])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a large number of short texts, returning the same format as :meth:`encode`."""
        return self.encode(words)


class _JsonTokenizer(Tokenizer):
    # Keep the space with the following word, as byte-level vocabularies expect.
    _boundary = re.compile(r"(?<=[^\s▁])(?= [^\s▁])")
    _WORDS_PER_CALL = 1024

    def __init__(self, model_bytes: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._library.no_truncation()
        self._library.no_padding()
        super().__init__(max(self._library.get_vocab().values()) + 1)

    def _ids(self, texts: list[str]) -> Sequence[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.zeros(len(words), np.int64)
        id_arrays = [np.empty(0, TOKEN_ID_DTYPE)]
        sizes = np.maximum(
            pc.binary_length(words).to_numpy(), BATCH_BYTES // self._WORDS_PER_CALL
        )
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for batch in slice_by_size(sizes, BATCH_BYTES):
            encoding = self._library.encode(
                word_list[batch], is_pretokenized=True, add_special_tokens=False
            )
            lengths[batch] = np.bincount(
                np.array(encoding.word_ids, np.int64),
                minlength=batch.stop - batch.start,
            )
            id_arrays.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        return np.concatenate(id_arrays), lengths_to_offsets(lengths)


class _SentencePieceTokenizer(Tokenizer):
    # Drop the space, because SentencePiece prepends one to every text.
    _boundary = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")

    def __init__(self, model_bytes: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        super().__init__(self._library.get_piece_size())

    def _ids(self, texts: list[str]) -> Sequence[list[int]]:
        return self._library.encode(texts, num_threads=1)


def load_tokenizer(file_name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    classes_by_suffix = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}
    if path.suffix not in classes_by_suffix:
        raise ValueError(f"A tokenizer file ends in .json or .model: {path}")
    return classes_by_suffix[path.suffix](path.read_bytes())


class DocumentEncoder:
    """Encodes documents, appending ``end_id`` to each.

    If the tokenizer supports per-word encoding, token ids are cached by word and only cache misses are
    tokenized. The cache is cleared when it exceeds ``memo_bytes``; caching never affects the output.
    """

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, memo_bytes: int = _CACHE_BYTES
    ):
        self.n_ids = max(tokenizer.vocabulary_size, end_id + 1)
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._memo_bytes = memo_bytes
        self._by_word = tokenizer.works_by_word()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        ids, offsets = (
            self._encode_by_word(texts)
            if self._by_word
            else self._tokenizer.encode(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        vocabulary, codes = words.encoded()
        cache_indices = self._remember(vocabulary)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any that are missing."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._memo_bytes
        ):
            self._forget()
        cache_indices = lookup_word_indices(self._words, vocabulary)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._tokenizer.encode_words(vocabulary.take(misses))
        self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
        self._offsets = np.concatenate(
            [self._offsets, (offsets[1:] + len(self._ids)).astype(self._offsets.dtype)]
        )
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        release_memory()
        return cache_indices

    def _forget(self) -> None:
        self._words, self._offsets = pa.array([], pa.string()), np.zeros(1, np.int32)
        self._ids = np.empty(0, np.min_scalar_type(self.n_ids))


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert token ids to an Arrow binary array, with one value per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * TOKEN_ID_DTYPE.itemsize, pa.int32()).buffers()[1]
    values = pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, values]
    )
