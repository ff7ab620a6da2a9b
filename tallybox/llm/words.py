"""Word tokenization and hashing, as column expressions and as array operations inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybox.llm.batches import to_list_array, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit multipliers that diffuse each input bit into the higher bits.
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`sanitized_text` to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text())


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("bigint")


def single_spaced_text() -> Column:
    """Return the ``text`` column trimmed, with whitespace collapsed to single spaces."""
    return F.trim(
        F.regexp_replace(sanitized_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


class Words(NamedTuple):
    """Flattened words of a batch of texts; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    flat: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, codes = self.encoded()
        return hash_strings(vocabulary)[codes]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each word span given by ``starts`` and ``lengths`` into a space-separated string."""
        return pc.binary_join(
            to_list_array(
                self.flat.take(concat_ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            " ",
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on whitespace. Texts must not be null."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    # Arrow emits an empty token for leading or trailing whitespace.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if is_word.all():
        return Words(tokens, offsets)
    return Words(
        tokens.filter(is_word),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
    )


def lookup_word_indices(
    vocabulary: pa.Array | pa.ChunkedArray, words: pa.Array
) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if missing. Neither input may contain duplicates.

    The hash table is built only on ``words``, the smaller input.
    """
    matches = pc.index_in(vocabulary, value_set=words).fill_null(-1).to_numpy()
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in a UTF-8 text."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    product = (hashes ^ (hashes >> np.uint64(31))) * _MIX_MULTIPLIER
    return product ^ (product >> np.uint64(29))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` hashes, in about log2(n) steps."""
    for step in doubling_steps(n):
        hashes = mix_hashes(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def doubling_steps(n: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``n`` by repeatedly merging it with a shifted copy."""
    return [min(1 << power, n - (1 << power)) for power in range((n - 1).bit_length())]
