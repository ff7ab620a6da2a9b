"""Exact token counts in one pass over the documents, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallybox.llm.batches import broadcast, limit_batches, map_texts
from tallybox.llm.tokenizing import BATCH_BYTES, CHUNK_CHARS, Tokenizer
from tallybox.llm.words import sanitized_text


def with_token_counts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunk_chars: int = CHUNK_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of the full text to every row; both are 0 for an empty text.

    Texts longer than ``chunk_chars`` are split at spaces that no token can span, and the chunks are
    tokenized in batches of about ``batch_bytes``, regardless of document length. A segment with no safe
    split point is encoded whole. Only the counts are returned to Spark. Rows are processed independently,
    so ids may be null or duplicated.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be at least 1")
    limit_batches(docs.sparkSession)
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    @F.arrow_udf(LongType())
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_texts(
            batches,
            lambda texts: tokenizer_bc.value.lengths(texts, chunk_chars, batch_bytes),
            pa.int64(),
        )

    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    # Marked nondeterministic so a downstream filter on the count does not re-evaluate the UDF.
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": count_tokens.asNondeterministic()(sanitized_text()),
        }
    )
