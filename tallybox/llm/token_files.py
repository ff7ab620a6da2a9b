"""Read and write a corpus as one stream of token ids in bit-packed files (see :mod:`tallybox.llm.bit_packing`).

A ``manifest`` Parquet table in the same folder records each file's ``file_name``, ``start``, ``n_docs`` and
``n_tokens``. It is committed last, so a missing manifest indicates an incomplete write.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybox.llm.batches import (
    slice_by_size,
    broadcast,
    rebatch_by_text_size,
    limit_batches,
)
from tallybox.llm.bit_packing import TokenFile, TokenFileWriter, min_bit_width
from tallybox.llm.tokenizing import (
    ENCODE_SLICE_BYTES,
    DocumentEncoder,
    Tokenizer,
    ids_to_binary_array,
)
from tallybox.llm.words import select_id_and_text
from tallybox.sources.files import Folder

_MANIFEST = "manifest"
_IDS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    tokens_per_file: int = 2**27,
) -> None:
    """Encode every text, append ``end_id`` and write the token ids in ascending order of ``doc_id``.

    The writer rolls over to a new file once it reaches ``tokens_per_file`` tokens; documents are never split
    across files. An empty text is encoded as just ``end_id``. Null ids sort first, and rows with duplicate
    ids are all written, ordered by text. Empty input produces an empty manifest. Raises ``FileExistsError``
    if the folder already has a manifest.

    The texts are shuffled once. Files appear under their final names only when complete, and task retries
    are idempotent.
    """
    target = Folder(folder)
    target.create()
    if any(entry.base_name == _MANIFEST for entry in target.entries()):
        raise FileExistsError(f"{folder}/{_MANIFEST} already exists")
    limit_batches(docs.sparkSession)
    encoder_bc = broadcast(docs.sparkSession, DocumentEncoder(tokenizer, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = rebatch_by_text_size(batches, min(ENCODE_SLICE_BYTES, tokens_per_file))
        for file_index, first_block in enumerate(blocks):
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.tokens"
            )
            with target.writing(file_name) as file:
                writer = TokenFileWriter(file, min_bit_width(encoder_bc.value.n_ids))
                for block in itertools.chain([first_block], blocks):
                    writer.add_block(
                        block["doc_id"], *encoder_bc.value.encode(block["text"])
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file_name": [file_name],
                    "n_docs": [writer.n_docs],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = sorted_docs.mapInArrow(
        write_partition, "file_name string, n_docs bigint, n_tokens bigint"
    )
    # An unpartitioned window is safe here: there is only one small row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file_name")) - F.col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(f"{folder}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is binary, with a little-endian unsigned 32-bit integer for each id.
    """
    source = Folder(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with source.open(entry["file_name"]) as file:
                yield from _read_document_batches(TokenFile(file), entry["start"])

    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}").select("file_name", "start")
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def _read_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for doc_slice in slice_by_size(np.diff(file.doc_offsets), _IDS_PER_READ):
        offsets = file.doc_offsets[doc_slice.start : doc_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[doc_slice],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": ids_to_binary_array(
                    file.read(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
