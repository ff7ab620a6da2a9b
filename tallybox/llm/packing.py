"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a bounded number of open bins, one per sequence. A document goes into the bin it fits most
tightly; if it fits none, the fullest bin is emitted to free a slot. Only the bins still open at the
end of a task are shuffled: those from several tasks are merged and repacked.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallybox.llm.batches import broadcast, rebatch_by_text_size, limit_batches
from tallybox.llm.tokenizing import (
    ENCODE_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    DocumentEncoder,
    Tokenizer,
)
from tallybox.llm.words import select_id_and_text
from tallybox.scratch import store

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "left_over": pa.bool_(),
    }
)

# Sequence id layout, from high to low bits: partition or merge group id, final merge flag, counter.
_COUNTER_BITS = 32
_TASK_SHIFT = _COUNTER_BITS + 1
_TASKS_PER_MERGE = 16
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of token ``ids`` at position ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class _SequenceBin(NamedTuple):
    room: int
    pieces: list[Piece]


class BestFitPacker:
    """Online best-fit packer that keeps at most ``n_open`` open bins of ``length`` tokens each."""

    def __init__(self, length: int, n_open: int, max_padding: int):
        self._length = length
        self._n_open = n_open
        self._max_padding = max_padding
        self._open: list[_SequenceBin] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces, yielding each sequence as it is completed."""
        for piece in pieces:
            while len(piece.ids) >= self._length:
                head, piece = piece.cut(self._length)
                yield [head]
            if len(piece.ids):
                yield from self._place(piece)

    def leftovers(self) -> list[list[Piece]]:
        """Return the contents of the open bins, fullest first."""
        return [open_bin.pieces for open_bin in self._open]

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all open bins. Those exceeding ``max_padding`` are concatenated, leaving at most one underfilled."""
        yield from (
            open_bin.pieces
            for open_bin in self._open
            if open_bin.room <= self._max_padding
        )
        concat_packer = BestFitPacker(self._length, 1, 0)
        for open_bin in self._open:
            if open_bin.room > self._max_padding:
                yield from concat_packer.pack(open_bin.pieces)
        yield from concat_packer.leftovers()

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        if len(self._open) == self._n_open and self._open[-1].room < len(piece.ids):
            fullest_bin = self._open.pop(0)
            if fullest_bin.room > self._max_padding:
                head, piece = piece.cut(fullest_bin.room)
                fullest_bin.pieces.append(head)
            yield fullest_bin.pieces
        best_index = bisect.bisect_left(
            self._open, len(piece.ids), key=lambda open_bin: open_bin.room
        )
        free_space, pieces = (
            self._open.pop(best_index)
            if best_index < len(self._open)
            else (self._length, [])
        )
        # Copy the slice, since a view would keep the whole batch's token ids in memory.
        pieces.append(piece._replace(ids=piece.ids.copy()))
        if free_space == len(piece.ids):
            yield pieces
        else:
            bisect.insort(
                self._open,
                _SequenceBin(free_space - len(piece.ids), pieces),
                key=lambda open_bin: open_bin.room,
            )


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    length: int = 4096,
    n_open: int = 64,
    max_padding: int = 64,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the result into sequences of at most ``length`` tokens.

    Returns ``sequence_id`` (unique, not consecutive), ``n_tokens``, ``token_ids`` (little-endian unsigned
    32-bit, without padding) and ``pieces``, each with ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens`` and ``offset`` in the sequence. Every token belongs to exactly one piece.

    A document is split if it is longer than a sequence, or to fill a sequence that would otherwise need more
    than ``max_padding`` padding tokens; one sequence per final merge may exceed that limit. With
    ``max_padding=length``, documents that fit in a sequence are never split. An empty text yields only ``end_id``.
    Rows with null or duplicate ids are packed too. The result is read from the shared folder.
    """
    if length < 1 or n_open < 1:
        raise ValueError("length and n_open must be at least 1")
    limit_batches(docs.sparkSession)
    encoder = broadcast(docs.sparkSession, DocumentEncoder(tokenizer, end_id))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(length, n_open, max_padding)
        sequence_ids = itertools.count(TaskContext.get().partitionId() << _TASK_SHIFT)
        yield from _to_record_batches(
            packer.pack(_encode_documents(batches, encoder.value)),
            sequence_ids,
            left_over=False,
        )
        yield from _to_record_batches(packer.leftovers(), sequence_ids, left_over=True)

    def merge_leftovers(key: tuple[pa.Scalar], leftovers: pa.Table) -> pa.Table:
        packer = BestFitPacker(length, len(leftovers), max_padding)
        sorted_pieces = sorted(
            _unpack_pieces(leftovers.sort_by("sequence_id")),
            key=lambda piece: -len(piece.ids),
        )
        sequence_ids = itertools.count(
            key[0].as_py() << _TASK_SHIFT | 1 << _COUNTER_BITS
        )
        sequences = itertools.chain(packer.pack(sorted_pieces), packer.finish())
        return pa.Table.from_batches(
            _to_record_batches(sequences, sequence_ids, left_over=False),
            _SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    packed = store(
        select_id_and_text(docs).mapInArrow(pack_partition, schema), "sequences"
    )
    merge_group = F.floor(F.shiftright("sequence_id", _TASK_SHIFT) / _TASKS_PER_MERGE)
    merged = (
        packed.where("left_over")
        .withColumn("group", merge_group)
        .groupBy("group")
        .applyInArrow(merge_leftovers, schema)
    )
    n_tokens = (
        (F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens")
    )
    return (
        packed.where("NOT left_over")
        .union(merged)
        .select("sequence_id", n_tokens, "token_ids", "pieces")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_sequences` output into one row per piece, with its ``sequence_id`` and ``token_ids`` slice."""
    byte_offset, n_bytes = (
        (F.col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    return pieces.withColumn(
        "token_ids", F.substring("token_ids", byte_offset + 1, n_bytes)
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[Piece]:
    for batch in rebatch_by_text_size(batches, ENCODE_SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), itertools.pairwise(offsets.tolist())
        ):
            yield Piece(doc_id, 0, stop - start, token_ids[start:stop])


def _unpack_pieces(sequences: pa.Table) -> Iterator[Piece]:
    for sequence in sequences.to_pylist():
        token_ids = np.frombuffer(sequence["token_ids"], TOKEN_ID_DTYPE)
        for piece in sequence["pieces"]:
            piece_token_ids = token_ids[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
            yield Piece(
                piece["doc_id"], piece["start"], piece["doc_tokens"], piece_token_ids
            )


def _to_record_batches(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int], left_over: bool
) -> Iterator[pa.RecordBatch]:
    def build_row(pieces: list[Piece]) -> dict:
        offsets = itertools.accumulate((len(piece.ids) for piece in pieces), initial=0)
        return {
            "sequence_id": next(sequence_ids),
            "token_ids": b"".join(piece.ids.tobytes() for piece in pieces),
            "pieces": [
                (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
                for p, offset in zip(pieces, offsets)
            ],
            "left_over": left_over,
        }

    rows = map(build_row, sequences)
    while batch := list(itertools.islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _SEQUENCE_SCHEMA)
