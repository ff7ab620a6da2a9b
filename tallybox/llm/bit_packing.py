"""Bit-packed token files that store every token id at the same minimal bit width.

File layout (little-endian):

- data blocks: the token ids of whole documents, least significant bit first, each padded to a multiple of 8 ids;
- block index: the token offset and byte offset of each block, plus a final end entry (2 x int64);
- document index: the token offset of each document, plus a final end entry (int64);
- document ids (int64), followed by their null mask (1 byte per document);
- footer: block count, document count and bit width (3 x int64), followed by a signature.

Groups of eight ids are byte-aligned, so any range of ids can be read without decoding the rest of its block.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallybox.llm.tokenizing import TOKEN_ID_DTYPE

_SIGNATURE = b"TBTOKEN1"
_FOOTER = "<3q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_INDEX_DTYPE = np.dtype("<i8")
_IDS_PER_GROUP = 8


def min_bit_width(n_ids: int) -> int:
    """Return the minimum bit width that can represent every id below ``n_ids``."""
    return max(1, (n_ids - 1).bit_length())


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids using ``bit_width`` bits each (at most 32)."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit into {bit_width} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane, shift, byte_range in _lanes(bit_width):
        shifted = groups[:, lane].astype(np.uint64) << shift
        for n, byte_idx in enumerate(byte_range):
            packed[:, byte_idx] |= (shifted >> np.uint64(8 * n)).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes, bit_width: int) -> np.ndarray:
    """Decode the output of :func:`pack_bits`. The result includes the last group's zero padding."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bit_width)
    groups = np.empty((len(packed), _IDS_PER_GROUP), TOKEN_ID_DTYPE)
    for lane, shift, byte_range in _lanes(bit_width):
        shifted = sum(
            packed[:, byte_idx].astype(np.uint64) << np.uint64(8 * n)
            for n, byte_idx in enumerate(byte_range)
        )
        groups[:, lane] = (shifted >> shift) & np.uint64((1 << bit_width) - 1)
    return groups.ravel()


def _lanes(bit_width: int) -> Iterator[tuple[int, np.uint64, range]]:
    """Yield the lane index, bit offset within the first byte, and byte range of each id in a group."""
    for lane in range(_IDS_PER_GROUP):
        first_bit = lane * bit_width
        yield lane, np.uint64(first_bit % 8), range(
            first_bit // 8, (first_bit + bit_width + 7) // 8
        )


class TokenFileWriter:
    """Streams blocks to a token file, buffering only the index until :meth:`finish`."""

    def __init__(self, file: pa.NativeFile, bit_width: int):
        self.n_docs = self.n_tokens = 0
        self._file, self._bits = file, bit_width
        self._blocks = [(0, 0)]
        self._doc_offsets = [np.zeros(1, _INDEX_DTYPE)]
        self._doc_ids = []

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a block of documents. ``offsets`` marks the document boundaries in ``token_ids``."""
        n_bytes = self._file.write(pack_bits(token_ids, self._bits))
        # Copy the ids, since a slice would keep the texts of its whole batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_offsets.append(self.n_tokens + offsets[1:])
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._blocks.append((self.n_tokens, self._blocks[-1][1] + n_bytes))

    def finish(self) -> None:
        """Write the index and the footer."""
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        for section in (
            np.array(self._blocks),
            np.concatenate(self._doc_offsets),
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._file.write(section.astype(_INDEX_DTYPE).tobytes())
        self._file.write(doc_ids.is_null().to_numpy().tobytes())
        self._file.write(
            struct.pack(
                _FOOTER, len(self._blocks) - 1, self.n_docs, self._bits, _SIGNATURE
            )
        )


class TokenFile:
    """Random-access reader for an open token file. Does not require Spark, so training jobs can use it directly."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(index_end, 0))
        if index_end < 0 or not footer.endswith(_SIGNATURE):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, self.bits, _ = struct.unpack(_FOOTER, footer)
        sizes = np.array([2 * (n_blocks + 1), n_docs + 1, n_docs])
        index_bytes = int(sizes.sum()) * _INDEX_DTYPE.itemsize + n_docs
        index = file.read_at(index_bytes, index_end - index_bytes)
        blocks, self.doc_offsets, doc_ids = np.split(
            np.frombuffer(index, _INDEX_DTYPE, sizes.sum()), sizes.cumsum()[:2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index[index_bytes - n_docs :], bool)
        )
        self._block_starts, self._block_bytes = blocks.reshape(-1, 2).T
        self._file = file

    def __len__(self) -> int:
        return int(self.doc_offsets[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the groups that contain them."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"ids {start} to {stop} of {len(self)}")
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, side="right") - 1
            n_to_read = min(stop, self._block_starts[block + 1]) - start
            group, n_to_skip = divmod(start - self._block_starts[block], _IDS_PER_GROUP)
            n_groups = -(-(n_to_skip + n_to_read) // _IDS_PER_GROUP)
            data = self._file.read_at(
                n_groups * self.bits, self._block_bytes[block] + group * self.bits
            )
            parts.append(
                unpack_bits(data, self.bits)[n_to_skip : n_to_skip + n_to_read]
            )
            start += n_to_read
        return np.concatenate(parts)

    def document(self, doc_idx: int) -> np.ndarray:
        """Return the token ids of the document at zero-based position ``doc_idx`` in the file."""
        return self.read(self.doc_offsets[doc_idx], self.doc_offsets[doc_idx + 1])
