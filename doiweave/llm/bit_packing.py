"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All values are little-endian. The file layout is:

- data blocks: ids of ``width`` bits each, least significant bit first, each block padded to a multiple of 32 ids;
- block index: the token offsets, then the byte offsets, of all blocks (two int64 tables, each with an end offset);
- document index: each ``doc_id`` in ascending order, then the documents' token offsets and an end offset (int64);
- footer: the width, block count and document count (int64), followed by the eight ``MAGIC`` bytes.
"""

import struct
from typing import BinaryIO

import numpy as np

from doiweave.llm.arrays import sliding_uint64_view, lengths_to_offsets

MAGIC = b"DWTOKEN1"
IDS_PER_BLOCK = 1 << 16

_FOOTER_FORMAT = "<3q8s"


def required_bit_width(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids at ``width`` bits each.

    A group of 32 ids fills exactly ``width`` 32-bit words, so the shifts can be vectorized across groups.
    """
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 1 << width:
        raise ValueError(f"An id does not fit in {width} bits.")
    lanes = np.pad(ids.astype(np.uint32), (0, -len(ids) % 32)).reshape(-1, 32).T.copy()
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return words.T.tobytes()


def unpack_ids(packed: bytes, width: int, count: int, first_bit: int = 0) -> np.ndarray:
    bit_offsets = np.arange(first_bit, first_bit + count * width, width)
    words = sliding_uint64_view(np.frombuffer(packed, np.uint8))[bit_offsets >> 3]
    return (words >> (bit_offsets & 7).view(np.uint64)).astype("<u4") & np.uint32(
        (1 << width) - 1
    )


class TokenWriter:
    """Streaming writer for documents in ascending ``doc_id`` order. Only the index tables are kept in memory."""

    def __init__(self, sink: BinaryIO, width: int, block_ids: int = IDS_PER_BLOCK):
        self._sink = sink
        self._width = width
        self._block_ids = block_ids
        self._blocks: list[tuple[int, int]] = []
        self._documents = [np.empty((2, 0), np.int64)]

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(np.stack([doc_ids, lengths]))
        for start in range(0, len(ids), self._block_ids):
            block = ids[start : start + self._block_ids]
            self._blocks.append(
                (len(block), self._sink.write(pack_ids(block, self._width)))
            )

    def finish(self) -> tuple[int, int]:
        """Write the index tables and footer, and return the document and token counts."""
        n_ids, n_bytes = np.array(self._blocks, np.int64).reshape(-1, 2).T
        doc_ids, lengths = np.concatenate(self._documents, axis=1)
        tables = np.concatenate(
            [
                lengths_to_offsets(n_ids),
                lengths_to_offsets(n_bytes),
                doc_ids,
                lengths_to_offsets(lengths),
            ]
        )
        self._sink.write(tables.astype("<i8").tobytes())
        self._sink.write(
            struct.pack(_FOOTER_FORMAT, self._width, len(n_ids), len(doc_ids), MAGIC)
        )
        return len(doc_ids), int(lengths.sum())


class TokenFile:
    """Random-access reader that fetches only the bytes containing the requested ids."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_start = source.seek(0, 2) - footer_size
        if footer_start < 0 or not (
            footer := self._bytes(footer_start, footer_size)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        self.width, n_blocks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        table_ends = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs, n_docs + 1])
        tables = np.frombuffer(
            self._bytes(footer_start - 8 * table_ends[-1], 8 * table_ends[-1]), "<i8"
        )
        self._block_starts, self._block_offsets, self.doc_ids, self.doc_starts = (
            np.split(tables, table_ends[:-1])
        )

    def _bytes(self, offset: int, count: int) -> bytes:
        self._source.seek(int(offset))
        return self._source.read(int(count))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, counted across all documents in the file."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}.")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            byte_offset, first_bit = divmod(
                (start - self._block_starts[block]) * self.width, 8
            )
            packed = self._bytes(
                self._block_offsets[block] + byte_offset,
                (first_bit + count * self.width + 7) // 8,
            )
            chunks.append(unpack_ids(packed, self.width, count, first_bit))
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        row = np.searchsorted(self.doc_ids, doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.read(*self.doc_starts[row : row + 2])
