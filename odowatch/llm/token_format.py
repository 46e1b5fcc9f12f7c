"""Token file format: frequency ranks encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Each rank uses one to four data bytes. A control byte stores the lengths of four ranks, two bits
each, least significant first. Documents are padded with rank 0 to a multiple of four, so each is
byte-aligned in both streams and can be decoded independently. All numbers are little-endian.
The file layout is:

    header     `HEADER`
    doc ids    int64 per document; documents with a null id come first
    lengths    int64 per document: its token count
    ids        uint32 per rank: the token id
    control    the control bytes of all documents
    data       the data bytes of all documents

Reading needs only NumPy, so a training job can use `TokenFile` without Spark.
"""

import struct
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from odowatch.llm.arrays import lengths_to_offsets, pad_segments

MAGIC = b"SVBTOK01"
# Magic bytes, document count, null document id count and rank count.
HEADER = struct.Struct("<8sQQQ")

_BYTE_LENGTHS = (np.arange(256)[:, None] >> [0, 2, 4, 6] & 3) + 1
# For each control byte: which of the 16 bytes of its four ranks are stored, and how many.
BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)
DATA_BYTE_COUNTS = BYTE_MASKS.sum(axis=1, dtype=np.uint8)


def encode(ranks: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Encode concatenated ranks into per-document control bytes and data bytes."""
    control_offsets = _control_offsets(lengths)
    padded = pad_segments(
        ranks.astype("<u4"), lengths_to_offsets(lengths), 4 * control_offsets
    )
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = np.compress(BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8))
    return _split(control, control_offsets), _split(
        data, _data_offsets(control, control_offsets)
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data streams into four ranks per control byte."""
    ranks = np.zeros(4 * len(control), "<u4")
    ranks.view(np.uint8)[np.flatnonzero(BYTE_MASKS.take(control, axis=0))] = data
    return ranks


@dataclass(frozen=True)
class TokenFile:
    """The sections of a token file."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    ids_by_rank: np.ndarray
    control: np.ndarray
    data: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a possibly memory-mapped buffer as a view, rejecting invalid or truncated files."""
        if len(content) < HEADER.size or content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        _, num_docs, num_null_ids, num_ranks = HEADER.unpack_from(content)
        doc_ids, lengths = np.frombuffer(
            content, "<i8", 2 * num_docs, HEADER.size
        ).reshape(2, -1)
        ids_start = HEADER.size + 16 * num_docs
        ids_by_rank = np.frombuffer(content, "<u4", num_ranks, ids_start)
        streams = np.frombuffer(content, np.uint8, offset=ids_start + 4 * num_ranks)
        control_size = _control_offsets(lengths)[-1]
        control = streams[:control_size]
        data = streams[control_size:]
        if len(streams) != control_size + DATA_BYTE_COUNTS[control].sum(dtype=np.int64):
            raise ValueError("the token file is not as long as its index says")
        nullable_doc_ids = [None] * num_null_ids + doc_ids[num_null_ids:].tolist()
        return cls(nullable_doc_ids, lengths, ids_by_rank, control, data)

    def sections(self) -> list[bytes | np.ndarray]:
        """Return the file's sections in write order."""
        counts = len(self.doc_ids), self.doc_ids.count(None), len(self.ids_by_rank)
        doc_ids = np.array([doc_id or 0 for doc_id in self.doc_ids], "<i8")
        tables = [doc_ids, self.lengths.astype("<i8"), self.ids_by_rank.astype("<u4")]
        return [HEADER.pack(MAGIC, *counts), *tables, self.control, self.data]

    def documents(self, start: int, stop: int) -> list[np.ndarray]:
        """Decode the token ids of the documents at positions ``[start, stop)``."""
        control_offsets, data_offsets = self._bounds
        control = self.control[control_offsets[start] : control_offsets[stop]]
        data = self.data[data_offsets[start] : data_offsets[stop]]
        ids = self.ids_by_rank.take(decode(control, data))
        doc_offsets = 4 * (control_offsets[start:stop] - control_offsets[start])
        return [
            ids[pos : pos + size]
            for pos, size in zip(doc_offsets, self.lengths[start:stop])
        ]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        control_offsets = _control_offsets(self.lengths)
        return control_offsets, _data_offsets(self.control, control_offsets)


def _control_offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths_to_offsets((lengths + 3) // 4)


def _data_offsets(control: np.ndarray, control_offsets: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(DATA_BYTE_COUNTS[control])[control_offsets]


def _split(stream: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [stream[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])]
