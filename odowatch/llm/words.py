"""Vectorized word splitting and hashing for batches of text, without a Python object per word."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash

from odowatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    pad_segments,
)

WHITESPACE_CHARS = " \t\n\v\f\r"
# Scripts written without spaces, where each letter counts as a term.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]"
)
# Maximum word length for vectorized hashing. Longer words are hashed individually.
SHORT_WORD_BYTES = 64

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@cache
def _build_char_class_table(classes: tuple[str, ...]) -> np.ndarray:
    """Map each code point to the 1-based index of its last match in ``classes``, or 0 if none."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in enumerate(classes, start=1):
        for match in regex.finditer(f"{pattern}+", all_chars, regex.VERSION1):
            table[match.start() : match.end()] = class_id
    return table


class TextBuffer:
    """Texts concatenated into one UTF-8 byte array, each terminated by a newline."""

    def __init__(self, texts: list[str]):
        encoded = [text.encode() for text in texts]
        self.raw = b"\n".join([*encoded, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in encoded])

    def classify(self, *classes: str) -> np.ndarray:
        """Label each byte with its character's last matching class (1-based), or 0 if none."""
        table = _build_char_class_table(classes)
        class_ids = np.frombuffer(
            bytearray(self.raw).translate(table[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        class_ids[non_ascii] = table[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return class_ids

    def count_characters(self, *classes: str) -> np.ndarray:
        """Count the characters in each class assigned by `classify`, with one row per text."""
        class_ids = self.classify(*classes) * (self.data & 0xC0 != 0x80)
        counts = [
            np.bincount(class_ids[start : end - 1], minlength=len(classes) + 1)[1:]
            for start, end in zip(self.bounds, self.bounds[1:])
        ]
        return np.array(counts).reshape(-1, len(classes))

    def words(self, lower_ascii: bool = False) -> "Words":
        """Split the texts into words on `WHITESPACE_CHARS`."""
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x04)
        offsets = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return self._words(
            self.raw.lower() if lower_ascii else self.raw, offsets[::2], offsets[1::2]
        )

    def terms(self) -> "Words":
        """Extract alphanumeric runs and single letters matching `UNSPACED_SCRIPT_PATTERN`."""
        class_ids = self.classify(r"[\p{L}\p{M}\p{N}]", UNSPACED_SCRIPT_PATTERN)
        is_boundary = (np.diff(class_ids, prepend=np.uint8(0)) != 0) | (
            class_ids == 2
        ) & (self.data >= 0xC0)
        offsets = np.flatnonzero(is_boundary)
        term_indices = np.flatnonzero(class_ids[offsets] != 0)
        return self._words(self.raw, offsets[term_indices], offsets[term_indices + 1])

    def _words(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> "Words":
        return Words(raw, starts, ends - starts, np.searchsorted(starts, self.bounds))


def normalize_texts(texts: list[str]) -> TextBuffer:
    """Apply NFKC normalization and case folding to the texts."""
    return TextBuffer(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    )


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``raw``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    raw: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in eight-byte chunks."""
        chunks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

        def load_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

        hashes = splitmix64(
            load_chunks(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending] + load_chunks(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.raw[start : start + length])
        return hashes

    def windows(self, ngram_size: int) -> list[np.ndarray]:
        """Hash each text's word n-grams. A non-empty text with too few words yields one hash."""
        offsets = lengths_to_offsets(self.counts + ngram_size - 1)
        padded = pad_segments(self.hashes, self.bounds, offsets)
        hashes = padded[: len(padded) - ngram_size + 1].copy()
        for shift in range(1, ngram_size):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(self.counts - ngram_size + 1, self.counts > 0)
        return [hashes[start : start + count] for start, count in zip(offsets, counts)]

    def as_arrow(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.raw)
        )
        return strings_from_offsets(self.raw, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )


def strings_from_offsets(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and their ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw)
    )


def hash_strings(strings: pa.LargeStringArray) -> np.ndarray:
    """Return a 64-bit hash of each full string."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    raw = b"".join([data or b"", b"\n"])
    return Words(
        raw, offsets[:-1], np.diff(offsets), np.array([0, len(strings)])
    ).hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
