"""Ragged and sparse arrays in plain NumPy."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

# Maximum number of elements gathered per dense product, unless a single row needs more.
MAX_GATHER_SIZE = 2**17

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range id and position of every element in the given ranges."""
    offsets = lengths_to_offsets(lengths)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - offsets[:-1], lengths
    )


def pad_segments(
    values: np.ndarray, offsets: np.ndarray, new_offsets: np.ndarray
) -> np.ndarray:
    """Right-pad each segment of ``values`` with zeros to match ``new_offsets``."""
    lengths = np.diff(offsets)
    run_lengths = np.column_stack([lengths, np.diff(new_offsets) - lengths]).ravel()
    padded = np.zeros(new_offsets[-1], values.dtype)
    padded[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = values
    return padded


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: row ``i`` holds entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, num_cols: int
    ) -> Self:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        col_bits = (num_cols - 1).bit_length()
        dtype = np.uint32 if num_rows << col_bits < 2**32 else np.uint64
        keys = rows.astype(dtype) << col_bits | columns.astype(dtype, copy=False)
        keys.sort()
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        first_indices = np.flatnonzero(is_first)
        counts = np.diff(first_indices, append=len(keys)).astype(np.float32)
        keys = keys[first_indices]
        offsets = np.searchsorted(
            keys, np.arange(num_rows + 1, dtype=dtype) << col_bits
        )
        return cls(offsets, (keys & (2**col_bits - 1)).astype(np.int32), counts)

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Self:
        """Deserialize a matrix from the rows produced by `pack`."""
        entries = np.frombuffer(b"".join(packed), np.int32).reshape(-1, 2)
        offsets = lengths_to_offsets([len(row) // 8 for row in packed])
        return cls(offsets, entries[:, 0], entries[:, 1].view(np.float32))

    def pack(self) -> list[bytes]:
        """Serialize each row, using eight bytes per entry."""
        values = self.values.astype(np.float32).view(np.int32)
        entries = np.column_stack([self.columns.astype(np.int32), values])
        return [row.tobytes() for row in np.split(entries, self.bounds[1:-1])]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def with_values(self, values: np.ndarray) -> Self:
        """Return a matrix with the same sparsity pattern and new ``values``."""
        return replace(self, values=values)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        non_empty = np.diff(self.bounds) > 0
        sums = np.zeros(len(self))
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums

    def normalised(self) -> Self:
        """Return the matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(self.row_sums(self.values**2)).astype(np.float32)
        return self.with_values(self.values / np.repeat(norms, np.diff(self.bounds)))

    def transposed(self, num_cols: int) -> Self:
        """Return the transpose of this matrix, given its number of columns."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(num_cols - 1)), kind="stable"
        )
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=num_cols))
        return type(self)(
            offsets, offsets_to_segment_ids(self.bounds)[order], self.values[order]
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by ``dense``, bucketing and padding rows by length to use dense products."""
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        lengths = np.diff(self.bounds)
        values = self.values.astype(dense.dtype, copy=False)
        widths = _round_up(lengths)
        for width in np.unique(widths[lengths > 0]):
            rows = np.flatnonzero(widths == width)
            steps = np.arange(width)
            indices = self.bounds[rows, None] + steps
            cols = self.columns.take(indices, mode="clip")
            padded = np.where(
                steps < lengths[rows, None], values.take(indices, mode="clip"), 0
            )
            batch_size = max(1, MAX_GATHER_SIZE // (width * dense.shape[1]))
            for start in range(0, len(rows), batch_size):
                batch = slice(start, start + batch_size)
                product[rows[batch]] = (
                    padded[batch, None] @ dense.take(cols[batch], axis=0)
                )[:, 0]
        return product


def _round_up(lengths: np.ndarray) -> np.ndarray:
    """Round each length up to a multiple of four with at most three significant bits."""
    step = 1 << np.maximum(2, np.frexp(lengths)[1] - 3)
    return -(-lengths // step) * step
