"""NumPy helpers for executor-side code: ragged arrays, hashing, and serializing arrays to binary column values."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd-valued multipliers from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        return Ragged(
            self.values[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return a ragged array whose row ``i`` is ``arange(starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Gather slices of ``values`` into a ragged array. The slices may overlap."""
    positions = ragged_arange(starts, lengths)
    return Ragged(values[positions.values], positions.offsets)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(mask: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end positions of maximal runs of true values. Runs never cross row boundaries."""
    flags, non_empty = mask.values, mask.lengths > 0
    is_start, is_end = flags.copy(), flags.copy()
    is_start[1:] &= ~flags[:-1]
    is_end[:-1] &= ~flags[1:]
    first_indices = mask.offsets[:-1][non_empty]
    last_indices = mask.offsets[1:][non_empty] - 1
    is_start[first_indices], is_end[last_indices] = (
        flags[first_indices],
        flags[last_indices],
    )
    return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def pack(values: np.ndarray) -> bytes:
    """Serialize an array to bytes, one byte plane at a time so that unused high bytes compress well."""
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )


def unpack(cell: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """Deserialize an array written by ``pack``."""
    planes = np.frombuffer(cell.as_buffer(), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.copy().view(dtype).ravel()


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and ``pack`` an array, which compresses better for sorted or slowly changing integers."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_steps(cell: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """Deserialize an array written by ``pack_deltas``."""
    return np.cumsum(unpack(cell, dtype), dtype=dtype)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards. Sorted hashes yield sorted shard ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )


def group_slices(sorted_values: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the distinct values of a sorted array and the slice that each one occupies."""
    starts = np.flatnonzero(run_start_mask(sorted_values))
    bounds = [*starts.tolist(), len(sorted_values)]
    return sorted_values[starts], [
        slice(start, end) for start, end in zip(bounds, bounds[1:])
    ]


def encode_varints(sorted_rows: Ragged) -> Ragged:
    """Delta-encode rows of ascending 32-bit integers as varints (7 bits per byte, least significant group first)."""
    deltas = np.diff(sorted_rows.values, prepend=np.uint32(0))
    row_starts = sorted_rows.offsets[:-1][sorted_rows.lengths > 0]
    deltas[row_starts] = sorted_rows.values[row_starts]
    byte_counts = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        byte_counts += deltas >= 1 << bits
    offsets = lengths_to_offsets(byte_counts)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(deltas):
        has_continuation = deltas > 0x7F
        encoded[positions] = (
            deltas.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_continuation)
        deltas = deltas[pending] >> 7
        positions = positions[pending] + 1
    return Ragged(encoded, offsets[sorted_rows.offsets])


def decode_varints(rows: Ragged) -> Ragged:
    """Decode rows written by ``encode_varints``."""
    bounds = np.concatenate([[0], np.flatnonzero(rows.values < 0x80) + 1])
    first_bytes = rows.values[bounds[:-1]]
    deltas = (first_bytes & 0x7F).astype(np.uint32)
    pending = np.flatnonzero(first_bytes > 0x7F)
    byte_index = 1
    while len(pending):
        next_bytes = rows.values[bounds[pending] + byte_index]
        deltas[pending] |= (next_bytes & 0x7F).astype(np.uint32) << 7 * byte_index
        pending = pending[next_bytes > 0x7F]
        byte_index = byte_index + 1
    offsets = np.searchsorted(bounds, rows.offsets)
    prefix_sums = np.cumsum(np.append(np.uint32(0), deltas), dtype=np.uint32)
    return Ragged(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
