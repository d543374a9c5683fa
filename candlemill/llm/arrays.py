"""Vectorized helpers for processing a batch of rows within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin wherever `is_start` is true."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of items whose total size, excluding the last item, is below `limit`."""
    batch_starts = np.flatnonzero(changes(start_offsets(sizes) // limit))
    return (slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)]))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset of `data`, except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table that marks the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


class Words(NamedTuple):
    """Tokenized texts: each word's hash, first eight bytes and length, in order, plus the word count per text."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return the hashes of each text's `width`-word shingles. A shorter, non-empty text yields one shingle."""
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(start_offsets(self.counts), shingle_counts)
        word_counts = np.repeat(self.counts, shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = np.where(
                offset < word_counts,
                mix(hashes + self.hashes.take(starts + offset, mode="clip")),
                hashes,
            )
        return np.split(hashes, np.cumsum(shingle_counts)[:-1])


class Texts(NamedTuple):
    """Byte strings concatenated in `data`, with their `lengths`."""

    data: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            np.diff(offsets),
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(0, np.cumsum(self.lengths))),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)

    def split(self, limit: int) -> Iterator[tuple[slice, Texts]]:
        """Yield batches of whole texts totaling about `limit` bytes, each with its row slice."""
        offsets = np.append(0, np.cumsum(self.lengths))
        for rows in batch_slices(self.lengths, limit):
            yield rows, Texts(
                self.data[offsets[rows.start] : offsets[rows.stop]], self.lengths[rows]
            )

    def words(self, separators: np.ndarray) -> Words:
        """Tokenize on the bytes marked in `separators` and hash each word after ASCII lowercasing."""
        in_word = np.concatenate([[False], ~separators[self.data], [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[np.cumsum(self.lengths)] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])

        chunk_counts = (ends - starts + 7) // 8
        chunk_offsets = np.repeat(starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(
            np.uint64
        )
        excess_bits = 64 - 8 * np.minimum(remaining_bytes, 8)
        chunks = (
            sliding_uint64_view(np.pad(_LOWER_CASE[self.data], (0, 8)))[chunk_offsets]
            << excess_bits
            >> excess_bits
        )
        first_chunk_indices = start_offsets(chunk_counts)
        hashes = np.add.reduceat(
            mix(mix(chunks) + remaining_bytes * ODD_MULTIPLIER), first_chunk_indices
        )
        word_counts = np.diff(
            np.searchsorted(starts, np.cumsum(self.lengths)), prepend=0
        )
        return Words(hashes, chunks[first_chunk_indices], ends - starts, word_counts)
