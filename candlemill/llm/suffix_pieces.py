"""Encode suffixes for shuffling as pieces of text, keyed so that equal prefixes are co-located.

A *window* is a fixed-length prefix of a suffix. Its key is its minimizer: the minimum hash of the shorter
substrings (*anchors*) inside it. Equal windows have equal keys, and adjacent windows usually share a key,
so a *piece* of text represents many suffixes in little more than the size of one window.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    changes,
    sliding_uint64_view,
    concat_ranges,
    runs,
    start_offsets,
)

# The low bits of an anchor's hash store its position within the current batch of windows.
_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 2 ** (_POSITION_BITS - 1)
_NO_ANCHOR = -1


class Pieces(NamedTuple):
    """Parallel arrays of each piece's document ID, `start` and `length` in the document, and buffer `offset`.

    `anchor` is the position within the piece of the bytes that are hashed to produce `key`.
    """

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    key: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Pieces:
        return Pieces(*(column[indices] for column in self))

    def texts(self, buffer: np.ndarray) -> Texts:
        """Extract the pieces' bytes. `buffer` needs trailing padding at least as long as the longest piece."""
        width = self.length.max(initial=1)
        rows = sliding_window_view(buffer, width)[self.offset]
        mask = np.arange(width, dtype=np.int16) < self.length.astype(np.int16)[:, None]
        return Texts(rows[mask], self.length)


@dataclass(frozen=True)
class TextSplitter:
    """Splits texts into pieces using windows of `window` bytes.

    `crowded` holds the sorted keys of skewed anchors, which occur in very many distinct windows. A window
    with a skewed key becomes its own piece, keyed by a hash of the full window.
    """

    window: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def anchor_bytes(self) -> int:
        return max(8, 2 * self.window // 5)

    @property
    def anchors(self) -> int:
        """The number of anchors per window, which is also the maximum number of windows per piece."""
        return self.window - self.anchor_bytes + 1

    def cut(
        self, texts: Texts, doc_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, Pieces]:
        """Return a buffer and pieces covering each window exactly once. Texts must be at least one window long."""
        buffer = self._padded([texts.data], len(texts.data))
        text_offsets = start_offsets(texts.lengths)
        is_window_start = np.ones(len(texts.data), bool)
        is_window_start[
            concat_ranges(
                text_offsets + texts.lengths - self.window + 1,
                np.full(len(text_offsets), self.window - 1),
            )
        ] = False
        uint64_view = sliding_uint64_view(buffer)
        batches = [
            self._cut_stretch(uint64_view, is_window_start, begin)
            for begin in range(0, len(is_window_start), _WINDOW_BATCH_SIZE)
        ]
        offset, window_counts, anchor = map(np.concatenate, zip(*batches, strict=True))
        row = np.searchsorted(text_offsets, offset, "right") - 1
        start = starts[row] + offset - text_offsets[row]
        length = window_counts + self.window - 1
        return buffer, Pieces(
            doc_ids[row],
            start,
            length,
            anchor,
            offset,
            self._keys(uint64_view, offset, anchor),
        )

    def pack(self, buffer: np.ndarray, pieces: Pieces) -> tuple[bytes, bytes]:
        """Serialize pieces to compressed metadata and content. Keys are omitted because they can be recomputed."""
        metadata = np.stack(
            [
                np.diff(pieces.doc, prepend=0),
                pieces.start,
                pieces.length,
                pieces.anchor,
            ],
            axis=1,
        )
        byte_planes = metadata.view(np.uint8).T
        return zstandard.compress(byte_planes.tobytes()), zstandard.compress(
            pieces.texts(buffer).data
        )

    def unpack(
        self, metadata: Iterable[pa.Scalar], contents: Iterable[pa.Scalar]
    ) -> tuple[np.ndarray, Pieces]:
        """Deserialize multiple `pack` outputs into a single buffer and its pieces."""
        decoded = [
            _decompress(planes).reshape(32, -1).T.copy().view(np.int64)
            for planes in metadata
        ]
        doc_ids = np.concatenate([np.cumsum(part[:, 0]) for part in decoded])
        start, length, anchor = (
            np.concatenate([part[:, column] for part in decoded])
            for column in (1, 2, 3)
        )
        buffer = self._padded(map(_decompress, contents), length.sum())
        offset = start_offsets(length)
        return buffer, Pieces(
            doc_ids,
            start,
            length,
            anchor,
            offset,
            self._keys(sliding_uint64_view(buffer), offset, anchor),
        )

    def _padded(self, parts: Iterable[np.ndarray], size: int) -> np.ndarray:
        buffer = np.zeros(size + 2 * self.window, np.uint8)
        offset = 0
        for part in parts:
            buffer[offset : offset + len(part)] = part
            offset += len(part)
        return buffer

    def _keys(
        self, uint64_view: np.ndarray, offset: np.ndarray, anchor: np.ndarray
    ) -> np.ndarray:
        is_skewed = anchor == _NO_ANCHOR
        keys = _hash_substrings(uint64_view, offset + anchor, self.anchor_bytes)
        keys[is_skewed] = _hash_substrings(uint64_view, offset[is_skewed], self.window)
        return keys

    def _cut_stretch(
        self, uint64_view: np.ndarray, is_window_start: np.ndarray, begin: int
    ) -> tuple[np.ndarray, ...]:
        """Return the offset, window count and anchor of each piece in the batch of windows starting at `begin`."""
        positions = np.flatnonzero(is_window_start[begin : begin + _WINDOW_BATCH_SIZE])
        count = min(_WINDOW_BATCH_SIZE, len(is_window_start) - begin) + self.anchors - 1
        hashes = _hash_substrings(
            uint64_view[begin : begin + count + self.anchor_bytes].copy(),
            slice(count),
            self.anchor_bytes,
        )
        minimizers = _sliding_minimum(
            hashes << _POSITION_BITS | np.arange(count, dtype=np.uint64), self.anchors
        )[positions]
        keys = minimizers >> _POSITION_BITS
        starts, window_counts = runs(
            changes(keys) | changes(positions - np.arange(len(positions)))
        )

        is_skewed = np.searchsorted(
            self.crowded, keys[starts], "right"
        ) > np.searchsorted(self.crowded, keys[starts])
        max_windows = np.where(is_skewed, 1, self.anchors)
        piece_counts = -(-window_counts // max_windows)
        starts = np.repeat(starts, piece_counts) + concat_ranges(
            0, piece_counts
        ) * np.repeat(max_windows, piece_counts)
        anchor = (minimizers[starts] % 2**_POSITION_BITS).astype(
            np.int64
        ) - positions[starts]
        return (
            begin + positions[starts],
            np.diff(starts, append=len(positions)),
            np.where(np.repeat(is_skewed, piece_counts), _NO_ANCHOR, anchor),
        )


def _decompress(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)


def _hash_substrings(
    uint64_view: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (
            hashes ^ (hashes >> 29) ^ uint64_view[offset:][positions]
        ) * ODD_MULTIPLIER
    return hashes >> _POSITION_BITS


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
