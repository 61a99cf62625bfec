"""Vectorised word splitting and hashing over a batch of texts stored in a single byte buffer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, stored as concatenated UTF-8 bytes (``data``) and their offsets (``bounds``)."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def ascii_lower(self) -> Texts:
        """Return the texts with ASCII letters converted to lower case."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds)

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Split the texts into runs of bytes selected by ``word_mask``, by default matching ``WORD_PATTERN``."""
        if word_mask is None:
            word_mask = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        return Words(self.data, starts, lengths, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Words stored as spans of ``data``; ``bounds`` holds the offsets that group them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        uint64_view = sliding_uint64_view(
            np.concatenate([self.data, np.zeros(8, np.uint8)])
        )
        prefixes = (
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(prefixes + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_idx = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_blocks)
        blocks = (
            uint64_view[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        tail_hashes = np.add.reduceat(
            mix64(blocks + mix64(offsets)), lengths_to_offsets(n_tail_blocks)[:-1]
        )
        hashes[long_idx] = mix64(hashes[long_idx] + tail_hashes)
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))

    def joined(self, word_indices: np.ndarray, group_offsets: np.ndarray) -> pa.Array:
        """Join the selected words with spaces, returning one byte string per group in ``group_offsets``."""
        span_offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        words = Texts(self.data, span_offsets).to_arrow().take(2 * word_indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(group_offsets, words),
            pa.scalar(b" ", pa.large_binary()),
        )


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset. The input must end in eight padding bytes."""
    return np.ndarray(padded.nbytes - 7, "<u8", padded, strides=(1,))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word, ignoring text boundaries."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(min(width, len(hashes))):
        hashes *= GOLDEN_GAMMA
        hashes[: len(hashes) - offset] += word_hashes[offset:]
    return mix64(hashes)
