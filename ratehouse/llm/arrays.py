"""Shared executor-side helpers for flat byte arrays, word tokenisation and vectorised hashing.

An `offsets` array has one more entry than there are segments: segment i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

# Minimum size counted for a row when splitting batches, because some arrays have a fixed size per row.
MIN_ROW_BYTES = 512

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram in O(log `ngram_size`) passes."""
    if len(values) < ngram_size:
        return np.empty(0, np.uint64)
    unigram_hashes = (values + np.uint64(1)) * MIX_MULTIPLIER_1
    hashes, width = unigram_hashes, 1
    for bit in bin(ngram_size)[3:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(int(GOLDEN_GAMMA), width, 2**64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + unigram_hashes[width:]
            width += 1
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def group_min(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum integer value in each group. Group IDs are zero-based."""
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive ranges of whole segments with about `chunk_size` values per range."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def gather_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the possibly overlapping slices `data[start:end]` into flat values and offsets."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    values = np.empty(offsets[-1], data.dtype)
    for start, stop in iter_chunk_ranges(offsets, 1 << 16):
        values[offsets[start] : offsets[stop]] = data[
            concat_ranges(starts[start:stop], lengths[start:stop])
        ]
    return values, offsets


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def dictionary_encode(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a dictionary of distinct byte strings and each segment's index into it."""
    encoded = binary_array(data, offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about `target_bytes` of `column` each, to limit derived array sizes."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in iter_chunk_ranges(
            lengths_to_offsets(np.maximum(lengths, MIN_ROW_BYTES)), target_bytes
        ):
            yield batch.slice(start, stop - start)


class Words(NamedTuple):
    """Texts split into words on spaces and U+0009 to U+000D. Each word is stored with one trailing space."""

    data: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, offsets = text_bytes(texts)
        data = np.insert(data, offsets[1:], SPACE)
        data[data - np.uint8(0x09) <= 0x0D - 0x09] = SPACE
        keep_mask = data != SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        data = data[keep_mask]
        word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            word_offsets,
            np.searchsorted(word_ends, offsets + np.arange(len(offsets))),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte blocks."""
        lengths = np.diff(self.bounds)
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * concat_ranges(0, block_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        blocks = uint64_view[np.repeat(self.bounds[:-1], block_counts) + block_offsets]
        excess_bits = (
            8 * np.maximum(block_offsets + 8 - np.repeat(lengths, block_counts), 0)
        ).view(np.uint64)
        block_hashes = mix64(
            (blocks << excess_bits >> excess_bits)
            + block_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        return segment_sum(
            block_hashes.view(np.int64), lengths_to_offsets(block_counts)
        ).view(np.uint64)
