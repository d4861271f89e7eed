"""Winnowing: select one content-defined anchor (minimizer) for each sliding window of a text.

A window's anchor is its n-gram with the minimum hash (Schleimer, Wilkerson and Aiken, 2003). Identical windows have
the same anchor at the same offset, and adjacent windows usually share an anchor, so anchors are sparse.
"""

from typing import NamedTuple

import numpy as np

from ratehouse.llm import arrays

# Windows processed per chunk, sized to keep the working arrays in the CPU cache.
CHUNK_SIZE = 1 << 15
POSITION_MASK = np.uint64(2 * CHUNK_SIZE - 1)


class Seeds(NamedTuple):
    """Anchor occurrences. Each covers `windows` consecutive windows, the first of which begins at offset `start`."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    """Offset of the anchor from `start`, in units."""

    def where(self, mask: np.ndarray) -> "Seeds":
        return Seeds(*(column[mask] for column in self))


def winnow(
    units: np.ndarray, text_offsets: np.ndarray, window: int, gram: int
) -> Seeds:
    """Return seeds that cover each window within a single text exactly once. Ties go to the leftmost n-gram."""
    hashes = np.empty(len(units), np.uint64)
    min_positions = np.full(len(units), -1, np.int64)
    positions = np.arange(CHUNK_SIZE + window, dtype=np.uint64)
    for start in range(0, len(units) - window + 1, CHUNK_SIZE):
        chunk_hashes = arrays.ngram_hashes(
            units[start : start + CHUNK_SIZE + window - 1], gram
        )
        hashes[start : start + len(chunk_hashes)] = chunk_hashes
        minima = _sliding_minimum(
            chunk_hashes & ~POSITION_MASK | positions[: len(chunk_hashes)],
            window - gram + 1,
        )
        min_positions[start : start + len(minima)] = (minima & POSITION_MASK).view(
            np.int64
        ) + start
    tail_lengths = np.minimum(np.diff(text_offsets), window - 1)
    min_positions[
        arrays.concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)
    ] = -1
    run_offsets = arrays.run_offsets(min_positions)
    starts = run_offsets[:-1]
    anchors = min_positions[run_offsets[:-1]]
    return Seeds(
        arrays.mix64(hashes[anchors]), starts, np.diff(run_offsets), anchors - starts
    ).where(anchors >= 0)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
