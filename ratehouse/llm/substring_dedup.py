"""Word-level substring deduplication: remove every repeated passage in a corpus using seed-and-extend matching.

Candidate matches are found through shared winnowed anchors (see `repeats`). Each match is extended left and right,
and counts as a duplicate if it reaches the length threshold. Overlapping duplicates are merged into maximal spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratehouse.llm import arrays
from ratehouse.llm.repeats import PartitionLayout, Matcher, Units, remove_repeats


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs elsewhere, including in the same document.

    Duplicates are detected on the original input, and all occurrences are removed. Returns each document's `doc_id`,
    `n_words`, maximal `removed` spans as word positions (`start` inclusive, `end` exclusive), and `text`, the remaining
    words joined by single spaces. The result is exact. Words are split on spaces and U+0009 to U+000D, and are compared
    without normalisation.

    - A null, empty or blank text has no words and yields an empty `text`. Long texts are not truncated.
    - Rows with the same `doc_id` and `text` are deduplicated.
    - Every other row is a separate document, even if its id is null or duplicated.
    """
    cleaned = remove_repeats(
        docs, SeedExtension(min_words, gram=min_words // 3), layout
    )
    return cleaned.selectExpr(
        "doc_id", "length AS n_words", "removed", "rtrim(string(kept)) AS text"
    )


class SeedExtension(Matcher):
    """Extends all matches of an anchor at once by partition refinement, which avoids enumerating pairs.

    An anchor's occurrences start in one equivalence class. Each extension step splits the classes by the next word.
    Two occurrences match over a span if and only if they still share a class at both its left and right ends.
    """

    def units(self, texts: pa.ChunkedArray) -> Units:
        words = arrays.Words.of(texts)
        return Units(*words, words.hashes())

    def classes(
        self, excerpts: pa.Array, anchors: np.ndarray, anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.Words.of(excerpts)
        word_ids = arrays.dictionary_encode(words.data, words.bounds)[1]
        seed_starts = words.text_bounds[:-1] + anchor_offsets
        left_classes = _extend(
            anchors, word_ids, seed_starts - 1, -1, self.window - self.gram
        )
        right_classes = _extend(anchors, word_ids, seed_starts, 1, self.window)

        window_counts = np.diff(words.text_bounds) - self.window + 1
        excerpt_idx = np.repeat(np.arange(len(excerpts)), window_counts)
        left_lengths = anchor_offsets[excerpt_idx] - arrays.concat_ranges(
            0, window_counts
        )
        pair_ids = _factorize_pairs(
            left_classes[left_lengths, excerpt_idx],
            right_classes[self.window - left_lengths, excerpt_idx],
        )
        return _factorize_pairs(pair_ids, left_lengths), window_counts

    def is_removed(self, class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return np.bincount(class_ids)[class_ids] > 1


def _extend(
    anchors: np.ndarray,
    word_ids: np.ndarray,
    starts: np.ndarray,
    direction: int,
    num_steps: int,
) -> np.ndarray:
    """Return a matrix whose row n holds the class ids after extending by n words. Ids past an excerpt's end are undefined."""
    class_ids = [anchors]
    for distance in range(num_steps):
        class_ids.append(
            _factorize_pairs(
                class_ids[-1], word_ids.take(starts + direction * distance, mode="clip")
            )
        )
    return np.array(class_ids)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct pair of 32-bit values."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
